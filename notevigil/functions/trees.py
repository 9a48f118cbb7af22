"""Expressions over a dependency tree, given as each token's head position (-1 for the root)."""

from __future__ import annotations


def span_head(heads: str, first: str, last: str) -> str:
    """Return the leftmost token from `first` to `last` whose head lies outside that range."""
    has_external_head = f"{heads}[node] < {first} OR {heads}[node] > {last}"
    return f"get(filter(sequence({first}, {last}), node -> {has_external_head}), 0)"


def ancestor_path(heads: str, node: str, max_edges: str | int) -> str:
    """Return `node` and its ancestors, nearest first, up to the root or `max_edges` edges."""
    parent = f"{heads}[element_at(climbed, -1)]"
    return f"""aggregate(
        array_repeat(0, {max_edges}),
        array({node}),
        (climbed, step) -> if({parent} < 0, climbed, array_append(climbed, {parent})))"""


def lowest_common_ancestor(left: str, right: str) -> str:
    """Return the lowest node shared by two ancestor paths, or null if there is none."""
    return f"get(array_intersect({left}, {right}), 0)"


def tree_distance(left: str, right: str, lca: str) -> str:
    """Count the edges between two nodes, given their ancestor paths and lowest common ancestor."""
    return f"int(array_position({left}, {lca}) + array_position({right}, {lca}) - 2)"


def path_between(left: str, right: str, lca: str) -> str:
    """Return the path between the first nodes of two ancestor paths, including both endpoints."""
    up = f"slice({left}, 1, int(array_position({left}, {lca})))"
    down = f"reverse(slice({right}, 1, int(array_position({right}, {lca})) - 1))"
    return f"concat({up}, {down})"


def traverse_to_root(heads: str) -> str:
    """Follow head pointers from each token, returning the final `node` and the number of `steps`.

    `node` is -1 once the root is passed; any other value means that the token leads into a
    cycle. Pointer jumping doubles the distance covered on each pass, so n tokens need log n passes.
    """
    initial_state = (
        f"transform({heads}, head -> named_struct('node', head, 'steps', 1L))"
    )
    next_state = "named_struct('node', ends[at.node].node, 'steps', at.steps + ends[at.node].steps)"
    return f"""aggregate(
        array_repeat(0, int(ceil(log2(size({heads}) + 1)))),
        {initial_state},
        (ends, pass) -> transform(ends, at -> if(at.node < 0, at, {next_state})))"""
