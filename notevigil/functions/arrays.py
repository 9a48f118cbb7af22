"""Array expressions that run in near-linear time in the array length."""

from __future__ import annotations

from notevigil.functions.sql import let

# `aggregate` copies its accumulator at every step, so arrays are summed in blocks. For n values, a
# block size of cbrt(2n) minimises copying; below this minimum the overhead outweighs the savings.
_MIN_BLOCK_SIZE = 16


def sort_by_fields(structs: str, *fields: str) -> str:
    """Sort an array of structs by integer fields. For structs, much faster than `sort_array`."""
    diffs = [f"a.{field} - b.{field}" for field in fields]
    comparisons = ", ".join([*(f"nullif({diff}, 0)" for diff in diffs[:-1]), diffs[-1]])
    return f"array_sort({structs}, (a, b) -> coalesce({comparisons}))"


def total(values: str) -> str:
    """Sum a numeric array as a double, returning 0 for an empty array."""
    return f"aggregate({values}, 0D, (so_far, addend) -> so_far + addend)"


def dot(left: str, right: str) -> str:
    """Compute the dot product in double precision, treating missing components as 0."""
    return total(f"zip_with({left}, {right}, (x, y) -> coalesce(double(x) * y, 0D))")


def mean_vector(vectors: str) -> str:
    """Compute the element-wise mean of one or more equal-length vectors in double precision."""
    vector_sum = """aggregate(
        members,
        array_repeat(0D, size(members[0])),
        (sums, member) -> zip_with(sums, member, (x, y) -> x + y))"""
    return let("members", vectors, f"transform({vector_sum}, x -> x / size(members))")


def prefix_sums(values: str) -> str:
    """Return the n + 1 prefix sums of an array of n integers, starting with 0."""
    block_sums = """aggregate(
        slice(addends, block_start + 1, block_size),
        slice(element_at(blocks, -1), -1, 1),
        (sums, addend) -> array_append(sums, element_at(sums, -1) + addend))"""
    all_blocks = f"""aggregate(
        sequence(0, size(addends), block_size),
        array(array(0)),
        (blocks, block_start) -> array_append(blocks, slice({block_sums}, 2, block_size)))"""
    block_size = f"greatest({_MIN_BLOCK_SIZE}, int(cbrt(2D * size(addends))))"
    return let(
        "addends", values, let("block_size", block_size, f"flatten({all_blocks})")
    )


def split_runs(items: str, start_condition: str) -> str:
    """Split the array named `items` into consecutive runs.

    `start_condition` is a predicate on the index `i` (i >= 1) that is true where a new run starts.
    """
    starts = f"array_compact(transform({items}, (item, i) -> if(i = 0 OR {start_condition}, i, NULL)))"
    length = f"coalesce(get(starts, run_no + 1), size({items})) - start"
    runs = f"transform(starts, (start, run_no) -> slice({items}, start + 1, {length}))"
    return let("starts", starts, runs)


def value_counts(values: str) -> str:
    """Count each distinct value in a null-free array, returning structs of `value` and `n`."""
    runs = split_runs("sorted", "sorted[i] != sorted[i - 1]")
    counts = f"transform({runs}, run -> struct(run[0] AS value, size(run) AS n))"
    return let("sorted", f"sort_array({values})", counts)
