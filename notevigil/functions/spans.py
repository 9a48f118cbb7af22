"""Expressions over the spans of one sentence.

A span is a struct whose first two fields are `tok_begin` and `tok_end`, both inclusive, so
sorting an array of spans puts it in text order.
"""

from __future__ import annotations

from notevigil.functions.arrays import split_runs
from notevigil.functions.sql import let

_BLOCK_SIZE = 128


def spans_overlap(left: str, right: str) -> str:
    """Check whether two spans in the same sentence share a token."""
    return (
        f"({left}.tok_begin <= {right}.tok_end AND {right}.tok_begin <= {left}.tok_end)"
    )


def group_overlapping_spans(spans: str) -> str:
    """Split a column of spans in text order into groups of transitively overlapping spans.

    With begins and ends sorted separately, a group ends wherever all preceding spans end before
    the next one begins.
    """
    groups = split_runs(spans, f"ends[i - 1] < {spans}[i].tok_begin")
    return let("ends", f"sort_array({spans}.tok_end)", groups)


def may_have_overlap(spans: str, within: str | None = None) -> str:
    """Check whether a column of spans in text order may contain an overlap.

    With `within`, only spans with the same value in that field are compared. A hash collision can
    cause a false positive, but never a false negative.
    """
    overlaps_previous = f"{spans}[i].tok_begin <= {spans}[i - 1].tok_end"
    has_overlap = f"size({spans}) > 1 AND exists(sequence(1, size({spans}) - 1), i -> {overlaps_previous})"
    if within is None:
        return f"({has_overlap})"
    base = f"shiftleft(bigint(hash(span.{within})), 31)"
    token_keys = f"transform({spans}, span -> sequence({base} + span.tok_begin, {base} + span.tok_end))"
    has_duplicates = let(
        "taken", f"flatten({token_keys})", "size(array_distinct(taken)) < size(taken)"
    )
    return f"({has_overlap} AND {has_duplicates})"


def sort_by_priority(spans: str, priority: str) -> str:
    """Sort spans by `priority` (one or more expressions on `span`), then by text order."""
    keyed_spans = f"transform({spans}, span -> named_struct('key', struct({priority}), 'span', span))"
    return f"sort_array({keyed_spans}).span"


def resolve_overlaps(spans: str, priority: str, within: str | None = None) -> str:
    """Greedily select spans in priority order, dropping any that overlap a selected span.

    The result is in text order. With `within`, only spans with the same value in that field
    conflict. Spans are processed in blocks, and each block is compared only with the selected
    spans in its token range, which avoids quadratic cost on long chains of overlaps.
    """
    same_group = "true" if within is None else f"kept.{within} = span.{within}"
    has_conflict = (
        f"exists(so_far, kept -> {same_group} AND {spans_overlap('kept', 'span')})"
    )
    block_range = "struct(array_min(block.tok_begin) AS tok_begin, array_max(block.tok_end) AS tok_end)"
    overlaps_block = spans_overlap("kept", "stretch")
    block_result = f"""concat(filter(settled, kept -> NOT {overlaps_block}), aggregate(
        block,
        filter(settled, kept -> {overlaps_block}),
        (so_far, span) -> if({has_conflict}, so_far, array_append(so_far, span))))"""
    merge_expr = let(
        "block",
        f"slice(queue, start, {_BLOCK_SIZE})",
        let("stretch", block_range, block_result),
    )
    selected = f"""aggregate(
        sequence(1, size(queue) + 1, {_BLOCK_SIZE}), slice(queue, 1, 0), (settled, start) -> {merge_expr})"""
    return f"sort_array({let('queue', sort_by_priority(spans, priority), selected)})"


def resolve_overlaps_by_group(
    spans: str, priority: str, within: str | None = None
) -> str:
    """Apply `resolve_overlaps` to each overlap group in a column of spans in text order.

    Resolving the groups separately keeps the cost low for long sentences.
    """
    group_lambda = f"contest -> if(size(contest) = 1, contest, {resolve_overlaps('contest', priority, within)})"
    resolved = f"flatten(transform({group_overlapping_spans(spans)}, {group_lambda}))"
    return f"if({may_have_overlap(spans, within)}, {resolved}, {spans})"


def is_chunk_tag(tag: str) -> str:
    """Check whether a tag has a 'B-' or 'I-' prefix."""
    return f"(startswith({tag}, 'B-') OR startswith({tag}, 'I-'))"


def group_bio_chunks(tokens: str, tag_field: str) -> str:
    """Group tokens (structs in text order with `tok_id` and `tag_field`) into BIO chunks.

    A chunk starts at 'B-X', or at an 'I-X' that does not directly follow a token labelled X.
    Tokens with a null or any other tag belong to no chunk.
    """
    is_chunk_start = f"""startswith(inside[i].{tag_field}, 'B-')
        OR inside[i].tok_id != inside[i - 1].tok_id + 1
        OR substring(inside[i].{tag_field}, 3) != substring(inside[i - 1].{tag_field}, 3)"""
    chunk_tokens = f"filter({tokens}, token -> {is_chunk_tag(f'token.{tag_field}')})"
    return let("inside", chunk_tokens, split_runs("inside", is_chunk_start))
