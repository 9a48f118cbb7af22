"""Render notes with inline entity annotations, as plain text or HTML."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from notevigil.functions.sql import let, literal
from notevigil.operators.frames import aggregate_by
from notevigil.operators.notes import prepare_for_self_join

# Escapes for HTML text and attributes. The ampersand must come first to avoid double escaping.
HTML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;"}


def _rewrite_spans_expr(
    text: str,
    mentions: str,
    format_span: Callable[[str], str],
    format_gap: Callable[[str], str] = str,
) -> str:
    """Build SQL that applies `format_span` to each mention in `text` and `format_gap` to the rest.

    The current mention is bound to `mark`. The text is split into characters once, because
    `substring` would rescan it from the start for every mention.
    """
    gap_start = "coalesce(get(marks, i - 1).end + 1, 0)"
    gap_text = (
        f"array_join(slice(chars, {gap_start} + 1, mark.begin - {gap_start}), '')"
    )
    span_text = (
        "array_join(slice(chars, mark.begin + 1, mark.end - mark.begin + 1), '')"
    )
    parts = f"transform(marks, (mark, i) -> {format_gap(gap_text)} || {format_span(span_text)})"
    suffix = f"substring({text}, element_at(marks, -1).end + 2)"
    rewritten = let(
        "chars",
        f"split({text}, '')",
        f"array_join({parts}, '') || {format_gap(suffix)}",
    )
    return let(
        "marks", mentions, f"if(size(marks) > 0, {rewritten}, {format_gap(text)})"
    )


def _with_spans(notes: DataFrame, mentions: DataFrame, fields: str) -> DataFrame:
    spans_expr = f"sort_array(collect_list(struct(begin, end, {fields}))) AS spans"
    spans_by_doc = aggregate_by(mentions, ["doc_id"], spans_expr)
    return prepare_for_self_join(notes).join(
        spans_by_doc.hint("merge"), "doc_id", "left"
    )


def _escape_html(text: str) -> str:
    for character, escape in HTML_ESCAPES.items():
        text = f"replace({text}, {literal(character)}, {literal(escape)})"
    return text


def marked_text_expr(text: str, mentions: str) -> str:
    """Build SQL that rewrites mentions as [chunk](entity). `mentions` must be in text order."""
    return _rewrite_spans_expr(
        text, mentions, lambda chunk: f"'[' || {chunk} || '](' || mark.entity || ')'"
    )


def mark_entities(notes: DataFrame, mentions: DataFrame) -> DataFrame:
    """Return each note's annotated text as `marked` and its mention count as `n_marks`."""
    return _with_spans(notes, mentions, "entity").selectExpr(
        "doc_id",
        f"{marked_text_expr('text', 'spans')} AS marked",
        "bigint(coalesce(array_size(spans), 0)) AS n_marks",
    )


def highlight_notes(notes: DataFrame, report: DataFrame) -> DataFrame:
    """Render each note as escaped `html`, wrapping every span in `report` in a <mark> element.

    The element's class is the entity, `data-code` holds the code and the title lists relations.
    """

    def format_mark(chunk: str) -> str:
        values = ("mark.entity", "mark.code", "array_join(mark.relations, ', ')", chunk)
        template = '<mark class="%s" data-code="%s" title="%s">%s</mark>'
        return f"format_string({literal(template)}, {', '.join(map(_escape_html, values))})"

    annotated = _with_spans(notes, report, "entity, code, relations")
    return annotated.selectExpr(
        "doc_id",
        f"{_rewrite_spans_expr('text', 'spans', format_mark, _escape_html)} AS html",
    )
