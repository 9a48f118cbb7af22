"""Sentence segmentation and tokenisation.

Text is split into *pieces*: a sentence or token together with its leading whitespace. Pieces
cover the text without gaps, so their lengths add up to exact code-point offsets and concatenating
them reconstructs the original text of any span.
"""

from __future__ import annotations

from notevigil.functions.arrays import prefix_sums
from notevigil.functions.sql import let, literal

# Only these four characters are whitespace; a no-break space is a separate token.
WHITE_SPACE = " \t\r\n"

# A sentence ends after a run of . ! or ?, unless the run would start at a decimal point.
# A token is a word, which may contain hyphens, apostrophes and decimal points, or any other single
# character. The quantifiers are possessive, which keeps Java's matcher from recursing on long text.
SPACE_PATTERN = r"[ \t\r\n]"
SENTENCE_PATTERN = r"[^.!?]*+(?:\.[0-9][^.!?]*+)*+[.!?]*+"
TOKEN_PATTERN = (
    r"[\p{L}\p{N}]++(?:[-'][\p{L}\p{N}]++|\.[0-9][\p{L}\p{N}]*+)*+|[^ \t\r\n]"
)

# Up to this many pieces, the quadratic algorithm is still the fastest.
SHORT_ARRAY_THRESHOLD = 64


def strip(text: str) -> str:
    """Trim leading and trailing whitespace from `text`."""
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def trim_leading_whitespace(piece: str) -> str:
    """Trim a piece's leading whitespace, with a fast path for the common case of plain spaces."""
    fallback = f"trim(LEADING {literal(WHITE_SPACE)} FROM {piece})"
    return f"if(ltrim({piece}) > ' ', ltrim({piece}), {fallback})"


def normalise_text(text: str) -> str:
    """Lower-case `text` and collapse each run of whitespace to a single space."""
    return f"regexp_replace(lower({text}), {literal(SPACE_PATTERN + '+')}, ' ')"


def split_sentence_pieces(text: str) -> str:
    """Split a note into sentence pieces. An unterminated sentence may have trailing whitespace."""
    pattern = rf"\G{SPACE_PATTERN}*+(?!\z){SENTENCE_PATTERN}"
    return f"regexp_extract_all({text}, {literal(pattern)}, 0)"


def split_token_pieces(sentence: str) -> str:
    """Split a sentence into token pieces."""
    pattern = rf"\G{SPACE_PATTERN}*+(?:{TOKEN_PATTERN})"
    return f"regexp_extract_all({sentence}, {literal(pattern)}, 0)"


def extract_tokens(text: str) -> str:
    """Tokenise text, for callers that need neither offsets nor sentence boundaries."""
    return f"regexp_extract_all({text}, {literal(TOKEN_PATTERN)}, 0)"


def piece_spans(pieces: str, start: str, trailing_space: bool = False) -> str:
    """Return each piece's `begin`, `end` and trimmed `result`, with offsets starting at `start`."""
    begin = f"{start} + stops[i + 1] - length(bare)"
    result = strip("bare") if trailing_space else "bare"
    stop = (
        f"{begin} + length({result})" if trailing_space else f"{start} + stops[i + 1]"
    )
    span = f"struct({begin} AS begin, {stop} - 1 AS end, {result} AS result)"
    spans = f"transform(transform(cut, piece -> {trim_leading_whitespace('piece')}), (bare, i) -> {span})"
    offsets = prefix_sums("transform(cut, piece -> length(piece))")
    return let("cut", pieces, let("stops", offsets, spans))


def long_array_offsets(pieces: str) -> str:
    """Return each piece's start offset plus the final end offset, or null for a short array."""
    lengths = f"transform({pieces}, piece -> length(piece))"
    return f"if(size({pieces}) > {SHORT_ARRAY_THRESHOLD}, {prefix_sums(lengths)}, NULL)"


def prefix_length(count: str, pieces: str, offsets: str) -> str:
    """Return the total length of the first `count` pieces, given their `long_array_offsets`.

    Recomputing the length is fastest for short arrays, but would be quadratic for long ones.
    """
    computed_length = f"length(array_join(slice({pieces}, 1, {count}), ''))"
    return f"coalesce(get({offsets}, {count}), {computed_length})"


def shape(token: str) -> str:
    """Classify a token as 'digit', 'upper', 'lower' or 'punct' by its first character."""
    first_char = f"left({token}, 1)"
    return rf"""CASE
        WHEN {token} >= 'a' AND {token} < '{{' THEN 'lower'
        WHEN {first_char} BETWEEN '0' AND '9' THEN 'digit'
        WHEN {first_char} RLIKE r'\p{{Lu}}' THEN 'upper'
        WHEN {first_char} RLIKE r'[\p{{L}}\p{{N}}]' THEN 'lower'
        ELSE 'punct' END"""
