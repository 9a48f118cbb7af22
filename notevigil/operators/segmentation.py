"""Segment notes into documents, sentences and tokens.

Offsets are zero-based, end-inclusive and measured in code points. Columns other than `text` pass
through, and no step requires a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from notevigil.functions.arrays import sort_by_fields
from notevigil.functions.sql import quoted
from notevigil.functions.text import (
    SHORT_ARRAY_THRESHOLD,
    extract_tokens,
    prefix_length,
    long_array_offsets,
    split_sentence_pieces,
    strip,
    split_token_pieces,
    trim_leading_whitespace,
)
from notevigil.operators.frames import scalar_columns, aggregate_by

# Predicates for which token rows keep a sentence's layers: the first, or any in a short sentence.
IS_FIRST_TOKEN_ROW = "coalesce(tok_id, 0) = 0"
IS_SHORT = f"size(pieces) <= {SHORT_ARRAY_THRESHOLD}"


def assemble_documents(notes: DataFrame) -> DataFrame:
    """Drop null or empty notes and add `begin` and `end` offsets spanning the full text."""
    return notes.filter("text != ''").selectExpr(
        "* EXCEPT (text)", "0 AS begin", "length(text) - 1 AS end", "text"
    )


def _explode_pieces(df: DataFrame, index_column: str, only: str = "true") -> DataFrame:
    """Explode `pieces`. Lambdas run first, as they would disable codegen inside the generator."""
    with_bounds = df.selectExpr(
        "*", f"{long_array_offsets('pieces')} AS bounds", f"{only} AS is_spread"
    )
    explode_expr = (
        f"posexplode_outer(if(is_spread, pieces, NULL)) AS ({index_column}, piece)"
    )
    return with_bounds.selectExpr("* EXCEPT (is_spread)", explode_expr)


def _sentence_pieces(notes: DataFrame) -> DataFrame:
    with_pieces = notes.selectExpr(
        "* EXCEPT (text)", f"{split_sentence_pieces('text')} AS pieces"
    )
    begin_expr = prefix_length("sent_id", "pieces", "bounds")
    return (
        _explode_pieces(with_pieces, "sent_id")
        .filter("sent_id IS NOT NULL")
        .selectExpr("* EXCEPT (pieces, bounds)", f"{begin_expr} AS sent_begin")
    )


def split_sentences(notes: DataFrame) -> DataFrame:
    """Return one row per sentence, with `sent_id`, `begin`, `end` and `text`."""
    begin_expr = f"sent_begin + length(piece) - length({trim_leading_whitespace('piece')}) AS begin"
    return (
        _sentence_pieces(notes)
        .selectExpr(
            "* EXCEPT (piece, sent_begin)", begin_expr, f"{strip('piece')} AS text"
        )
        .selectExpr("* EXCEPT (text)", "begin + length(text) - 1 AS end", "text")
    )


def build_sentence_frame(notes: DataFrame) -> DataFrame:
    """Return one row per sentence, with `sent_id`, token `pieces` and the `sent_begin` offset."""
    sentences = _sentence_pieces(notes)
    return sentences.selectExpr(
        "* EXCEPT (piece)", f"{split_token_pieces('piece')} AS pieces"
    )


def explode_tokens(sentences: DataFrame, only: str = "true") -> DataFrame:
    """Explode a sentence frame to one row per token, with `tok_id`, `piece` and `token`.

    A sentence that fails the `only` predicate yields a single row with a null `tok_id`. The rows
    reference the sentence's layers without copying them, but only within the same codegen stage:
    drop the layers, or select `passthrough_columns`, before any shuffle, lambda or UDF.
    """
    return _explode_pieces(sentences, "tok_id", only).selectExpr(
        "*", f"{trim_leading_whitespace('piece')} AS token"
    )


def token_end_expr(tok_id: str) -> str:
    """Return SQL for the inclusive end offset of token `tok_id` in `explode_tokens` output."""
    return f"sent_begin + {prefix_length(f'{tok_id} + 1', 'pieces', 'bounds')} - 1"


def tokenize(notes: DataFrame) -> DataFrame:
    """Return one row per token, with `sent_id`, `tok_id`, `begin`, `end` and `token`."""
    return (
        explode_tokens(build_sentence_frame(notes))
        .selectExpr(
            "* EXCEPT (sent_begin, pieces, bounds, piece)",
            f"{token_end_expr('tok_id')} AS end",
        )
        .selectExpr(
            "* EXCEPT (token, end)", "end + 1 - length(token) AS begin", "end", "token"
        )
    )


def extract_words(notes: DataFrame) -> DataFrame:
    """Return one lowercase `word` row per token, skipping offsets to keep word counts cheap."""
    tokens = notes.selectExpr(
        "* EXCEPT (text)", f"explode({extract_tokens('text')}) AS token"
    )
    return tokens.selectExpr("* EXCEPT (token)", "lower(token) AS word")


def layer_columns(sentences: DataFrame) -> list[str]:
    """Return the array columns of a sentence frame as SQL identifiers."""
    scalars = scalar_columns(sentences)
    return [name for name in map(quoted, sentences.columns) if name not in scalars]


def passthrough_columns(
    sentences: DataFrame, layer_predicate: str = IS_FIRST_TOKEN_ROW
) -> list[str]:
    """Return the expressions token rows need for `collect_token_layer` to rebuild `sentences`.

    Layers are kept only on rows matching `layer_predicate`. Copying them to every row would make
    the cost quadratic in sentence length.
    """
    layers = [
        f"if({layer_predicate}, {name}, NULL) AS {name}"
        for name in layer_columns(sentences)
    ]
    return scalar_columns(sentences) + layers


def collect_token_layer(
    tokens: DataFrame,
    sentences: DataFrame,
    layer: str,
    fields: Sequence[str],
    where: str = "true",
) -> DataFrame:
    """Aggregate token rows back into `sentences`, adding a new layer.

    The layer is an array of `fields` structs for rows matching `where`, sorted by the first field.
    Rows are grouped by sentence, so no shuffle is needed if they are still partitioned by note.
    """
    entry_expr = (
        f"if(tok_id IS NOT NULL AND {where}, struct({', '.join(fields)}), NULL)"
    )
    layer_expr = sort_by_fields(f"collect_list({entry_expr})", fields[0])
    # Unlike any_value, collect_list does not copy its aggregation buffer for every input row.
    existing_layers = [
        f"get(collect_list({name}), 0) AS {name}" for name in layer_columns(sentences)
    ]
    return aggregate_by(
        tokens, scalar_columns(sentences), *existing_layers, f"{layer_expr} AS {layer}"
    )
