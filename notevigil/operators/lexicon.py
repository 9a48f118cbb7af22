"""Match terms from curated lexicons in sentences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from notevigil.functions.spans import resolve_overlaps_by_group
from notevigil.functions.text import extract_tokens, normalise_text, strip
from notevigil.operators.chunks import (
    CHUNK_FIELDS,
    LONGEST_FIRST,
    LabelProfiles,
    map_labels,
)
from notevigil.operators.frames import aggregate_by
from notevigil.operators.joins import LookupTable
from notevigil.operators.segmentation import (
    IS_FIRST_TOKEN_ROW,
    IS_SHORT,
    passthrough_columns,
    collect_token_layer,
    explode_tokens,
    token_end_expr,
)

# Number of 64-bit buckets in the bitmap that each term's first token is hashed into. This bounds
# the broadcast size for any lexicon; hash collisions only cause a few extra lookups.
FIRST_WORD_BUCKETS = 1 << 20


def _bitmap_position_exprs(token: str) -> tuple[str, str]:
    token_hash = f"xxhash64(lower({token}))"
    bit_mask = f"shiftleft(1L, int(shiftrightunsigned({token_hash}, 58)))"
    return f"pmod({token_hash}, {FIRST_WORD_BUCKETS}) AS bucket", f"{bit_mask} AS bit"


class TermMatcher:
    """Matches the terms of one or more lexicon models in a single pass over the tokens.

    A term matches consecutive tokens within a sentence, ignoring case and whitespace. Terms are
    deduplicated on the same basis, keeping the smallest label. Overlaps within a model are
    resolved in favour of the longest match, then the earliest.
    """

    def __init__(self, lexicon: DataFrame, profiles: LabelProfiles | None = None):
        terms = lexicon.selectExpr(
            "model", "label", f"{extract_tokens('term')} AS tokens"
        )
        terms = terms.filter("size(tokens) > 0").selectExpr(
            "model",
            "label",
            *_bitmap_position_exprs("tokens[0]"),
            "lower(array_join(tokens, ' ')) AS phrase",
            "size(tokens) AS n_tokens",
        )
        length_bounds = ("min(n_tokens) AS shortest", "max(n_tokens) AS longest")
        first_token_bitmap = aggregate_by(
            terms, ["bucket"], "bit_or(bit) AS bits", *length_bounds
        )
        phrases = aggregate_by(
            terms, ["phrase", "n_tokens", "model"], "min(label) AS source_label"
        )
        self._openings = LookupTable(first_token_bitmap, "bucket", bounded=True)
        self._phrases = LookupTable(
            map_labels(phrases, profiles or {}), "phrase", "n_tokens"
        )
        self.lookups = [self._openings, self._phrases]

    def find(
        self, sentences: DataFrame, model_filter: str = "true", keep_all: bool = False
    ) -> DataFrame:
        """Add a `chunks` layer of lexicon matches to `sentences`.

        `model_filter` is a SQL predicate on `model` and the sentence's scalar columns, allowing
        per-note model selection. Sentences with no matches may be dropped unless `keep_all` is set.
        """
        is_match = f"source_label IS NOT NULL AND ({model_filter})"
        candidates = self._phrases.join(self._candidate_phrases(sentences, keep_all))
        candidates = candidates.filter(f"stands_in OR {is_match}")
        resolved_chunks = resolve_overlaps_by_group(
            "chunks", LONGEST_FIRST, within="model"
        )
        grouped = collect_token_layer(
            candidates, sentences, "chunks", CHUNK_FIELDS, where=is_match
        )
        return grouped.withColumn("chunks", expr(resolved_chunks))

    def _candidate_phrases(self, sentences: DataFrame, keep_all: bool) -> DataFrame:
        """Generate the token n-grams that pass the first-token bitmap and term length bounds.

        For short sentences, each match carries the sentence's layers. For long sentences, or when
        `keep_all` is set, the first token is kept as a placeholder row for the sentence (flagged
        `stands_in`), whether or not it matches.
        """
        is_placeholder = f"({IS_FIRST_TOKEN_ROW} AND ({keep_all} OR NOT {IS_SHORT}))"
        remaining = "size(pieces) - tok_id"
        lengths = f"if(shortest <= {remaining}, sequence(shortest, least(longest, {remaining})), NULL)"
        ngram = "slice(pieces, tok_id + 1, n_tokens)"
        original = strip(f"array_join({ngram}, '')")
        normalised = normalise_text(f"array_join({ngram}, ' ')")
        return (
            self._openings.join(
                explode_tokens(sentences).selectExpr(
                    "*", *_bitmap_position_exprs("token")
                )
            )
            .filter(f"(bits & bit) != 0 OR {is_placeholder}")
            .selectExpr("*", f"explode_outer({lengths}) AS n_tokens")
            .selectExpr(
                *passthrough_columns(sentences, f"{IS_SHORT} OR {IS_FIRST_TOKEN_ROW}"),
                f"{is_placeholder} AS stands_in",
                "tok_id",
                "n_tokens",
                "tok_id AS tok_begin",
                "tok_id + n_tokens - 1 AS tok_end",
                f"if(n_tokens = 1, lower(token), ltrim({normalised})) AS phrase",
                f"if(n_tokens = 1, token, {original}) AS chunk",
                f"{token_end_expr('tok_id + n_tokens - 1')} AS end",
            )
            .selectExpr("*", "end + 1 - length(chunk) AS begin")
        )
