"""Resolve mentions to their nearest terminology codes.

A *surface form* is a mention's lower-cased text. Resolution does not depend on context, so each
distinct surface form is encoded and searched once, regardless of how often it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from notevigil.functions.batches import from_matrix
from notevigil.functions.encoders import encode_trigrams
from notevigil.functions.sql import literal
from notevigil.functions.text import strip
from notevigil.labels import CODE_SYSTEMS
from notevigil.operators.encoding import (
    AnyEncoder,
    compute_fingerprint,
    validate_encoder,
    with_vectors,
)
from notevigil.operators.joins import LookupTable
from notevigil.operators.neighbours import (
    BroadcastIndex,
    CellIndex,
    SearchCriteria,
    build_index,
    search_blocks,
)
from notevigil.operators.packs import stage_serialized
from notevigil.sources.scratch import stage

HAS_TERM = f"coalesce({strip('term')}, '') != ''"

MATCH_TYPE = "struct<code: string, term: string, distance: double>"

# Approximate search probes this multiple of sqrt(number of cells).
APPROXIMATE_PROBE_SHARE = 2.0

# A task's match cache is cleared once it exceeds this many surface forms.
MAX_CACHED_TEXTS = 200_000


class SavedIndex(NamedTuple):
    """A persisted code index: entries with their `cell` assignments, and the cell centroids."""

    entries: DataFrame
    clusters: DataFrame


AnyIndex = DataFrame | SavedIndex


def get_entries_and_clusters(index: AnyIndex) -> tuple[DataFrame, DataFrame | None]:
    """Return the index entries with a `space` column, and the clusters if the index was saved."""
    entries, clusters = index if isinstance(index, SavedIndex) else (index, None)
    cell_cols = [] if clusters is None else ["cell"]
    return (
        entries.selectExpr(
            "code_system AS space", "code", "term", "vector", *cell_cols
        ),
        clusters,
    )


def get_index_fingerprint(index: AnyIndex) -> str | None:
    """Return the fingerprint of the encoder used to build a code index."""
    entries = index.entries if isinstance(index, SavedIndex) else index
    return entries.schema["vector"].metadata.get("encoder")


def code_system_expr(entity: str) -> str:
    """Build SQL mapping an entity label to its code system, ignoring case; null if unmapped."""
    system_by_label = {label.lower(): system for label, system in CODE_SYSTEMS.items()}
    return f"try_element_at({literal(system_by_label)}, lower({entity}))"


def route_by_label(df: DataFrame) -> DataFrame:
    """Add the `code_system` that each row's `entity` is resolved against."""
    return df.withColumn("code_system", expr(code_system_expr("entity")))


def chunks_to_documents(mentions: DataFrame) -> DataFrame:
    """Add `text`, the lower-cased `chunk` used as encoder input."""
    return mentions.withColumn("text", expr("lower(chunk)"))


def count_surface_forms(mentions: DataFrame) -> DataFrame:
    """Count mentions per `entity` and `text` as `n_mentions`."""
    grouped = chunks_to_documents(mentions).groupBy("entity", "text")
    return grouped.agg(expr("count(*) AS n_mentions"))


def embed_chunks(
    mentions: DataFrame, encoder: AnyEncoder = encode_trigrams
) -> DataFrame:
    """Add each mention's `code_system` and the `vector` of its surface form."""
    documents = route_by_label(chunks_to_documents(mentions))
    return with_vectors(documents, "text", encoder).drop("text")


def distinct_entries(terminology: DataFrame) -> DataFrame:
    """Trim and lower-case non-blank terms, then deduplicate on `code_system`, `code` and `term`."""
    term = f"lower({strip('term')}) AS term"
    return (
        terminology.filter(HAS_TERM).selectExpr("code_system", "code", term).distinct()
    )


def index_terminology(
    terminology: DataFrame, encoder: AnyEncoder = encode_trigrams
) -> DataFrame:
    """Embed the `distinct_entries`, storing the encoder fingerprint in the `vector` metadata."""
    index = with_vectors(distinct_entries(terminology), "term", encoder)
    return index.withMetadata(
        "vector", {"encoder": compute_fingerprint(index.sparkSession, encoder)}
    )


class CodeResolver:
    """Finds the nearest terms in an index, breaking ties by ascending code, then term."""

    def __init__(
        self,
        index: AnyIndex,
        encoder: AnyEncoder = encode_trigrams,
        approximate: bool = False,
    ):
        """`index`, saved or not, must be built by `index_terminology` with the same encoder."""
        entries, clusters = get_entries_and_clusters(index)
        self._encoder = encoder
        self._made_by = get_index_fingerprint(index)
        validate_encoder(entries.sparkSession, self._made_by, encoder)
        if approximate:
            self._index = CellIndex(entries, APPROXIMATE_PROBE_SHARE, clusters=clusters)
        else:
            self._index = build_index(entries, clusters)

    def nearest(self, surface_forms: DataFrame, k: int = 1) -> DataFrame:
        """Find the `k` nearest codes by `entity` and `text`. Input rows must be distinct.

        Adds `rank`, `code`, `term` and `distance`. Surface forms with no candidates are dropped.
        """
        routed = surface_forms.withColumn("space", expr(code_system_expr("entity")))
        queries = with_vectors(routed, "text", self._encoder)
        matches = self._index.search(queries, SearchCriteria(k, distinct_first=k > 1))
        return matches.selectExpr(
            "* EXCEPT (space, squared_distance)", "sqrt(squared_distance) AS distance"
        )

    def attach_codes(self, mentions: DataFrame) -> DataFrame:
        """Add `code`, `term` and `distance` for each `entity` and `chunk`; null if unmatched."""
        matched = self._with_matches(mentions, match=("entity", "chunk"))
        coded = matched.selectExpr("* EXCEPT (match)", "match.*")
        return coded.withMetadata("distance", {"encoder": self._made_by})

    def attach_pair_codes(self, pairs: DataFrame) -> DataFrame:
        """Add `drug_code` and `event_code` for the nullable `drug` and `event` structs."""
        matched = self._with_matches(
            pairs,
            of_drug=("drug.entity", "drug.chunk"),
            of_event=("event.entity", "event.chunk"),
        )
        return matched.selectExpr(
            "* EXCEPT (of_drug, of_event)",
            "of_drug.code AS drug_code",
            "of_event.code AS event_code",
        )

    def _with_matches(self, df: DataFrame, **sources: tuple[str, str]) -> DataFrame:
        """Add a `MATCH_TYPE` column for each (entity, chunk) expression pair in `sources`.

        With a broadcast index and the cheap default encoder, each task resolves its surface
        forms locally without a shuffle. Otherwise searches are expensive enough to justify
        deduplicating the surface forms globally and joining the matches back.
        """
        if isinstance(self._index, BroadcastIndex) and self._encoder is encode_trigrams:
            return df.withColumns(
                {name: self._in_task(*exprs) for name, exprs in sources.items()}
            )

        df = stage_serialized(df)
        queries = [
            df.selectExpr(f"{entity} AS entity", f"lower({chunk}) AS text")
            for entity, chunk in sources.values()
        ]
        matches = self.nearest(
            reduce(DataFrame.union, queries).dropna().distinct()
        ).selectExpr(
            "entity AS asked_entity",
            "text AS asked_text",
            "struct(code, term, distance) AS found",
        )
        lookup = LookupTable(stage(matches), "asked_entity", "asked_text")
        for name, (entity, chunk) in sources.items():
            join_keys = (f"{entity} AS asked_entity", f"lower({chunk}) AS asked_text")
            df = lookup.join(df.selectExpr("*", *join_keys))
            df = df.drop(*lookup.keys).withColumnRenamed("found", name)
        return df

    def _in_task(self, entity: str, chunk: str) -> Column:
        blocks = self._index.blocks
        cache: dict[str, tuple] = {}
        match_type = pa.struct(
            {"code": pa.string(), "term": pa.string(), "distance": pa.float64()}
        )

        def search(keys: list[str]) -> Iterator[tuple[str, tuple]]:
            spaces, texts = zip(*(key.split(" ", 1) for key in keys))
            vectors = from_matrix(encode_trigrams(texts))
            queries = pa.table({"key": keys, "space": spaces, "vector": vectors})
            for hits in search_blocks(blocks.value, queries, SearchCriteria()):
                for hit in hits.to_pylist():
                    yield hit["key"], (
                        hit["code"],
                        hit["term"],
                        np.sqrt(hit["squared_distance"]),
                    )

        @arrow_udf(MATCH_TYPE)
        def find_nearest_code(query_keys: pa.Array) -> pa.Array:
            encoded = query_keys.dictionary_encode()
            keys = encoded.dictionary.to_pylist()
            if len(cache) > MAX_CACHED_TEXTS:
                cache.clear()
            if cache_misses := [key for key in keys if key not in cache]:
                cache.update(search(cache_misses))
            return pa.array([cache.get(key) for key in keys], match_type).take(
                encoded.indices
            )

        return find_nearest_code(
            expr(f"{code_system_expr(entity)} || ' ' || lower({chunk})")
        )
