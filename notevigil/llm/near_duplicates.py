"""Cluster near-duplicate documents using min-max hashing and exact Jaccard verification.

Each permutation yields two signature values, the minimum and maximum hash of a shingle set. Each
matches between two sets with a probability equal to their Jaccard similarity (Ji et al. 2013), so
half as many permutations are needed as for plain MinHash.

Candidate pairs are never materialised. Identical sets are first deduplicated into one node. The
members of each LSH bucket are then grouped by the bucket's leader and compared in bounded-size
tiles that emit only a spanning forest. The first pass assigns each node to a single leader, which
resolves a group of close duplicates in linear time. The second pass compares the unmatched nodes
with their entire candidate group. Groups with many unmatched nodes, such as pages that share a
template, are first split by prefix filtering on their rarest shingles, which loses no edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit, struct, xxhash64

from notevigil.functions.batches import from_matrix, to_lists
from notevigil.llm.tables import PassthroughColumns
from notevigil.llm.words import (
    WordSpans,
    combine_hashes,
    per_text,
    mix64,
    iter_text_slices,
)
from notevigil.operators.frames import scalar_columns, aggregate_by, top_k_per_group
from notevigil.operators.graphs import EDGES_PER_BATCH, connected_components
from notevigil.operators.joins import LookupTable, join_skewed, prefilter_by_keys
from notevigil.session import prepare_session
from notevigil.sources.scratch import stage

# A tile holds two blocks, each of about this many sets or shingles, whichever is reached first.
BLOCK_SETS, BLOCK_SHINGLES = 1024, 1 << 20

# Split a candidate group if the first pass leaves more than this many members unmatched.
LOOSE_CROWD = 128

# Number of shingles permuted, or expanded into matrix columns, per batch.
SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for candidate generation.

    A text's shingle set is its distinct n-grams of `shingle_words` words, with A-Z lowercased; a
    shorter text is a single shingle. Shingles are identified by 64-bit hashes. Two sets match if
    their Jaccard similarity is at least `percent`%. Half of the bands hold minima and half maxima.
    With the defaults, the false negative rate is 1 in 80,000 for a pair at exactly 80% similarity
    and 1 in 100 million at 85%.
    """

    shingle_words: int = 5
    percent: int = 80
    n_bands: int = 48
    band_rows: int = 7

    def __post_init__(self):
        if min(self.shingle_words, self.percent, self.n_bands, self.band_rows) < 1:
            raise ValueError("all settings of a similarity must be positive")
        if self.n_bands % 2:
            raise ValueError("minima and maxima need an even number of bands")

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingle hashes in sorted order."""
        words = WordSpans(texts)
        ngram_hashes = [words.hashes()]
        while len(ngram_hashes) < self.shingle_words:
            ngram_hashes.append(
                combine_hashes(
                    ngram_hashes[-1][:-1], ngram_hashes[0][len(ngram_hashes) :]
                )
            )
        for start, count in zip(words.bounds.tolist(), words.counts.tolist()):
            size = max(min(count, self.shingle_words), 1)
            shingles = np.sort(ngram_hashes[size - 1][start : start + count - size + 1])
            yield np.concatenate(
                [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
            )

    def shingle_lists(self, texts: pa.Array) -> pa.Array:
        """Return the shingle sets as an Arrow list array."""
        sets = list(self.shingle_sets(texts))
        return to_lists(np.concatenate(sets).view(np.int64), list(map(len, sets)))

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute min-max hash signatures, indexed by (set, min or max, permutation)."""
        seeds = np.arange(1, self.n_bands * self.band_rows // 2 + 1, dtype=np.uint64)
        multipliers = (mix64(seeds).astype(np.uint32) | np.uint32(1))[:, None]
        signatures = np.zeros((len(sets), 2, len(seeds)), np.uint32)
        signatures[:, 0] = np.iinfo(np.uint32).max
        for (min_hashes, max_hashes), shingles in zip(signatures, sets):
            for start in range(0, len(shingles), SHINGLE_BATCH_SIZE):
                batch = shingles[start : start + SHINGLE_BATCH_SIZE]
                permuted = multipliers * batch.astype(np.uint32)
                np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
                np.maximum(max_hashes, permuted.max(axis=1), out=max_hashes)
        return signatures

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Compute each text's shingle count, shingle set digest and LSH bucket for every band."""
        sets = list(self.shingle_sets(texts))
        bands = self.signatures(sets).reshape(len(sets), self.n_bands, self.band_rows)
        buckets = np.arange(self.n_bands, dtype=np.uint64)
        for row in range(self.band_rows):
            buckets = combine_hashes(buckets, bands[:, :, row])
        columns = {
            "n_shingles": pa.array(map(len, sets), pa.int64()),
            "digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            "buckets": from_matrix(buckets.view(np.int64)),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def duplicate_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the smallest ID in the row's connected component, and `kept` is true if it
    equals `doc_id`. Only `doc_id` and `text` are read. Null or blank text has no shingles and
    matches nothing. A row with a null ID is still matched by its text, but `component_id` is null
    only if the component has no other ID. Rows that share an ID are distinguished by text, and
    duplicate rows get identical results. Texts are never truncated. Empty input gives empty output.
    """
    prepare_session(docs.sparkSession)
    keyed_docs = docs.select(_row_key(), "text")
    sketch = per_text(
        similarity.sketch, "n_shingles long, digest binary, buckets array<long>"
    )
    sketches = stage(
        keyed_docs.select("key", sketch.alias("sketch")).select("key", "sketch.*")
    )
    sets = _deduplicate_shingle_sets(sketches)
    edges = _find_similarity_edges(keyed_docs, sets, similarity, block_sets)
    components = connected_components(
        edges.coalesce(edges.count() // EDGES_PER_BATCH + 1)
    )

    sets_with_roots = stage(
        sets.join(components, "node", "left").selectExpr(
            "digest", "n_rows", "first_id", "node", "coalesce(root, node) AS root"
        )
    )
    component_ids = aggregate_by(sets_with_roots, ["root"], "min(first_id) AS first_id")
    labelled_sets = join_skewed(
        sets_with_roots.drop("first_id"), component_ids, ["root"], "node"
    )
    labelled_docs = join_skewed(
        sketches.drop("buckets"),
        labelled_sets,
        ["digest"],
        "key",
        "left",
        sizes=sets_with_roots,
    )
    return labelled_docs.selectExpr(
        "key.*",
        "n_shingles",
        "if(n_shingles = 0, key.doc_id, first_id) AS component_id",
    ).withColumn("kept", expr("doc_id <=> component_id"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster, also deduplicating repeated rows."""
    clusters = duplicate_classes(docs, similarity).withColumn(
        "key", struct("doc_id", "text_hash")
    )
    keep_flags = aggregate_by(
        clusters, ["key"], "every(kept) AS kept", "count(*) AS n_rows"
    )
    duplicate_lookup = LookupTable(
        stage(keep_flags.filter("NOT kept OR n_rows > 1").drop("n_rows")), "key"
    )
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    flagged_docs = duplicate_lookup.join(passthrough.rows.select("*", _row_key()))
    tiebreaker = f"xxhash64({', '.join(scalar_columns(flagged_docs))})"
    deduplicated = top_k_per_group(
        flagged_docs.filter("kept"), 1, "key", tiebreaker
    ).drop("rank")
    return passthrough.restore(
        flagged_docs.filter("kept IS NULL").unionByName(deduplicated)
    )


def _row_key() -> Column:
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("key")


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one `node` per distinct non-empty shingle set, with a representative row's `key`.

    The most duplicated sets get the lowest node IDs and so become bucket leaders, because they
    tend to be the originals that near-duplicates are closest to.
    """
    sets = aggregate_by(
        sketches.filter("n_shingles > 0"),
        ["digest"],
        "count(*) AS n_rows",
        "min(key.doc_id) AS first_id",
        "min(key) AS key",
        "first(n_shingles) AS n_shingles",
        "first(buckets) AS buckets",
    )
    node_expr = (
        "monotonically_increasing_id() - shiftleft(floor(log2(n_rows)), 56) AS node"
    )
    return stage(sets.selectExpr("*", node_expr))


def _build_candidate_groups(sets: DataFrame) -> DataFrame:
    """Return (`leader`, `node`) rows such that any two nodes in the same bucket share a leader."""
    members = sets.selectExpr("node", "n_shingles", "explode(buckets) AS bucket")
    buckets = aggregate_by(
        members, ["bucket"], "min(node) AS leader", "count(*) AS n_rows"
    )
    shared_buckets = stage(buckets.filter("n_rows > 1"))
    members = prefilter_by_keys(members, shared_buckets.select("bucket"))
    with_leaders = join_skewed(
        members, shared_buckets, ["bucket"], "node", sizes=shared_buckets
    )
    return stage(with_leaders.select("leader", "node", "n_shingles").distinct())


def _find_similarity_edges(
    keyed_docs: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
    block_sets: int,
) -> DataFrame:
    """Return (`node`, `root`) edges that connect all similar nodes in each candidate group."""
    candidates = _build_candidate_groups(sets)
    candidate_keys = stage(
        sets.select("key", "node").join(candidates, "node", "left_semi")
    )
    texts = prefilter_by_keys(keyed_docs, candidate_keys.select("key")).dropDuplicates(
        ["key"]
    )
    texts = stage(texts.join(candidate_keys, "key").select("node", "text"))

    def verify_candidates(members: DataFrame) -> DataFrame:
        assignments = _deal(members, block_sets).join(texts, "node")
        tiles = assignments.selectExpr(
            "explode(tiles) AS tile", "node", "text"
        ).repartition("tile")
        sorted_tiles = tiles.sortWithinPartitions("tile", "node")
        return stage(
            sorted_tiles.mapInArrow(
                lambda batches: _build_spanning_forests(batches, similarity),
                "node long, root long",
            )
        )

    min_leaders = aggregate_by(
        candidates, ["node", "n_shingles"], "min(leader) AS leader"
    )
    initial_groups = min_leaders.filter("node != leader").unionByName(
        candidates.filter("node = leader")
    )
    first_pass_edges = verify_candidates(
        initial_groups.selectExpr("*", "node = leader AS apart")
    )

    with_roots = candidates.join(first_pass_edges, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    leader_roots = with_roots.filter("node = leader").selectExpr(
        "leader", "root AS home"
    )
    sizes = candidates.withColumn("n_rows", lit(1))
    match_status = join_skewed(
        with_roots, leader_roots, ["leader"], "node", sizes=sizes
    )
    match_status = stage(
        match_status.selectExpr("*", "root NOT IN (leader, home) AS apart")
    )
    group_aggs = ("count(*) AS n_rows", f"count_if(apart) > {LOOSE_CROWD} AS is_loose")
    groups_to_split = stage(
        aggregate_by(match_status, ["leader"], *group_aggs).filter("is_loose")
    )
    if groups_to_split.isEmpty():
        return first_pass_edges.union(verify_candidates(match_status))

    flagged = join_skewed(
        match_status, groups_to_split, ["leader"], "node", "left", sizes=groups_to_split
    )
    nodes = flagged.filter("is_loose").select("node", "root", "n_shingles").distinct()
    regrouped = _regroup_by_rare_shingles(nodes.join(texts, "node"), similarity)
    members = (
        flagged.filter("is_loose IS NULL").select(regrouped.columns).union(regrouped)
    )
    members = aggregate_by(
        members, ["leader", "node", "n_shingles"], "any(apart) AS apart"
    )
    return first_pass_edges.union(verify_candidates(members))


def _regroup_by_rare_shingles(
    nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Regroup so any two similar nodes with different roots share a group, one flagged `apart`.

    Uses prefix filtering (Xiao et al. 2008) with shingles in a global order, rarest first. The
    intersection of two similar sets lies entirely at or after their first shared shingle. For
    threshold t, it covers at least t of either set and 2t / (1 + t) of the smaller one, so that
    shingle is in the smaller set's indexing prefix (`is_host`). A shingle in no indexing prefix,
    such as template text in pages with enough unique content, generates no candidates.
    """
    sets = nodes.withColumn("text", per_text(similarity.shingle_lists, "array<long>"))
    shingles = stage(sets).selectExpr("* EXCEPT (text)", "explode(text) AS shingle")
    counts = stage(
        aggregate_by(shingles, ["shingle"], "count(*) AS n_rows").filter("n_rows > 1")
    )
    suffix_length = "bigint(row_number() OVER (PARTITION BY node ORDER BY n_rows DESC, shingle)) AS rest"
    percent = similarity.percent
    prefixes = stage(
        join_skewed(shingles, counts, ["shingle"], "node", sizes=counts)
        .selectExpr("* EXCEPT (n_rows)", suffix_length)
        .filter(f"100 * rest >= {percent} * n_shingles")
        .selectExpr(
            "*", f"{100 + percent} * rest >= {2 * percent} * n_shingles AS is_host"
        )
    )
    root_aggs = ("count(*) AS n", "count_if(is_host) AS n_hosts", "min(node) AS leader")
    groups = aggregate_by(
        aggregate_by(prefixes, ["shingle", "root"], *root_aggs),
        ["shingle"],
        "sum(n) AS n_rows",
        "sum(n_hosts) AS n_hosts",
        "sum(n) - max(n) AS n_strangers",
        "max_by(root, n) AS home",
        "min(leader) AS leader",
    )
    groups = stage(groups)
    # Every relevant pair includes an `is_host` node and a node outside the most common root.
    apart_expr = "if(n_hosts < n_strangers, is_host, root != home) AS apart"
    mixed_groups = groups.filter("n_hosts > 0 AND n_strangers > 0")
    joined = join_skewed(prefixes, mixed_groups, ["shingle"], "node", sizes=groups)
    return joined.selectExpr("leader", "node", "n_shingles", apart_expr)


def _deal(members: DataFrame, block_sets: int) -> DataFrame:
    """Assign `tiles` so each `apart` member is compared with every other member of its group.

    Members are hashed into separate blocks by their `apart` flag. A tile is a pair of blocks, at
    least one of them `apart`. Singleton groups and groups with no `apart` members get no tiles.
    """
    members = stage(members.select("leader", "node", "n_shingles", "apart"))
    weight = f"greatest(n_shingles, {BLOCK_SHINGLES // block_sets})"
    block_counts = aggregate_by(
        members,
        ["leader"],
        f"ceil(sum({weight}) FILTER (WHERE apart) / {BLOCK_SHINGLES}) AS n_apart",
        f"ceil(nvl(sum({weight}) FILTER (WHERE NOT apart), 1) / {BLOCK_SHINGLES}) AS n_other",
        "count(*) AS n_members",
    ).filter("n_apart > 0 AND n_members > 1")
    block_id = "if(apart, pmod(xxhash64(node), n_apart), n_apart + pmod(xxhash64(node), n_other))"
    paired_blocks = (
        "array_remove(sequence(0L, n_apart + if(apart, n_other, 0) - 1), block)"
    )
    tile_id = "xxhash64(leader, least(block, partner), greatest(block, partner))"
    return (
        join_skewed(members, block_counts, ["leader"], "node")
        .withColumn("block", expr(block_id))
        .selectExpr(
            "node", f"transform({paired_blocks}, partner -> {tile_id}) AS tiles"
        )
    )


def _build_spanning_forests(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Link each node to its component's lowest node per tile. Requires (tile, node) sort order."""

    def iter_members() -> Iterator[tuple[int, int, np.ndarray]]:
        for batch in batches:
            chunks = map(similarity.shingle_sets, iter_text_slices(batch["text"]))
            sets = (shingles for chunk in chunks for shingles in chunk)
            yield from zip(batch["tile"].to_pylist(), batch["node"].to_pylist(), sets)

    def iter_edges() -> Iterator[dict[str, int]]:
        for _, tile in groupby(iter_members(), itemgetter(0)):
            _, nodes, sets = zip(*tile)
            for index, root in enumerate(
                _find_component_roots(_build_adjacency_matrix(sets, similarity.percent))
            ):
                if root != index:
                    yield {"node": nodes[index], "root": nodes[root]}

    for edge_batch in batched(iter_edges(), 10_000):
        yield pa.RecordBatch.from_pylist(edge_batch)


def _build_adjacency_matrix(sets: tuple[np.ndarray, ...], percent: int) -> np.ndarray:
    """Threshold exact pairwise Jaccard similarity, using matrix products over shared shingles."""
    sizes = np.array([len(shingles) for shingles in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    is_repeat = np.diff(shingles[order]) == 0
    equals_prev = np.r_[False, is_repeat]
    equals_next = np.r_[is_repeat, False]
    is_shared = equals_prev | equals_next
    row_indices = np.repeat(np.arange(len(sets)), sizes)[order[is_shared]]
    col_indices = np.cumsum(~equals_prev[is_shared]) - 1
    intersections = np.zeros((len(sets), len(sets)))
    for start in range(0, col_indices.max(initial=-1) + 1, SHINGLE_BATCH_SIZE):
        batch = slice(
            *np.searchsorted(col_indices, [start, start + SHINGLE_BATCH_SIZE])
        )
        incidence = np.zeros(
            (len(sets), col_indices[batch][-1] - start + 1), np.float32
        )
        incidence[row_indices[batch], col_indices[batch] - start] = 1
        intersections += incidence @ incidence.T
    np.fill_diagonal(intersections, sizes)
    return 100 * intersections >= percent * (sizes[:, None] + sizes - intersections)


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    roots = np.arange(len(adjacency))
    while True:
        min_roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
        if (min_roots == roots).all():
            return roots
        roots = min_roots[min_roots]
