"""Top-k similarity search over drug profiles (sets of reported events)."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from notevigil.functions.batches import list_sizes
from notevigil.operators.frames import aggregate_by, top_k_per_group
from notevigil.operators.joins import LookupTable, join_skewed
from notevigil.operators.tiles import compare_in_tiles
from notevigil.sources.scratch import stage

# Number of profiles on each side of a tile, and number of events per matrix multiplication.
PROFILES_PER_TILE = 1_024
EVENT_BATCH_SIZE = 2_048

_MATCH_SCHEMA = "profile string, other_code string, n_shared bigint, similarity double"
_MATCH_ORDER = "similarity DESC, other_code"
_ALL_DRUGS_CELL = "0L"


def find_similar_profiles(
    pairs: DataFrame, k: int, tile_profiles: int = PROFILES_PER_TILE
) -> DataFrame:
    """For each drug code, find the top `k` other drugs by Jaccard `similarity` of event codes.

    Uses prefix filtering: a drug is first compared with drugs that share its rarest events, giving
    a lower bound on its k-th best similarity. A candidate with none of the i rarest of its n events
    scores at most (n - i) / n, so common events can be pruned. Intersection sizes are computed by
    tiled matrix multiplication, and identical profiles are queried once.
    """
    drugs = aggregate_by(
        pairs, ["drug_code"], "sort_array(collect_set(event_code)) AS events"
    )
    drugs = stage(drugs.selectExpr("*", "md5(to_json(events)) AS profile"))
    search = ProfileSearch(drugs, k + 1, tile_profiles)
    top_matches = stage(search.best_matches(search.needed_visits()))
    neighbours = join_skewed(drugs, top_matches, ["profile"], "drug_code").filter(
        "other_code != drug_code"
    )
    ranked = top_k_per_group(neighbours, k, "drug_code", _MATCH_ORDER)
    return ranked.select("drug_code", "rank", "other_code", "n_shared", "similarity")


class ProfileSearch:
    """Top-`k` drug search per profile. A cell is the posting list for one event, or all drugs."""

    def __init__(self, drugs: DataFrame, k: int, tile_profiles: int):
        self.k, self.tile_profiles = k, tile_profiles
        entries = stage(top_k_per_group(drugs, k, "profile", "drug_code"))
        self.n_entries = entries.count()
        self.queries = entries.filter("rank = 1").select("profile", "events")
        cells = f"array_union(transform(events, e -> xxhash64(e)), array({_ALL_DRUGS_CELL}))"
        self.placed = entries.selectExpr(
            "drug_code", "events", f"explode({cells}) AS cell"
        )
        self.sizes = stage(aggregate_by(self.placed, ["cell"], "count(*) AS n_rows"))

        query_events = self.queries.selectExpr(
            "profile", "size(events) AS n", "explode(events) AS event"
        )
        query_events = query_events.selectExpr("*", "xxhash64(event) AS cell")
        frequency_window = "OVER (PARTITION BY profile ORDER BY n_rows, event)"
        self.options = stage(
            join_skewed(
                query_events, self.sizes, ["cell"], "profile", sizes=self.sizes
            ).selectExpr(
                "*",
                f"(n + 1 - row_number() {frequency_window}) / n AS ceiling",
                f"lag(n_rows, 1, 0) {frequency_window} < {k} AS is_rarest",
            )
        )

    def needed_visits(self) -> DataFrame:
        """Return the `cells` to probe for each profile and their candidate count (`rivals`)."""
        initial_matches = self.best_matches(
            self._visits(self.options.filter("is_rarest"))
        )
        lower_bounds = initial_matches.filter(f"rank = {self.k}").select(
            "profile", "similarity"
        )
        candidate_cells = self.options.join(lower_bounds, "profile", "left")
        return self._visits(
            candidate_cells.filter("ceiling >= coalesce(similarity, 0)")
        )

    def _visits(self, candidate_cells: DataFrame) -> DataFrame:
        """Collect each profile's cells, or use the all-drugs cell if a full scan costs no more."""
        return aggregate_by(
            candidate_cells,
            ["profile"],
            f"if(sum(n_rows) < {self.n_entries}, collect_list(cell), array({_ALL_DRUGS_CELL})) AS cells",
            f"least(sum(n_rows), {self.n_entries}) AS rivals",
        )

    def best_matches(self, probes: DataFrame) -> DataFrame:
        """Return each profile's top matches within its probed cells, with their `rank`."""
        queries = stage(self.queries.join(probes, "profile"))
        queries = queries.selectExpr("profile", "events", "explode(cells) AS cell")
        lane_counts = aggregate_by(
            queries, ["cell"], f"ceil(count(*) / {self.tile_profiles}) AS lanes"
        )
        shard_counts = self.sizes.selectExpr(
            "cell", f"ceil(n_rows / {self.tile_profiles}) AS shards"
        )
        layout = LookupTable(stage(lane_counts.join(shard_counts, "cell")), "cell")
        matches = compare_in_tiles(
            layout.join(queries, "inner"),
            layout.join(self.placed, "inner"),
            partial(_find_top_k_matches, k=self.k),
            StructType.fromDDL(_MATCH_SCHEMA),
        )
        return top_k_per_group(matches.distinct(), self.k, "profile", _MATCH_ORDER)


def _build_indicator_matrix(profiles: pa.Table, events: pa.Array) -> np.ndarray:
    event_lists = profiles["events"].combine_chunks()
    col_idx = np.asarray(pc.index_in(event_lists.flatten(), events).fill_null(-1))
    row_idx = np.repeat(np.arange(len(event_lists)), list_sizes(event_lists))
    matrix = np.zeros((len(event_lists), len(events)), np.float32)
    matrix[row_idx[col_idx >= 0], col_idx[col_idx >= 0]] = 1
    return matrix


def _find_top_k_matches(queries: pa.Table, entries: pa.Table, k: int) -> pa.Table:
    entries = entries.sort_by("drug_code")
    events = pc.unique(pc.list_flatten(queries["events"]))
    events = events.filter(pc.is_in(events, pc.list_flatten(entries["events"])))
    intersection_sizes = np.zeros((len(queries), len(entries)))
    for start in range(0, len(events), EVENT_BATCH_SIZE):
        batch = events.slice(start, EVENT_BATCH_SIZE)
        intersection_sizes += (
            _build_indicator_matrix(queries, batch)
            @ _build_indicator_matrix(entries, batch).T
        )

    union_sizes = (
        list_sizes(queries["events"])[:, None]
        + list_sizes(entries["events"])
        - intersection_sizes
    )
    similarity = intersection_sizes / union_sizes
    top_k_idx = np.argsort(-similarity, kind="stable")[:, :k]
    row_idx, rank_idx = np.nonzero(
        np.take_along_axis(intersection_sizes, top_k_idx, axis=1)
    )
    col_idx = top_k_idx[row_idx, rank_idx]
    return pa.table(
        {
            "profile": queries["profile"].take(row_idx),
            "other_code": entries["drug_code"].take(col_idx),
            "n_shared": intersection_sizes[row_idx, col_idx].astype(np.int64),
            "similarity": similarity[row_idx, col_idx],
        }
    )
