"""Analytics for clinical coders: code separability, match quality and code frequency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, struct

from notevigil.operators.close_pairs import find_pairs_within_radius
from notevigil.operators.encoding import encode_text
from notevigil.operators.frames import aggregate_by, top_k_per_group
from notevigil.operators.graphs import connected_components
from notevigil.operators.joins import join_skewed
from notevigil.operators.neighbours import SearchCriteria, build_index
from notevigil.sources.scratch import stage

# Squared distance thresholds for treating two codes as confusable and two texts as variants.
COLLISION_SQUARED_RADIUS = 0.25
VARIANT_SQUARED_RADIUS = 0.36

# 2^14 registers keep an HLL sketch under 16 kB, with a standard error below 1%.
SKETCH_BITS = 14

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def find_terminology_collisions(
    index: DataFrame, squared_radius: float = COLLISION_SQUARED_RADIUS
) -> DataFrame:
    """Find code pairs in the same system with terms within the radius, and their closest terms.

    The index must contain unit vectors, as produced by the built-in text encoders.
    """
    terms = index.selectExpr(
        "code_system AS space", "struct(code, term) AS id", "vector"
    )
    term_pairs = find_pairs_within_radius(terms, squared_radius).select(
        "space", "one.*", "other.*", "squared_distance"
    )
    term_pairs = term_pairs.toDF(
        "space", "code_a", "term_a", "code_b", "term_b", "squared_distance"
    )
    closest_pairs = aggregate_by(
        term_pairs.filter("code_a < code_b"),
        ["space", "code_a", "code_b"],
        "min(struct(squared_distance, term_a, term_b)) AS closest",
    )
    return closest_pairs.selectExpr(
        "space AS code_system",
        "code_a",
        "code_b",
        "closest.term_a",
        "closest.term_b",
        "sqrt(closest.squared_distance) AS distance",
    )


def cluster_text_variants(
    text_counts: DataFrame, squared_radius: float = VARIANT_SQUARED_RADIUS
) -> DataFrame:
    """Cluster mention texts into the connected components of their near-neighbour graph.

    Adds the cluster's most frequent text as `canonical` and its number of texts as `family_size`.
    """
    nodes = stage(text_counts.selectExpr("*", "entity || ' ' || text AS node"))
    points = nodes.select("entity", "node", encode_text("text")).toDF(
        "space", "id", "vector"
    )
    roots = connected_components(
        find_pairs_within_radius(points, squared_radius).select("one", "other")
    )
    members = nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    clusters = aggregate_by(
        members,
        ["root"],
        "min(struct(-n_mentions, text)).text AS canonical",
        "count(*) AS family_size",
    )
    return join_skewed(members, clusters, ["root"], "node").drop("root", "node")


def find_nearest_labelled_neighbours(
    embeddings: DataFrame, dimensions: int
) -> DataFrame:
    """Find each valid vector's nearest labelled neighbour, excluding itself, and compare labels.

    Identical vectors are queried once, and only the top two of them can be returned as a match, so
    a large group of duplicates costs no more than a pair.
    """
    is_finite = "coalesce(abs(x) < float('inf'), false)"
    is_valid = f"size(embedding) = {dimensions} AND forall(embedding, x -> {is_finite})"
    digest = "xxhash64(embedding) || ':' || xxhash64(1, embedding) AS digest"
    valid_vectors = embeddings.filter(is_valid)
    valid_vectors = stage(
        valid_vectors.selectExpr("vec_id", "label", "embedding AS vector", digest)
    )
    entries = top_k_per_group(
        valid_vectors.dropna(subset="label"), 2, "digest", "label, vec_id"
    ).selectExpr("'given' AS space", "label AS code", "vec_id AS nearest_id", "vector")
    queries = aggregate_by(
        valid_vectors, ["digest"], "'given' AS space", "any_value(vector) AS vector"
    )
    neighbours = aggregate_by(
        build_index(entries).search(queries, SearchCriteria(k=2)),
        ["digest"],
        "sort_array(collect_list(struct(rank, nearest_id, code, squared_distance))) AS near",
    )
    return (
        join_skewed(
            valid_vectors.drop("vector"), neighbours, ["digest"], "vec_id", "left"
        )
        .selectExpr("*", "get(near, if(near[0].nearest_id = vec_id, 1, 0)) AS other")
        .selectExpr(
            "vec_id",
            "other.nearest_id",
            "other.code",
            "sqrt(other.squared_distance) AS distance",
            "other.code = label AS agrees",
        )
    )


def compute_match_distance_quantiles(
    coded_mentions: DataFrame, by: list[str]
) -> DataFrame:
    """Count exact term matches and estimate the p50, p90 and p99 match distance per group."""
    quantiles = (
        f"percentile_approx(distance, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY}) AS p"
    )
    counts = ("count(distance) AS n", "count_if(distance = 0) AS n_exact")
    return (
        aggregate_by(coded_mentions, by, *counts, quantiles)
        .filter("n > 0")
        .selectExpr("* EXCEPT (p)", "p[0] AS p50", "p[1] AS p90", "p[2] AS p99")
    )


def build_patient_sketches(coded_mentions: DataFrame) -> DataFrame:
    """Build a patient HLL sketch and mention count per entity, code and `received_at` quarter."""
    period = "year(received_at) || '-Q' || quarter(received_at) AS period"
    return aggregate_by(
        coded_mentions.dropna(subset="patient_id").selectExpr("*", period),
        ["entity", "code", "period"],
        "count(code) AS n_mentions",
        f"hll_sketch_agg(patient_id, {SKETCH_BITS}) AS sketch",
    ).filter("n_mentions > 0")


def estimate_patients_per_code(sketches: DataFrame) -> DataFrame:
    """Estimate distinct `patients` from `build_patient_sketches`, per period and for 'all'."""
    return aggregate_by(
        sketches.withColumn("period", expr("explode(array(period, 'all'))")),
        ["entity", "code", "period"],
        "sum(n_mentions) AS n_mentions",
        "hll_sketch_estimate(hll_union_agg(sketch)) AS patients",
    )


def compute_cohort_prevalence(
    coded_mentions: DataFrame, members: DataFrame, n_all_notes: int
) -> DataFrame:
    """Compute the share of notes that mention each code, per cohort and overall.

    `members` has one row per `cohort` and `doc_id`.
    """
    code_keys = ["entity", "code"]
    per_note = stage(coded_mentions.select("doc_id", *code_keys).distinct()).dropna(
        subset="code"
    )
    overall = aggregate_by(
        per_note, code_keys, f"try_divide(count(*), {n_all_notes}L) AS overall_share"
    )
    cohort_sizes = aggregate_by(members, ["cohort"], "count(*) AS cohort_notes")
    return (
        aggregate_by(
            per_note.join(members, "doc_id"),
            ["cohort", *code_keys],
            "count(*) AS n_notes",
        )
        .join(cohort_sizes, "cohort")
        .withColumn("share", expr("n_notes / cohort_notes"))
        .join(overall, code_keys)
        .select(
            "cohort", *code_keys, "n_notes", "cohort_notes", "share", "overall_share"
        )
    )


def stratified_sample(
    mentions: DataFrame, strata: list[str], size: int, seed: int = 0
) -> DataFrame:
    """Sample up to `size` mentions per stratum, adding rank `draw` and stratum size `n_stratum`.

    Mentions are ordered by a hash of their position, so the sample is deterministic.
    """
    keyed = stage(mentions).withColumn("stratum", struct(*strata))
    order_by = f"xxhash64({seed}, doc_id, begin), doc_id, begin"
    sizes = aggregate_by(keyed, ["stratum"], "count(*) AS n_stratum")
    return (
        top_k_per_group(keyed, size, "stratum", order_by, "draw")
        .join(sizes, "stratum")
        .drop("stratum")
    )
