"""Predefined queries that run the corpus operators on a data directory with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, get, lit, struct, xxhash64

from notevigil.llm import (
    clustering,
    curriculum,
    decontamination,
    extraction,
    language_model,
    licenses,
    near_duplicates,
    periodic_runs,
    quality_model,
    quality_rules,
    secret_scan,
    sharding,
    toxicity,
    unigram,
)
from notevigil.llm.subwords import SubwordTokenizer
from notevigil.llm.tables import read_table, repartition_if_small
from notevigil.operators.joins import join_skewed
from notevigil.sources.scratch import stage

N_SHARDS = 16

# Weights at the start, middle and end of training. They average 3, 1 and 2, and always sum to 6.
SCHEDULES = ((4.5, 3.0, 1.5), (0.5, 1.0, 1.5), (1.0, 2.0, 3.0))
BUDGET_SHARE, MAX_EPOCHS = 1.5, 2

# Phrases reported on every match, even when another rule overrides them.
WATCHED_PHRASES = (
    licenses.Signature("mit", "grant", "under the <mit> license"),
    licenses.Signature("apache-2", "name", "<apache> license version 2"),
    licenses.Signature("cc-by-nc", "grant", "<cc> by nc"),
)

# Map labels to ordinal grades: 0 = low quality and toxic, 1 = other low quality, 2 = good quality.
GOOD_GRADE = 2
GRADE_SQL = f"CASE quality WHEN 0 THEN if(toxic = 1, 0, 1) WHEN 1 THEN {GOOD_GRADE} END AS grade"

TOXICITY_HOLDOUT_PREDICATE = "crc32(binary(string(doc_id))) % 4 <=> 2"
TOXICITY_THRESHOLD = 0.3

LANGUAGE_MODEL_HOLDOUT_PREDICATE = "crc32(binary(string(doc_id))) % 10 <=> 0"


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"))


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 16 byte-balanced shards, and add a checksum."""
    docs = read_table(spark, data_dir, "documents")
    checksummed = docs.withColumn(
        "text_crc32", expr("crc32(binary(coalesce(text, '')))")
    )
    sharded = sharding.assign_shards(checksummed, n_shards=N_SHARDS).withColumn(
        "law", lit("bytes")
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it meets its language and source's thresholds."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    results = quality_rules.judge_quality(_read_documents(spark, data_dir))
    return results.select("doc_id", *count_cols, "base_failed", "kept", "failed_rules")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels and its `WATCHED_PHRASES` match count and positions."""
    signatures = [*WATCHED_PHRASES, *licenses.load_default_signatures()]
    scanned = licenses.scan_licenses(_read_documents(spark, data_dir), signatures)
    watched_matches = expr(f"filter(detections, d -> d.rule < {len(WATCHED_PHRASES)})")
    return scanned.withColumn("watched", watched_matches).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(watched)) AS n_base",
        "bigint(array_min(watched.first_word)) AS first_word",
        "bigint(array_max(watched.first_word)) AS last_word",
        "array_join(array_sort(array_distinct(watched.label)), ',') AS base_labels",
        "array_join(array_sort(array_union(watched.label, labels)), ',') AS labels",
        "score",
    )


def plan_mix(doc_sizes: DataFrame) -> DataFrame:
    """Plan a curriculum with a 150% word budget, assigning `SCHEDULES` to sources round-robin."""
    schedules = curriculum.assign_schedules_round_robin(doc_sizes, SCHEDULES)
    return curriculum.plan_curriculum(doc_sizes, schedules, BUDGET_SHARE, MAX_EPOCHS)


def shard_mix(mix_df: DataFrame) -> DataFrame:
    """Shard a saved data mix so that each shard's slots follow the full curriculum order.

    The partitioning tree does not split on source, so every shard gets its share of all sources.
    Positions and slots are computed on a narrow projection, and each text is shuffled once no
    matter how many times it is sampled.
    """
    row_key = struct(*mix_df.drop("text").columns, xxhash64("text")).alias("row")
    sharded = sharding.assign_shards(
        mix_df, ["lang", "n_chars"], n_shards=N_SHARDS, slots=False
    )
    doc_sizes = curriculum.with_sizes(sharded.withColumnRenamed("size", "n_bytes"))
    samples = stage(
        doc_sizes.select(row_key, "doc_id", "source", "size", "n_bytes", "shard")
    )
    positions = curriculum.with_positions(
        samples, curriculum.assign_schedules_round_robin(samples, SCHEDULES)
    )
    slots = sharding.assign_slots_by_position(stage(positions)).selectExpr(
        "row", "n_bytes AS size", "shard", "slot", "epoch", "position"
    )
    texts = mix_df.select("*", row_key).dropDuplicates(["row"])
    joined = join_skewed(stage(slots), texts, ["row"], "shard, slot")
    return joined.select(*mix_df.columns, *slots.columns[1:])


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sampled word counts and positions per document, ordered by first use, unused last."""
    doc_sizes = curriculum.with_sizes(_read_documents(spark, data_dir)).select(
        "doc_id", "source", "size"
    )
    return (
        plan_mix(stage(doc_sizes))
        .select("doc_id", "size", "source_size", "target", "taken", "positions")
        .orderBy(get("positions", 0).asc_nulls_last(), "doc_id")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document contains `benchmark` passages, and their locations."""
    benchmark = read_table(spark, data_dir, "benchmark")
    leaks = decontamination.find_leaks(_read_documents(spark, data_dir), benchmark)
    return leaks.select("doc_id", "contaminated", "leaks")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class, linking pairs at 80% two-word shingle overlap."""
    similarity = near_duplicates.SimilarityConfig(shingle_words=2)
    classes = near_duplicates.duplicate_classes(
        _read_documents(spark, data_dir), similarity
    )
    return classes.drop("text_hash")


def fit_and_grade_documents(docs: DataFrame, data_dir: str) -> DataFrame:
    """Grade `docs` with a model fitted to the labelled documents in `data_dir`."""
    spark = docs.sparkSession
    ratings = read_table(spark, data_dir, "labels").selectExpr("doc_id", GRADE_SQL)
    model = quality_model.fit_quality_model(
        read_table(spark, data_dir, "documents"), ratings
    )
    return quality_model.grade_documents(docs, model, min_grade=GOOD_GRADE)


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of good quality and `kept` flag."""
    graded = fit_and_grade_documents(_read_documents(spark, data_dir), data_dir)
    return graded.select("doc_id", "expected_grade", "tail_probability", "kept")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and apply both a fixed and a per-language threshold.

    A quarter of the labels is held out. One sixth of the remainder is used for calibration and the
    rest for training.
    """
    labels = read_table(spark, data_dir, "labels").filter(
        f"NOT {TOXICITY_HOLDOUT_PREDICATE}"
    )
    is_calibration = expr("pmod(hash(doc_id), 6) = 0")
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity_model(docs, labels.filter(~is_calibration))
    scored = stage(
        toxicity.score_toxicity(repartition_if_small(docs), model).select(
            "doc_id", "lang", "score"
        )
    )
    thresholds = stage(
        toxicity.calibrate_thresholds(scored, labels.filter(is_calibration))
    )
    return toxicity.flag_toxic(scored, thresholds, TOXICITY_THRESHOLD).selectExpr(
        "doc_id",
        f"{TOXICITY_HOLDOUT_PREDICATE} AS held_out",
        "score",
        f"int(score >= {TOXICITY_THRESHOLD}D) AS predicted",
        "threshold",
        "flagged",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's log10 probability under the attention model and a word unigram baseline.

    Both models are trained with 10% of the documents held out.
    """
    docs = _read_documents(spark, data_dir).selectExpr(
        "doc_id",
        "text",
        "xxhash64(text) AS text_hash",
        f"{LANGUAGE_MODEL_HOLDOUT_PREDICATE} AS held_out",
    )
    baseline = unigram.compute_unigram_scores(docs, docs.filter("NOT held_out"))
    tokenizer = SubwordTokenizer()
    encoded = stage(language_model.encode_texts(docs, tokenizer))
    model = language_model.fit_language_model(encoded.filter("NOT held_out"), tokenizer)
    join_key = "struct(doc_id, text_hash) AS key"
    scored = language_model.score_texts(encoded, tokenizer, model).selectExpr(
        "*", join_key
    )
    baseline_cols = ["n_tokens", "n_known", "train_tokens", "base_score"]
    return scored.join(baseline.selectExpr(join_key, *baseline_cols), "key").select(
        "doc_id", "held_out", *baseline_cols, "score", "n_subwords"
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate and markup."""
    extracted = extraction.extract_main_text(
        repartition_if_small(read_table(spark, data_dir, "pages"))
    )
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def summarise_runs(docs: DataFrame) -> DataFrame:
    """Return each document's run count, most repeated run, and run and collapsed-text checksums."""
    runs_df = periodic_runs.find_runs(docs).withColumn(
        "top", expr(periodic_runs.MOST_REPEATED_RUN_SQL)
    )
    lines = r"transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\n')"
    return runs_df.selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "top.*",
        "1000 * top.length DIV top.period AS exponent_milli",
        f"sha2(array_join({lines}, ''), 256) AS runs_sha256",
        "sha2(collapsed, 256) AS collapsed_sha256",
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign embeddings to 40 clusters, with distances, inertias and centroid checksums."""
    embeddings = read_table(spark, data_dir, "embeddings")
    result = clustering.cluster_vectors(
        embeddings, k=40, dimensions=64, iterations=5, seed=2
    )
    total_inertia = "if(every(inertia IS NOT NULL) OVER (), try_sum(inertia) OVER (), NULL) AS inertia"
    clusters = result.clusters().selectExpr(
        "cluster",
        "inertia AS cluster_inertia",
        total_inertia,
        "sha2(centroid, 256) AS centroid_sha256",
    )
    joined = result.members.join(broadcast(clusters), "cluster")
    return joined.select(*result.members.columns, *clusters.columns[1:])


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a checksum of the regex matches."""

    def format_spans(findings: str) -> str:
        spans = f"transform({findings}, f -> concat_ws(':', f.kind, f.start, f.end))"
        return f"array_join({spans}, ',')"

    count_exprs = (
        f"bigint(size(filter(secrets, f -> f.kind = '{rule.kind}'))) AS n_{rule.kind}"
        for rule in secret_scan.SECRET_PATTERNS
    )
    return secret_scan.scan_secrets(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        *count_exprs,
        f"sha2({format_spans('filter(secrets, f -> f.name IS NULL)')}, 256) AS base_sha256",
        f"{format_spans('secrets')} AS spans",
    )
