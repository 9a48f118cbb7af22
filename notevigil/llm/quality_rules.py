"""Quality rules with adaptive thresholds per language and source.

A fixed cutoff tuned for English prose rejects German for its long words and forums for their
symbols. Instead of hand-tuned limits, outlier fences are derived from each group's approximate
quantiles, computed with mergeable sketches. A group with no outliers loses no documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import grouping_id, struct

from notevigil.functions.sql import literal
from notevigil.llm.tables import WORD_PATTERN, PassthroughColumns
from notevigil.operators.frames import with_pushdown_barrier, aggregate_by
from notevigil.operators.joins import LookupTable
from notevigil.sources.scratch import stage


class QualityRule(NamedTuple):
    """A SQL signal over the count columns, with fences based on quantiles `tail` and 1 - `tail`.

    Zeros are excluded from the sketch, since they say nothing about the signal's typical magnitude
    when it is present.
    """

    name: str
    signal: str
    tail: float = 0.25
    two_sided: bool = False


# Most texts with a repeated phrase repeat it by chance, so that rule uses deciles.
QUALITY_RULES = (
    QualityRule("word_length", "word_chars / greatest(n_words, 1)", two_sided=True),
    QualityRule("symbols", "n_marks / greatest(n_words, 1)"),
    QualityRule("shouting", "n_capital_runs / greatest(n_words, 1)"),
    QualityRule("repeated_lines", "n_dup_lines / greatest(n_lines, 1)"),
    QualityRule("repeated_phrases", "n_repeat_words / greatest(n_words, 1)", tail=0.1),
)

# Distance from each quantile to its fence, as a multiple of the interquantile range.
FENCE_MULTIPLIER = 4.0

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capital_runs",
    "n_marks",
)

# Too short or too repetitive in any language. These documents are also excluded from the sketches.
BASE_FAILED_PREDICATE = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

# A quantile's rank error is at most the group's row count divided by this value.
SKETCH_ACCURACY = 10_000


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Add `COUNT_COLUMNS` and `base_failed` for each full text. Null text is treated as empty.

    `n_symbols` counts the characters #*$%&|<> and `n_marks` all punctuation and symbols. `n_lines`
    counts lines containing a word, `n_dup_lines` duplicates of an earlier line, and
    `n_repeat_words` words covered by any trigram that occurs more than once. Duplicate trigrams are
    found by sorting within each text, which takes O(n log n) time and needs no shuffle.
    """
    passthrough = PassthroughColumns(docs, "text")
    text = "coalesce(text, '')"
    df = with_pushdown_barrier(
        passthrough.rows,
        "words",
        f"regexp_extract_all({text}, {literal(WORD_PATTERN)}, 0)",
    )
    n_trigrams = "size(words) - 2"
    shifted = ", ".join(f"slice(words, {start}, {n_trigrams})" for start in (1, 2, 3))
    sorted_trigrams = f"sort_array(arrays_zip({shifted}, sequence(1, {n_trigrams})))"

    def equals_trigram_at(index: str) -> str:
        return " AND ".join(
            f"w.`{field}` = get(windows, {index}).`{field}`" for field in (2, 1, 0)
        )

    duplicates = f"filter(windows, (w, i) -> ({equals_trigram_at('i - 1')}) OR ({equals_trigram_at('i + 1')}))"
    covered_positions = f"array_distinct(flatten(transform({duplicates}, w -> sequence(w.`3`, w.`3` + 2))))"
    df = df.selectExpr(
        "*",
        f"if({n_trigrams} > 1, {sorted_trigrams}, NULL) AS windows",
        f"filter(split({text}, '\\n'), line -> line RLIKE {literal(WORD_PATTERN)}) AS lines",
    )
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": f"regexp_count({text}, {literal('[#*$%&|<>]')})",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": f"if(windows IS NULL, 0, size({covered_positions}))",
        "n_lines": "size(lines)",
        "n_capital_runs": f"regexp_count({text}, {literal(r'\p{Lu}+')})",
        "n_marks": f"regexp_count({text}, {literal(r'[\p{P}\p{S}]')})",
    }
    df = df.withColumns(
        {name: F.expr(count_exprs[name]).cast("long") for name in COUNT_COLUMNS}
    )
    df = df.withColumn("base_failed", F.expr(BASE_FAILED_PREDICATE))
    return passthrough.restore(df, *COUNT_COLUMNS, "base_failed")


def fit_thresholds(
    metrics: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    multiplier: float = FENCE_MULTIPLIER,
    min_docs: int = 20,
) -> DataFrame:
    """Compute each rule's `limits` (low, high and basis) per `lang` and `source` in `metrics`.

    A group with fewer than `min_docs` values for a rule falls back to its language's quantiles,
    then to those of the corpus; `basis` records which was used. If the corpus also has too few, the
    limits are null. A null language or source is treated as a regular grouping value.
    """
    sketches = []
    for rule in rules:
        value = f"if(base_failed, NULL, nullif(double({rule.signal}), 0))"
        probabilities = literal([rule.tail, 1 - rule.tail])
        quantiles = f"percentile_approx({value}, {probabilities}, {SKETCH_ACCURACY})"
        sketches.append(f"if(count({value}) >= {min_docs}, {quantiles}, NULL)")
    # Each group merges one partial sketch per task, so scale the task count with the cluster
    # size rather than the corpus size.
    n_tasks = int(metrics.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groupings = metrics.coalesce(n_tasks).rollup("lang", "source")
    group_quantiles = F.expr(f"array({', '.join(sketches)}) AS of_group")
    rollup_df = stage(groupings.agg(grouping_id().alias("level"), group_quantiles))
    rollup_df = rollup_df.withColumn("language", struct("lang"))
    language_df = rollup_df.filter("level = 1").selectExpr(
        "language", "of_group AS of_language"
    )
    corpus_quantiles = aggregate_by(
        rollup_df.filter("level = 3"), [], "first(of_group)"
    ).scalar()
    group_df = LookupTable(language_df, "language").join(rollup_df.filter("level = 0"))
    limits = (
        f"{literal(rule.name)}, {_build_fences_expr(rule, i, multiplier)}"
        for i, rule in enumerate(rules)
    )
    return group_df.withColumn("of_corpus", corpus_quantiles).selectExpr(
        "lang", "source", f"named_struct({', '.join(limits)}) AS limits"
    )


def _build_fences_expr(rule: QualityRule, index: int, multiplier: float) -> str:
    quantiles = {
        basis: f"of_{basis}[{index}]" for basis in ("group", "language", "corpus")
    }
    lower, upper = (f"coalesce({', '.join(quantiles.values())})[{i}]" for i in (0, 1))
    margin = f"{literal(multiplier)} * ({upper} - {lower})"
    low = f"{lower} - {margin}" if rule.two_sided else "double(NULL)"
    basis = " ".join(
        f"WHEN {expr} IS NOT NULL THEN '{name}'" for name, expr in quantiles.items()
    )
    return f"named_struct('low', {low}, 'high', {upper} + {margin}, 'basis', CASE {basis} END)"


def apply_thresholds(
    metrics: DataFrame,
    thresholds: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
) -> DataFrame:
    """Add `failed_rules` and `kept` (whether the document passes the base check and every rule).

    Limits are inclusive. Documents in a group without thresholds pass every rule.
    """
    passthrough = PassthroughColumns(
        metrics, "lang", "source", *COUNT_COLUMNS, "base_failed"
    )
    join_key = struct("lang", "source").alias("group")
    df = LookupTable(thresholds.select(join_key, "limits"), "group").join(
        passthrough.rows.select("*", join_key)
    )
    failures = ", ".join(
        f"if({rule.signal} < limits.{rule.name}.low OR {rule.signal} > limits.{rule.name}.high, "
        f"{literal(rule.name)}, NULL)"
        for rule in rules
    )
    df = df.withColumn("failed_rules", F.expr(f"array_compact(array({failures}))"))
    df = df.withColumn("kept", F.expr("NOT base_failed AND size(failed_rules) = 0"))
    return passthrough.restore(df, "kept", "failed_rules")


def judge_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = QUALITY_RULES, min_docs: int = 20
) -> DataFrame:
    """Compute text metrics, then fit and apply thresholds, reading each text once.

    Returns every row without its `text`. Null and empty texts fail the base check. Duplicate rows
    are all counted and returned, and empty input gives empty output. Existing columns with the
    output names are overwritten; all others pass through. To retain the text, or to filter a later
    batch with the same thresholds, call the three steps directly.
    """
    metrics = stage(compute_text_metrics(docs).drop("text"))
    thresholds = stage(fit_thresholds(metrics, rules, min_docs=min_docs))
    return apply_thresholds(metrics, thresholds, rules)
