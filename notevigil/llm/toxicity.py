"""Toxicity scoring with a small convolutional network and thresholds calibrated per language."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lead, struct

from notevigil.llm.fitting import collect_labelled_sample
from notevigil.llm.tables import PassthroughColumns
from notevigil.llm.text_cnn import TextCnn
from notevigil.llm.words import per_text
from notevigil.operators.frames import aggregate_by
from notevigil.operators.joins import LookupTable

# Number of equal-width score bins between 0 and 1 used to select thresholds.
STEPS = 1000


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 10_000,
    max_bytes: int = 24 << 20,
) -> TextCnn:
    """Train a toxicity classifier on `labels` (`doc_id`, `toxic` 0 or 1).

    Training uses a deterministic sample of untruncated labelled texts, capped at `max_rows` rows
    and `max_bytes` bytes, and runs full epochs until the loss converges. Rows with a null id, text
    or label are dropped, and texts are deduplicated per label. With no labelled text, the model
    gives every text the same low score.
    """
    texts, toxic = collect_labelled_sample(docs, labels, "toxic", max_rows, max_bytes)
    return TextCnn().fit(texts, toxic > 0)


def score_toxicity(docs: DataFrame, model: TextCnn) -> DataFrame:
    """Add a toxicity `score` from 0 to 1, computed from the full text alone.

    Null text is scored as empty, identical texts get the same score, and empty input returns an
    empty result. An existing `score` column is replaced, and all others pass through.
    """
    passthrough = PassthroughColumns(docs, "text")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    score = per_text(
        lambda texts: pa.array(broadcast_model.value.predict(texts)), "double"
    )
    return passthrough.restore(passthrough.rows.withColumn("score", score), "score")


def calibrate_thresholds(
    scored: DataFrame, labels: DataFrame, min_toxic: int = 5
) -> DataFrame:
    """Return the `threshold` that maximises `f1` for each `lang`, over all labelled rows of `scored`.

    Use held-out labels. Scores are aggregated into bins before the shuffle, and each threshold is
    the midpoint of the gap below the lowest bin it flags; ties go to the highest threshold. Null is
    treated as its own language. Languages with fewer than `min_toxic` toxic documents are omitted.
    """
    doc_labels = aggregate_by(
        labels.dropna(subset="toxic"), ["doc_id"], "max(int(toxic)) > 0 AS toxic"
    )
    binned = scored.selectExpr(
        "doc_id", "lang", f"floor(score * {STEPS}) AS step"
    ).distinct()
    agg_exprs = ("count_if(toxic) AS n_toxic", "count(*) AS n")
    histogram = aggregate_by(
        binned.join(doc_labels, "doc_id"), ["lang", "step"], *agg_exprs
    )
    lang_window = Window.partitionBy("lang")
    desc_window = lang_window.orderBy(desc("step"))
    total_toxic = F.sum("n_toxic").over(lang_window)
    true_positives = F.sum("n_toxic").over(desc_window)
    n_flagged = F.sum("n").over(desc_window)
    gap_start = lead("step", 1, -1).over(desc_window) + 1
    candidates = histogram.select(
        "lang",
        total_toxic.alias("all_toxic"),
        (2 * true_positives / (n_flagged + total_toxic)).alias("f1"),
        ((col("step") + gap_start) / 2 / STEPS).alias("threshold"),
    ).filter(col("all_toxic") >= min_toxic)
    best = aggregate_by(candidates, ["lang"], "max(struct(f1, threshold)) AS best")
    return best.select("lang", "best.threshold", "best.f1")


def flag_toxic(
    scored: DataFrame, thresholds: DataFrame, default: float = 0.5
) -> DataFrame:
    """Add the language's `threshold` (`default` if missing) and `flagged` (score >= threshold)."""
    passthrough = PassthroughColumns(scored, "lang", "score")
    join_key = struct("lang").alias("language")
    lookup = LookupTable(thresholds.select(join_key, "threshold"), "language")
    joined = lookup.join(passthrough.rows.select("*", join_key)).fillna(
        {"threshold": default}
    )
    flagged = joined.withColumn("flagged", expr("score >= threshold"))
    return passthrough.restore(flagged, "threshold", "flagged")
