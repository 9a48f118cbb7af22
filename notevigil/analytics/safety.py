"""Drug safety metrics over coded drug and event pairs.

The inputs are `Analyser.coded_pairs` or `Analyser.drug_links`. Rows are always pre-aggregated
before a shuffle, and windows only run over aggregates, whose groups are bounded by the number of
codes or days. This avoids task skew when one drug, event or patient dominates the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from notevigil.functions.sql import literal
from notevigil.labels import ADE, CODE_PAIR, CODE_SYSTEMS, DRUG, RELATED
from notevigil.operators.frames import aggregate_by, top_k_per_group
from notevigil.operators.graphs import transitive_closure
from notevigil.operators.joins import LookupTable
from notevigil.sources.scratch import stage

# A signal requires at least this many cases and a 95% confidence interval entirely above 1.
MIN_SIGNAL_CASES = 3
Z_95 = 1.96

_CODE_PAIR_SQL = ", ".join(CODE_PAIR)


def _aggregate_cases(pairs: DataFrame, *note_columns: str) -> DataFrame:
    """Aggregate to one row per note and code pair, with the count as `n_pairs`."""
    return aggregate_by(
        pairs, ["doc_id", *note_columns, *CODE_PAIR], "count(*) AS n_pairs"
    )


def count_code_pairs(pairs: DataFrame) -> DataFrame:
    """Count pairs, notes and patients per code pair, with the first and last `written_at` date."""
    return aggregate_by(
        _aggregate_cases(pairs, "patient_id", "written_at"),
        CODE_PAIR,
        "sum(n_pairs) AS n_pairs",
        "count(*) AS n_notes",
        "count(DISTINCT patient_id) AS n_patients",
        "date(min(written_at)) AS first_day",
        "date(max(written_at)) AS last_day",
    )


def find_top_partners(pairs: DataFrame, k: int) -> DataFrame:
    """Return each code's top `k` partner codes by note count, with their `share` of its total."""
    stack_expr = f"""stack(2,
        {literal(DRUG)}, drug_code, event_code,
        {literal(ADE)}, event_code, drug_code) AS (entity, code, partner_code)"""
    shares = (
        aggregate_by(_aggregate_cases(pairs), CODE_PAIR, "count(*) AS n_notes")
        .selectExpr(stack_expr, "n_notes")
        .selectExpr(
            "*", "n_notes / sum(n_notes) OVER (PARTITION BY entity, code) AS share"
        )
    )
    ranked = top_k_per_group(shares, k, "entity, code", "n_notes DESC, partner_code")
    return ranked.select("entity", "code", "rank", "partner_code", "n_notes", "share")


def compute_disproportionality_signals(pairs: DataFrame) -> DataFrame:
    """Compute each code pair's 2x2 contingency table, reporting odds ratio and `signal` flag."""
    counts = stage(aggregate_by(_aggregate_cases(pairs), CODE_PAIR, "count(*) AS a"))
    n_cases = counts.selectExpr("coalesce(sum(a), 0)").first()[0]
    ci_lower_factor = f"exp(-{literal(Z_95)} * sqrt(1 / a + 1 / b + 1 / c + 1 / d))"
    return (
        counts.selectExpr(
            "*",
            "sum(a) OVER (PARTITION BY drug_code) - a AS b",
            "sum(a) OVER (PARTITION BY event_code) - a AS c",
        )
        .selectExpr("*", f"{n_cases}L - a - b - c AS d")
        .selectExpr(
            "*", "if(least(b, c, d) > 0, double(a) * d / (double(b) * c), NULL) AS ror"
        )
        .selectExpr(
            "*", f"if(least(b, c, d) > 0, ror * {ci_lower_factor}, NULL) AS ror_low"
        )
        .selectExpr(
            "*", f"coalesce(a >= {MIN_SIGNAL_CASES} AND ror_low > 1, false) AS signal"
        )
    )


def _add_drug_only_rows(links: DataFrame) -> DataFrame:
    """Add a copy of each link with a null `event_code`, for drug-level aggregation."""
    events = "if(drug_code IS NULL, NULL, array_distinct(array(event_code, NULL)))"
    return links.withColumn("event_code", expr(f"explode({events})"))


def compute_quarterly_trends(links: DataFrame) -> DataFrame:
    """Count notes per code pair and `written_at` quarter, relative to all notes with the drug."""
    quarterly_links = _add_drug_only_rows(links.dropna(subset="written_at")).selectExpr(
        "doc_id", *CODE_PAIR, "trunc(date(written_at), 'quarter') AS quarter"
    )
    counts = aggregate_by(
        quarterly_links.distinct(), [*CODE_PAIR, "quarter"], "count(*) AS n_notes"
    )
    drug_note_count = "max(if(event_code IS NULL, n_notes, NULL)) OVER (PARTITION BY drug_code, quarter)"
    pair_window = f"OVER (PARTITION BY {_CODE_PAIR_SQL} ORDER BY quarter)"
    is_consecutive = f"lag(quarter) {pair_window} = add_months(quarter, -3)"
    return (
        counts.selectExpr("*", f"{drug_note_count} AS n_drug_notes")
        .dropna(subset="event_code")
        .selectExpr(
            "*",
            "n_notes / n_drug_notes AS rate",
            f"if({is_consecutive}, lag(n_notes) {pair_window}, 0) AS previous_n",
            f"sum(n_notes) {pair_window} AS total_n",
        )
    )


def compute_time_to_onset(links: DataFrame) -> DataFrame:
    """Summarise days from a patient's first drug note to their first note with each code pair.

    The median is exact, and is computed from a histogram of delays rather than a list of patients.
    """
    valid_links = _add_drug_only_rows(links.dropna(subset=["patient_id", "written_at"]))
    first_dates = aggregate_by(
        valid_links, ["patient_id", *CODE_PAIR], "date(min(written_at)) AS day"
    )
    delays = first_dates.selectExpr(
        *CODE_PAIR,
        "datediff(day, min(day) OVER (PARTITION BY patient_id, drug_code)) AS days",
    ).dropna(subset="event_code")
    histogram = aggregate_by(delays, [*CODE_PAIR, "days"], "count(*) AS n").selectExpr(
        "*",
        f"sum(n) OVER (PARTITION BY {_CODE_PAIR_SQL} ORDER BY days) AS up_to",
        f"sum(n) OVER (PARTITION BY {_CODE_PAIR_SQL}) AS total",
    )
    median_low, median_high = (
        f"min(if(2 * up_to {op} total, days, NULL))" for op in (">=", ">")
    )
    return aggregate_by(
        histogram,
        CODE_PAIR,
        "sum(n) AS n_patients",
        "sum(if(days = 0, n, 0)) AS n_same_day",
        f"({median_low} + {median_high}) / 2 AS median_days",
        "max(days) AS max_days",
    )


def find_ancestor_groups(terminology: DataFrame) -> DataFrame:
    """Collect all ancestor codes as `groups` for each `code_system` and `code` with a parent."""
    edges = terminology.dropna(subset="parent_code").select(
        "code_system", "code", "parent_code"
    )
    ancestors = transitive_closure(edges.toDF("scope", "source", "target"))
    groups = aggregate_by(
        ancestors, ["scope", "source"], "collect_list(target) AS groups"
    )
    return stage(groups.toDF("code_system", "code", "groups"))


def roll_up_pairs(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Count notes and pairs per drug group and event group. Each code is also its own group.

    Cases are repartitioned by note before the explode, so only totals are shuffled afterwards.
    """
    ancestor_lookup = LookupTable(groups, "code_system", "code")
    cases = _aggregate_cases(pairs).repartition("doc_id")
    for side, entity in (("drug", DRUG), ("event", ADE)):
        keyed = cases.selectExpr(
            "*",
            f"{literal(CODE_SYSTEMS[entity])} AS code_system",
            f"{side}_code AS code",
        )
        cases = ancestor_lookup.join(keyed).selectExpr(
            "* EXCEPT (code_system, code, groups)",
            f"explode(array_union(array(code), nvl(groups, array()))) AS {side}_group",
        )
    keys = ["drug_group", "event_group"]
    per_note = aggregate_by(cases, ["doc_id", *keys], "sum(n_pairs) AS n_pairs")
    return aggregate_by(
        per_note, keys, "count(*) AS n_notes", "sum(n_pairs) AS n_pairs"
    )


def count_drug_combination_events(pairs: DataFrame) -> DataFrame:
    """Count how often each pair of drug codes is related to the same event mention.

    Mentions in a note with the same set of drugs are aggregated before the set is exploded.
    """
    note_keys = ["doc_id", "patient_id"]
    multi_drug_events = aggregate_by(
        pairs.selectExpr(*note_keys, "event.begin", *CODE_PAIR),
        [*note_keys, "event_code", "begin"],
        "sort_array(collect_set(drug_code)) AS drugs",
    ).filter("size(drugs) > 1")
    drug_pairs = (
        aggregate_by(
            multi_drug_events, [*note_keys, "event_code", "drugs"], "count(*) AS n"
        )
        .selectExpr("*", "posexplode(drugs) AS (i, drug_code_a)")
        .selectExpr("*", "explode(slice(drugs, i + 2, size(drugs))) AS drug_code_b")
    )
    keys = ["drug_code_a", "drug_code_b", "event_code"]
    return aggregate_by(
        aggregate_by(drug_pairs, [*note_keys, *keys], "sum(n) AS n"),
        keys,
        "sum(n) AS n_mentions",
        "count(*) AS n_notes",
        "count(DISTINCT patient_id) AS n_patients",
    )


def find_conflicting_relations(pairs: DataFrame) -> DataFrame:
    """Find code pairs labelled both related and unrelated for a patient, with the latest label."""
    sort_key = """struct(written_at, doc_id, least(drug.begin, event.begin),
        greatest(drug.begin, event.begin), relation)"""
    relation_counts = aggregate_by(
        pairs.dropna(subset="patient_id"),
        ["patient_id", *CODE_PAIR],
        f"count_if(relation = {literal(RELATED)}) AS n_related",
        f"count_if(relation != {literal(RELATED)}) AS n_not_related",
        f"max({sort_key}) AS latest",
    )
    return relation_counts.filter("n_related > 0 AND n_not_related > 0").selectExpr(
        "* EXCEPT (latest)",
        "latest.relation AS last_relation",
        "latest.doc_id AS last_doc_id",
    )


def select_top_evidence(pairs: DataFrame, k: int) -> DataFrame:
    """Return the `doc_id` and `sent_id` of the top `k` sentences by `score` per code pair."""
    scores = aggregate_by(
        pairs, [*CODE_PAIR, "doc_id", "sent_id"], "max(score) AS score"
    )
    return top_k_per_group(scores, k, _CODE_PAIR_SQL, "score DESC, doc_id, sent_id")


def compute_site_reporting_rates(
    notes: DataFrame, related_pairs: DataFrame
) -> DataFrame:
    """Compare observed and expected notes with a related pair per site, adjusted for note type.

    `notes` has one row per note and `related_pairs` one per related pair. Both must include `site`
    and `note_type`.
    """
    strata = ["site", "note_type"]
    flagged = (
        related_pairs.select("doc_id", *strata)
        .distinct()
        .selectExpr(*strata, "true AS is_flag")
    )
    counts = aggregate_by(
        flagged.union(notes.selectExpr(*strata, "false")),
        strata,
        "count_if(NOT is_flag) AS n_notes",
        "count_if(is_flag) AS n_flagged",
    )
    type_window = "OVER (PARTITION BY note_type)"
    return aggregate_by(
        counts.selectExpr(
            "*", f"sum(n_flagged) {type_window} / sum(n_notes) {type_window} AS usual"
        ),
        ["site"],
        "sum(n_notes) AS n_notes",
        "sum(n_flagged) AS n_flagged",
        "sum(n_flagged) / sum(n_notes) AS rate",
        "sum(n_notes * usual) AS expected",
        "try_divide(sum(n_flagged), sum(n_notes * usual)) AS ratio",
    )
