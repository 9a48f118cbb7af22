"""Entity mention reports, with related counts, pagination and relation edges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from notevigil.functions.sql import quoted
from notevigil.labels import ADE, DRUG
from notevigil.operators.frames import aggregate_by
from notevigil.operators.ordering import with_row_index
from notevigil.sources.scratch import stage

REPORT_COLUMNS = ("chunks", "begin", "end", "entity", "code", "relations")
REPORT_FIELDS = """
    chunks string, begin int, end int, entity string, code string, relations array<string>"""
REPORT_ORDER = ("doc_id", "entity", "begin")

# Pages ending within this many rows use a top-k query; later pages index the full report.
TOP_K_ROWS = 100_000


def fill_missing(report: DataFrame) -> DataFrame:
    """Replace null `code` with an empty string and null `relations` with an empty array."""
    return report.withColumns(
        {
            "code": expr("coalesce(code, '')"),
            "relations": expr("coalesce(relations, array())"),
        }
    )


def build_entity_report(
    mentions: DataFrame, note_columns: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Format mentions as report rows. Requires the `code` and `partners` columns."""
    aliased = mentions.selectExpr("*", "chunk AS chunks", "partners.chunk AS relations")
    return fill_missing(aliased).select(*map(quoted, note_columns), *REPORT_COLUMNS)


def build_pairs_report(
    mentions: DataFrame, note_columns: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Like `build_entity_report`, but replace `relations` with the `pairs` of both classes."""
    pair_expr = "struct(p.begin AS partner_begin, p.chunk AS partner, p.relation)"
    with_pairs = mentions.selectExpr(
        "*", f"transform(partners, p -> {pair_expr}) AS pairs"
    )
    report = build_entity_report(with_pairs, [*note_columns, "pairs"])
    return report.selectExpr("* EXCEPT (pairs, relations)", "pairs")


def diff_reports(old: DataFrame, new: DataFrame) -> DataFrame:
    """Full outer join two reports, returning each mention's old and new relations and `change`."""
    join_keys = ["doc_id", "begin", "end", "entity"]
    old, new = (
        report.selectExpr(*join_keys, f"struct(chunks, code, relations) AS {name}")
        for report, name in ((old, "old"), (new, "new"))
    )
    return old.join(new, join_keys, "full").selectExpr(
        *join_keys,
        "coalesce(old, new).chunks AS chunks",
        "coalesce(old, new).code AS code",
        "old.relations AS old_relations",
        "new.relations AS new_relations",
        """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'
            WHEN old.relations != new.relations THEN 'relinked' ELSE 'same' END AS change""",
    )


def explode_related_mentions(mentions: DataFrame) -> DataFrame:
    """Explode to one row per mention and partner; mentions without partners get null values."""
    return mentions.selectExpr(
        "* EXCEPT (partners)", "inline_outer(partners) AS (partner_begin, partner)"
    )


def count_entities(mentions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count mentions as `n`, grouped by the `by` columns and entity."""
    return mentions.groupBy(*by, "entity").agg(expr("count(*) AS n"))


def entity_count_matrix(counts: DataFrame) -> DataFrame:
    """Pivot counts into a diagonal entity-by-entity matrix for bar charts."""
    labelled = counts.selectExpr("entity", "entity AS label", "n")
    return labelled.groupBy("entity").pivot("label", [ADE, DRUG]).sum("n")


def relation_edges(pairs: DataFrame) -> DataFrame:
    """Aggregate pairs into per-note edges from drug text to event text, with pair count `n`."""
    edges = pairs.selectExpr(
        "doc_id", "drug.chunk AS drug", "event.chunk AS ade", "relation"
    )
    return edges.groupBy(*edges.columns).agg(expr("count(*) AS n"))


def get_report_page(
    report: DataFrame, page: int, page_size: int, top_k_rows: int = TOP_K_ROWS
) -> DataFrame:
    """Return the zero-based `page` of the report in `REPORT_ORDER`, with a `row_no` column."""
    if page < 0 or page_size < 1:
        raise ValueError("the page must be 0 or more and its size at least 1")
    offset = page * page_size
    order_by = ", ".join(REPORT_ORDER)
    if offset + page_size <= top_k_rows:
        top_rows = report.orderBy(*REPORT_ORDER).limit(offset + page_size)
        ranked = top_rows.selectExpr(
            f"row_number() OVER (ORDER BY {order_by}) - 1L AS row_no", "*"
        )
    else:
        ranked = with_row_index(stage(report), "row_no", *REPORT_ORDER)
    page_rows = ranked.filter(f"row_no >= {offset} AND row_no < {offset + page_size}")
    return page_rows.selectExpr("row_no", "* EXCEPT (row_no)")


def paginate_report(
    report: DataFrame, sort_by: Sequence[str], page_size: int
) -> DataFrame:
    """Return one row per page, with zero-based `page_no`, sorted `rows`, `n_total` and `n_pages`.

    The remaining columns break ties, so pages are deterministic regardless of partitioning.
    """
    if unknown := set(sort_by) - set(report.columns):
        raise ValueError(
            f"unknown sort columns {sorted(unknown)}; choose from {report.columns}"
        )
    if page_size < 1:
        raise ValueError("the page size must be at least 1")
    ranked = with_row_index(
        report, "row_no", *map(quoted, dict.fromkeys([*sort_by, *report.columns]))
    )
    n_total = ranked.count()
    with_page_no = ranked.selectExpr(
        f"row_no DIV {page_size} AS page_no",
        f"struct(row_no, struct({', '.join(map(quoted, report.columns))}) AS shown) AS row",
    )
    pages = aggregate_by(
        with_page_no, ["page_no"], "sort_array(collect_list(row)).shown AS rows"
    )
    return pages.selectExpr(
        "*", f"{n_total}L AS n_total", f"{-(-n_total // page_size)}L AS n_pages"
    )
