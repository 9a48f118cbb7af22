"""Schema definitions and validation for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from notevigil.functions.sql import quoted

MODEL_SCHEMAS = {
    "lexicon": "model string, term string, label string",
    "label_profiles": "model string, source_label string, label string",
    "terminology": """
        code_system string, code string, term string, parent_code string, added_on date""",
    "word_vectors": "token string, vector array<float>",
    "tagger_weights": "model string, feature string, tag string, weight double",
    "pos_ranks": "pos string, pos_rank int",
    "arc_weights": "dep_pos string, head_pos string, head_offset int, weight double",
    "relation_weights": "feature string, weight double",
}

# Model kinds that are only produced by training, so they are not required in a data folder.
FITTED_SCHEMAS = {"parser_weights": "model string, feature bigint, weight double"}

SCHEMAS = {
    "notes": """
        doc_id bigint, revision int, patient_id bigint, site string, note_type string,
        written_at timestamp_ntz, received_at timestamp_ntz, text string""",
    "review_requests": """
        request_id bigint, cohort string, doc_id bigint, model string,
        requested_at timestamp_ntz""",
    "labelled_sentences": """
        sentence_id bigint, fold string, text string,
        tokens array<struct<token: string, char_begin: int, char_end: int, pos: string,
                            head_id: int, ade_tag: string, drug_tag: string>>""",
    "labelled_pairs": """
        pair_id bigint, sentence_id bigint, drug_from int, drug_to int, ade_from int, ade_to int,
        related int""",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    **MODEL_SCHEMAS,
}


def get_schema(table_name: str) -> str:
    """Return the DDL schema of an input table or a fitted model."""
    return (SCHEMAS | FITTED_SCHEMAS)[table_name]


class SchemaError(ValueError):
    """A declared column is missing from a table or has the wrong type."""


def enforce_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Select the table's declared columns, or raise a `SchemaError` listing every mismatch."""
    expected_schema = StructType.fromDDL(get_schema(table_name))
    actual_types = dict(df.dtypes)
    errors = [
        f"{field.name} should be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaError(f"not a valid {table_name} table: {'; '.join(errors)}")
    return df.selectExpr(*map(quoted, expected_schema.names))
