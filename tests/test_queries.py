"""Tests that compare deterministic queries with their reference SQL on edge-case data."""

from __future__ import annotations

import html
import re

import pytest

from notevigil.cli import QUERIES
from notevigil.queries import specification
from tests.sql import assert_same_rows

SPECIFIED_QUERIES = sorted(filter(specification.is_specified, QUERIES))


@pytest.mark.parametrize("name", ["embed_tokens", "code_candidates"])
def test_results_match_sql_when_models_exceed_broadcast_threshold(
    spark, awkward_dir, awkward_db, nothing_broadcast, name
):
    assert_same_rows(
        QUERIES[name](spark, awkward_dir).toArrow(), awkward_db.result(name)
    )
