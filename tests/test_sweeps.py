"""Tests for training on datasets that span many blocks. Examples are synthetic."""

from __future__ import annotations

import random

import pytest

from notevigil.operators.joins import BROADCAST_LIMIT_KEY
from notevigil.operators.word_parsing import WordParser
from notevigil.training import consensus


@pytest.fixture
def session(spark, monkeypatch):
    """Return a session where training fails if it shuffles one row per block and feature."""
    monkeypatch.delattr(consensus, "_agree")
    return spark.newSession()


def test_parser_is_broadcast_based_on_array_size(session, capsys):
    session.conf.set(BROADCAST_LIMIT_KEY, 16_000)
    parser = WordParser(
        session.range(1_000).selectExpr("id AS feature", "1D AS weight")
    )
    parser.parse(
        session.sql("SELECT array(struct(1L word_key, 2L pos_key)) context")
    ).explain()
    assert "Exchange" not in capsys.readouterr().out
