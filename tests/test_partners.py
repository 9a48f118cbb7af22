"""Tests for the data shuffled when collecting each mention's partners. All notes are synthetic."""

from __future__ import annotations

import re

import pytest

from notevigil import Analyser, DataFolder
from notevigil.operators import relations
from notevigil.operators.notes import get_latest_notes
from tests import clinic


@pytest.mark.parametrize(
    "of", ["mentions", relations.DRUG_MENTIONS_EXPR], ids=["all", "drugs"]
)
def test_block_contains_each_mention_once(clinic_data, monkeypatch, of):
    block_dfs, in_blocks = [], relations.in_blocks

    def in_blocks_spy(*args, **kwargs):
        block_dfs.append(in_blocks(*args, **kwargs))
        return block_dfs[-1]

    monkeypatch.setattr(relations, "in_blocks", in_blocks_spy)
    notes = get_latest_notes(clinic_data["notes"], "text").filter("doc_id = 1")
    Analyser(clinic_data).partners(notes, of)
    chunks = re.findall("chunk='(.*?)'", repr(block_dfs[0].collect()))
    assert chunks == ["Zorvex", "rash", "dry  mouth"]


def test_partners_are_matched_across_blocks(spark, tmp_path):
    n = relations.MENTIONS_PER_BLOCK + 3
    text = "zorvex " * n + "caused" + " rash" * n
    data = DataFolder(
        spark, clinic.write_folder(tmp_path, notes=[clinic.make_note(1, text)])
    )
    drugs, events = (
        [(match.start(), word) for match in re.finditer(word, text)]
        for word in ("zorvex", "rash")
    )
    partners_df = Analyser(data, max_distance=2 * n).partners(
        get_latest_notes(data["notes"], "text")
    )
    assert sorted(partners_df.select("begin", "chunk", "partners").collect()) == [
        *((*drug, events) for drug in drugs),
        *((*event, drugs) for event in events),
    ]
