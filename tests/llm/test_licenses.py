"""Test license detection rules and overlap resolution. The notices are synthetic."""

from __future__ import annotations

import random
import re

import pytest

from notevigil.llm import queries
from notevigil.llm.licenses import Signature, scan_licenses, load_default_signatures
from tests.llm.corpus import make_documents_df, words_of

NOTICES = {
    "Released UNDER the\nMIT-License.": ["mit"],
    "Er kam mit dem Zug, und MIT liegt bei Boston.": [],
    "This is not licensed under the MIT license.": [],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    "Licensed under the Apache License, Version 2.0": ["apache-2"],
    "the GNU Lesser General Public License, version 3": ["lgpl-3"],
    "the GNU Affero General Public License v3.0": ["agpl-3"],
    "Dual: GPLv2, or the 3-clause BSD license.": ["bsd-3-clause", "gpl-2"],
    "CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
    "a Creative Commons Attribution-NonCommercial-NoDerivatives licence": [
        "cc-by-nc-nd"
    ],
    "https://creativecommons.org/licenses/by-sa/4.0/": ["cc-by-sa"],
    "© 2020. Tous droits réservés.": ["all-rights-reserved"],
    "It is compatible with the GPL license.": [],
}


def test_assigns_most_specific_license_labels(spark):
    rows = scan_licenses(make_documents_df(spark, list(NOTICES))).collect()
    assert {row.text: row.labels for row in rows} == NOTICES
    assert all((row.score > 0) == bool(row.labels) and row.score <= 1 for row in rows)


def test_default_signatures_are_unique_and_valid():
    signatures = load_default_signatures()
    assert len({signature.pattern for signature in signatures}) == len(signatures) > 200
    assert all(
        re.compile(signature.regex()) and signature.keywords()
        for signature in signatures
    )
    with pytest.raises(ValueError, match="exactly one"):
        Signature("mit", "name", "no keyword").keywords()


def test_matches_long_signature_and_rejects_unbounded_patterns(spark):
    words = " ".join(f"w{i}" for i in range(40))
    signatures = [
        Signature("long", "text", rf"<key> {words}(?: \w+){{1,30}} (?:the )?end")
    ]
    assert signatures[0].reach() == 72
    docs = make_documents_df(spark, [f"key {words}{' x' * 30} the end"])
    assert scan_licenses(docs, signatures).first().labels == ["long"]
    for pattern in ("<a> .* b", r"<a>(?: \w+)+", "<a>[^x]{2,}", r"(a b) <c> \1"):
        with pytest.raises(ValueError, match="bounded number of words"):
            scan_licenses(docs, [Signature("endless", "name", pattern)])


def test_keyword_prefilter_has_no_false_negatives(spark):
    rng = random.Random(4)
    words = " ".join(NOTICES).split()
    snippets = [" ".join(words[i : i + 8]) for i in range(len(words))]
    texts = [" ".join(rng.choices(snippets, k=12)) for _ in range(60)]
    patterns = [
        re.sub(r"<([\w|]+)>", r"(?:\1)", sig.pattern)
        for sig in load_default_signatures()
    ]
    regexes = [re.compile(f" (?:{pattern}) ", re.ASCII) for pattern in patterns]
    for row in scan_licenses(make_documents_df(spark, texts)).collect():
        text = " ".join(["", *words_of(row.text, "[0-9a-z\x80-\U0010ffff]+"), ""])
        expected = {
            rule for rule, pattern in enumerate(regexes) if pattern.search(text)
        }
        assert {detection.rule for detection in row.detections} == expected != set()


def test_resolves_overlaps_by_priority_containment_and_order(spark):
    signatures = [
        Signature("short", "name", "<a> b"),
        Signature("long", "name", "a b <c>"),
        Signature("twin", "name", "a <b> c"),
        Signature("beside", "name", "c <d>"),
        Signature("weak", "hint", "d <e> f"),
        Signature("apart", "hint", "<g>"),
    ]
    row = scan_licenses(
        make_documents_df(spark, ["x a b c d e f g ab"]), signatures
    ).first()
    assert [
        (d.label, d.first_word, d.last_word, d.suppressed) for d in row.detections
    ] == [
        ("short", 1, 2, True),
        ("long", 1, 3, False),
        ("twin", 1, 3, True),
        ("beside", 3, 4, False),
        ("weak", 4, 6, True),
        ("apart", 7, 7, False),
    ]


def test_watched_phrases_match_brute_force_including_dense_repeats(spark, tmp_path):
    rng = random.Random(5)
    fragments = [
        "under the",
        "MIT license",
        "Apache_License",
        "version 2",
        "cc by",
        "NC",
        "é",
        "İ",
        "sa",
    ]
    texts = [
        "".join(
            fragment + rng.choice([" ", "-", "", ".\n"])
            for fragment in rng.choices(fragments, k=40)
        )
        for _ in range(150)
    ]
    texts += [None, "cc by nc " * 3000]
    make_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    phrase_labels = {
        re.sub("[<>]", "", rule.pattern): rule.label for rule in queries.WATCHED_PHRASES
    }
    for row in queries.license_findings(spark, str(tmp_path)).collect():
        words = words_of(texts[row.doc_id], "[0-9a-z\x80-\U0010ffff]+")
        ngrams = [
            (pos, " ".join(words[pos : pos + n]))
            for pos in range(len(words))
            for n in (3, 4)
        ]
        matches = {
            pos: phrase_labels[ngram] for pos, ngram in ngrams if ngram in phrase_labels
        }
        labels = sorted(set(matches.values()))
        bounds = min(matches, default=None), max(matches, default=None)
        assert row[1:6] == (len(words), len(matches), *bounds, ",".join(labels))
        assert set(labels) <= set(row.labels.split(","))
