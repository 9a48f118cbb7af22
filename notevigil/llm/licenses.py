"""Detect licence statements using ordered signature rules.

Text is normalised and tokenised, so matching ignores case, punctuation and line breaks. Texts with
no keyword skip matching, and each rule's regex runs only on a context window around its keyword,
sized for the longest rule. Matching cost therefore scales with the number of keyword hits, not the
number of rules or the text length.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from importlib.resources import files
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_intersect, explode, transform

from notevigil.functions.sql import constant, let, literal
from notevigil.llm.tables import PassthroughColumns
from notevigil.operators.frames import with_pushdown_barrier

# A word is a run of digits, lowercase letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Priority of each kind of evidence. Confidence is priority / 100.
PRIORITIES = {"denial": 100, "tag": 95, "text": 90, "grant": 80, "name": 60, "hint": 30}

_KEYWORD = re.compile(r"<([\w|]+)>")

# One regex token (a parenthesis, `|` or single-character pattern) and its quantifier's upper bound.
_REGEX_TOKEN = re.compile(
    r"(\[\^?\]?(?:\\.|[^\]])*\]|\\[pP]\{\w+\}|\\x\w\w|\\u\w{4}|\\.|\(\?[:=!>]?|.)"
    r"(?:(?:\{(?:\d+,)?(\d+)\}|([*+]|\{\d+,\})|\?)[?+]?)?"
)


class Signature(NamedTuple):
    """A regex over words joined by single spaces, with its keyword (or a|b) in angle brackets.

    A `denial` match produces no label; it only suppresses overlapping matches.
    """

    label: str
    kind: str
    pattern: str

    def keywords(self) -> list[str]:
        """Return the keywords that trigger this rule."""
        matches = _KEYWORD.findall(self.pattern)
        if len(matches) != 1 or self.kind not in PRIORITIES:
            raise ValueError(
                f"a signature needs a known kind and exactly one <keyword>: {self}"
            )
        return matches[0].split("|")

    def reach(self) -> int:
        """Return the maximum words in a match, excluding the keyword. Raise if unbounded."""
        group_stack: list[list[int]] = [[0]]
        for token, max_repeats, unbounded in _REGEX_TOKEN.findall(
            _KEYWORD.sub("k", self.pattern)
        ):
            if token[0] == "(":
                group_stack.append([0])
            elif token == "|":
                group_stack[-1].append(0)
            else:
                n_spaces = (
                    max(group_stack.pop()) if token == ")" else _may_match_space(token)
                )
                if n_spaces and unbounded or re.fullmatch(r"\\[1-9k]", token):
                    raise ValueError(
                        f"a signature must match a bounded number of words: {self}"
                    )
                group_stack[-1][-1] += n_spaces * int(max_repeats or 1)
        return max(group_stack[0])

    def regex(self) -> str:
        """Return the pattern anchored to word boundaries."""
        return f"(?<= )(?:{_KEYWORD.sub(r'<(?:\1)>', self.pattern)})(?= )"


def _may_match_space(token: str) -> bool:
    """Check whether a regex token can match a space, treating Java-only classes conservatively."""
    try:
        return bool(re.fullmatch(token, " "))
    except re.error:
        return not re.fullmatch(r"\\p\{[LN]\w?\}", token)


def load_default_signatures() -> list[Signature]:
    """Load the rules from `license_signatures.txt` in file order."""
    lines = (
        files(__package__)
        .joinpath("license_signatures.txt")
        .read_text("utf-8")
        .splitlines()
    )
    return [
        Signature(*line.split(maxsplit=2)) for line in lines if line and line[0] != "#"
    ]


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] | None = None
) -> DataFrame:
    """Scan each full text and add `n_words`, `detections`, `labels` (distinct, sorted) and `score`.

    Each detection has `rule` (the rule index), `label`, `priority`, `first_word` and `last_word`
    (zero-based) and `suppressed`. A detection is suppressed by an overlapping one of higher
    priority, or by one of equal priority whose span contains it. If priority and span both tie,
    the earlier rule wins. Labels come from unsuppressed detections, and the score is their highest
    confidence.

    Null and empty texts have no words, no labels and a score of 0. Rows are scanned independently,
    so duplicate rows get identical results and empty input gives empty output. Existing columns
    with the output names are replaced, and all others pass through.
    """
    signatures = load_default_signatures() if signatures is None else signatures
    context_words = max((signature.reach() for signature in signatures), default=0)
    rules_by_keyword: dict[str, list[dict]] = {}
    for index, signature in enumerate(signatures):
        for keyword in signature.keywords():
            rules_by_keyword.setdefault(keyword, []).append(
                {
                    "rule": index,
                    "label": None if signature.kind == "denial" else signature.label,
                    "priority": PRIORITIES[signature.kind],
                    "regex": signature.regex(),
                }
            )
    rule_type = "struct<rule:int,label:string,priority:int,regex:string>"
    lowercase_text = (
        f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
    )

    passthrough = PassthroughColumns(docs, "text")
    df = with_pushdown_barrier(
        passthrough.rows,
        "words",
        f"regexp_extract_all({lowercase_text}, {literal(WORD_PATTERN)}, 0)",
    )
    matched_keywords = array_intersect(
        "words", constant(list(rules_by_keyword), "array<string>")
    )
    df = df.select("*", explode(array(matched_keywords)).alias("keywords"))
    rule_map = constant(rules_by_keyword, f"map<string,array<{rule_type}>>")
    df = df.withColumn(
        "rules", transform("keywords", lambda keyword: rule_map[keyword])
    )
    df = with_pushdown_barrier(df, "gated", "map_from_arrays(keywords, rules)")
    matches = f"if(size(keywords) = 0, array(), {_match_by_keyword(context_words)})"
    df = with_pushdown_barrier(df, "found", matches)
    df = with_pushdown_barrier(
        df, "detections", _resolve_overlapping_matches(context_words)
    )
    active_detections = (
        "filter(detections, d -> NOT d.suppressed AND d.label IS NOT NULL)"
    )
    df = df.selectExpr(
        "*",
        "bigint(size(words)) AS n_words",
        f"array_sort(array_distinct({active_detections}.label)) AS labels",
        f"coalesce(array_max({active_detections}.priority), 0) / 100D AS score",
    )
    return passthrough.restore(df, "n_words", "detections", "labels", "score")


def _match_by_keyword(context_words: int) -> str:
    """Build a SQL expression that lists, for each word, the matches of the rules it triggers."""
    before = f"slice(words, greatest(at - {context_words}, 0) + 1, least(at, {context_words}))"
    after = f"slice(words, at + 2, {context_words})"
    context = f"concat_ws(' ', '', {before}, concat('<', word, '>'), {after}, '')"
    match = let(
        "matched",
        "regexp_extract(context, rule.regex, 0)",
        """if(matched = '', NULL, named_struct(
            'first_word', at - regexp_count(substring_index(matched, '<', 1), ' '),
            'last_word', at + regexp_count(substring_index(matched, '>', -1), ' '),
            'rule', rule.rule, 'label', rule.label, 'priority', rule.priority))""",
    )
    matches = let(
        "context", context, f"array_compact(transform(gated[word], rule -> {match}))"
    )
    return f"transform(words, (word, at) -> if(array_contains(keywords, word), {matches}, array()))"


def _resolve_overlapping_matches(context_words: int) -> str:
    """Build SQL that flags suppressed matches, comparing only those close enough to overlap."""
    nearby = f"flatten(slice(found, greatest(d.first_word - {context_words}, 0) + 1, {4 * context_words + 1}))"
    overlaps = "o.first_word <= d.last_word AND d.first_word <= o.last_word"
    contains = "o.first_word <= d.first_word AND d.last_word <= o.last_word"
    tiebreaker = (
        "o.last_word - o.first_word > d.last_word - d.first_word OR o.rule < d.rule"
    )
    suppresses = (
        f"o.priority > d.priority AND {overlaps} "
        f"OR o.priority = d.priority AND {contains} AND ({tiebreaker})"
    )
    return f"""transform(sort_array(flatten(found)), d -> named_struct(
        'rule', d.rule, 'label', d.label, 'priority', d.priority, 'first_word', d.first_word,
        'last_word', d.last_word, 'suppressed', exists({nearby}, o -> {suppresses})))"""
