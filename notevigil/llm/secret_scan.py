"""Detect credentials using data-flow analysis of assignments and regex matching.

Passwords have no fixed format for a regex to match. The scanner therefore parses each text's
assignments, tracks constants through aliases, concatenation and interpolation, and scores each
literal by the most sensitive name it flows into. Regex patterns cover keys with a known format.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from notevigil.functions.sql import literal
from notevigil.llm.assignments import parse_assignments
from notevigil.llm.tables import PassthroughColumns
from notevigil.llm.words import per_text


class SecretPattern(NamedTuple):
    """A regex whose leftmost, non-overlapping matches count if `group` has at least `min_chars`."""

    kind: str
    pattern: str
    min_chars: int
    group: int = 0


# A long value assigned to a sensitive keyword, a cloud access key ID, and a long hex string.
SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_chars=12,
        group=2,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]+", min_chars=18),
    SecretPattern("hex", "[0-9a-f]{16,}", min_chars=16),
)

# Confidence that a variable holds a secret, keyed by name suffix.
SENSITIVE_SUFFIX_WEIGHTS = {
    r"pass(?:word|wd|phrase|code|wort)|secret|credentials?": 1.0,
    r"(?:api|access|secret|private|auth|signing|encryption|master|account|licen[cs]e) ?key": 1.0,
    r"(?:access|auth|api|bearer|refresh|session|bot) ?token": 1.0,
    r"token|\b(?:pwd|pass|pw|authorization)": 0.9,
    r"\b(?:auth|salt|key)": 0.55,
}

# Matches placeholder values and paths to secret files.
PLACEHOLDER_PATTERN = r"""(?ix)^(?:[x*.\#_-]+ | <.*> | \{.*\} | %.*% | none | null | nil | true | false
    | change_?me | todo | redacted | (?:your|my|example|dummy)[-_\ ].* | [~.]{0,2}/[a-z_./-]+
    | pass(?:word|wd)? | (?:bearer|basic|token)\ | .*(?:%s|\{\d*\})(?:\W.*)?)$"""

# Factor applied to a name's sensitivity for each assignment between it and a literal.
DECAY = 0.95

# Length in characters at which a value's length bonus is capped.
LONG_VALUE_THRESHOLD = 24

_SCAN_SCHEMA = """
    shaped array<struct<start:int,rule:int,end:int>>,
    bound array<struct<start:int,end:int,value:string,quoted:boolean,name:string,
                       sensitivity:double,n_chars:int>>"""
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_QUALIFIERS = r"(?: (?:value|str|string|text|plain|prod|dev|test|old|new))?$"


def scan_secrets(
    docs: DataFrame,
    shapes: Sequence[SecretPattern] = SECRET_PATTERNS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add `secrets`: the findings in each text, sorted by start offset, then rule order.

    Each finding has a `kind`, `start` and `end` (in code points, end exclusive). Matches of the
    patterns in `shapes` are always reported. Findings of the last kind, "literal", also have the
    sensitive `name` the literal flows into and a `score` of at least `min_score`; ties in
    sensitivity go to the earliest name. Findings of different kinds may overlap, and none contains
    the secret value.

    Null and empty texts have no findings. Texts are scanned in linear time, without truncation or a
    shuffle. Duplicate rows get identical results, and empty input gives empty output. An existing
    `secrets` column is overwritten; all others pass through.
    """
    passthrough = PassthroughColumns(docs, "text")
    arrow_type = to_arrow_type(StructType.fromDDL(_SCAN_SCHEMA))

    def scan_batch(texts: pa.Array) -> pa.Array:
        results = [
            ([*_find_pattern_matches(text, shapes)], [*find_sensitive_literals(text)])
            for text in texts.to_pylist()
        ]
        return pa.array(results, arrow_type)

    kinds = literal([*(rule.kind for rule in shapes), "literal"])
    pattern_matches = """transform(scanned.shaped,
        s -> struct(s.start, s.rule, s.end, string(NULL) AS name, double(NULL) AS score))"""
    scored_literals = f"""transform(scanned.bound, b -> struct(
        b.start, {len(shapes)} AS rule, b.end, b.name, {_score_bound_literal("b")} AS score))"""
    findings = f"concat({pattern_matches}, filter({scored_literals}, s -> s.score >= {literal(float(min_score))}))"
    secrets = f"""transform(sort_array({findings}),
        f -> struct({kinds}[f.rule] AS kind, f.start, f.end, f.name, f.score))"""
    df = passthrough.rows.withColumn("scanned", per_text(scan_batch, _SCAN_SCHEMA))
    return passthrough.restore(df.withColumn("secrets", expr(secrets)), "secrets")


def _score_bound_literal(candidate: str) -> str:
    """Build the SQL score: the name's sensitivity times a heuristic for secret-like values."""
    has_digit, has_letter, has_symbol, has_space, is_placeholder = (
        f"int({candidate}.value RLIKE {literal(pattern)})"
        for pattern in (
            "[0-9]",
            r"\p{L}",
            r"[!#$%&*+/=?@^~]",
            r"\s",
            PLACEHOLDER_PATTERN,
        )
    )
    value_score = f"""if({candidate}.quoted, 0.55D, 0.25D) + 0.2D * {candidate}.n_chars / {LONG_VALUE_THRESHOLD}
        + 0.25D * {has_digit} * {has_letter} + 0.1D * {has_symbol} - 0.3D * {has_space}"""
    is_eligible = f"{candidate}.n_chars >= 4 AND {is_placeholder} = 0"
    return f"if({is_eligible}, {candidate}.sensitivity * least(1D, {value_score}), 0D)"


def _find_pattern_matches(
    text: str, shapes: Sequence[SecretPattern]
) -> Iterator[tuple[int, int, int]]:
    for rule_idx, rule in enumerate(shapes):
        for match in re.finditer(rule.pattern, text, re.ASCII):
            if len(match[rule.group]) >= rule.min_chars:
                yield match.start(), rule_idx, match.end()


@lru_cache(maxsize=1 << 14)
def sensitivity(name: str) -> float:
    """Score a name from 0 to 1 by its suffix only, so `password_file` and `token_count` score 0."""
    words = " ".join(_NAME_WORD.findall(name)).lower()
    suffixes = (
        suffix
        for suffix in SENSITIVE_SUFFIX_WEIGHTS
        if re.search(f"(?:{suffix}){_QUALIFIERS}", words)
    )
    return max(map(SENSITIVE_SUFFIX_WEIGHTS.get, suffixes), default=0.0)


def find_sensitive_literals(text: str) -> Iterator[tuple]:
    """Yield each literal that flows into a sensitive name, with the full value's capped length.

    Lengths propagate forward through the assignments and names backward, so values are never
    materialised, even if repeated concatenation makes them grow exponentially.
    """
    assignments, states = parse_assignments(text), []
    for assignment in assignments:
        n_chars = sum(stop - start for start, stop, _ in assignment.literals)
        n_chars += (max if assignment.is_choice else sum)(
            states[source][2] for source in assignment.sources
        )
        states.append(
            (
                assignment.name,
                sensitivity(assignment.name),
                min(n_chars, LONG_VALUE_THRESHOLD),
            )
        )
    for i, assignment in reversed(list(enumerate(assignments))):
        name, weight, n_chars = states[i]
        propagated_weight = weight if assignment.is_choice else DECAY * weight
        for source in assignment.sources:
            if propagated_weight >= states[source][1]:
                states[source] = name, propagated_weight, n_chars
        for start, stop, quoted in assignment.literals if weight else ():
            yield start, stop, text[start:stop], quoted, name, weight, n_chars
