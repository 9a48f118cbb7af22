"""Parse assignments from source code and configuration files embedded in arbitrary text.

A single lenient lexer handles Python, the C family, JavaScript, Go, PHP, Ruby, shell, Dockerfiles,
JSON, YAML, TOML, INI, XML and connection strings, since a corpus mixes them all with prose.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

_NAME = r"[A-Za-z_][\w.-]*+"

# Matches an assignment target: a directive, an XML tag, a setter, a name and an operator, or the
# scheme and username of a URL.
_TARGET = re.compile(
    rf"""(?<![\w.-])(?:
        (?:\#define|ENV|ARG)[ \t]++(?P<declared>\w++)[ \t]++
      | <(?P<element>{_NAME})>(?=[^<\n]++</)
      | -{{0,2}}(?P<name>{_NAME})(?:
            ["']?\]?[ \t]*+(?::[ \t]*+&?(?:[Ss]tr|[Ss]tring|bytes|Final)[ \t]*+(?==)|\[\][ \t]*+)?
            (?::=|=>|(?P<appends>[+.]=)|=(?![=~])|:(?!:|//))
          | ://[^\s:/@"']*+:(?=(?P<login>[^\s/@"']++)@)
          | (?P<call>\()))""",
    re.ASCII | re.VERBOSE,
)
_SETTER = re.compile(r"(?:^|\.)(?:set|with)_?(\w+)$")
_VALUE_PREFIX = re.compile(
    r"""[ \t]*+(?:&(?P<anchor>[\w-]++)[ \t]++)?(?P<bracket>\(\s*+)?"""
)

# Skip environment variable lookups so that their default is parsed as the value.
_TERM = re.compile(
    r"""(?:[\w.]*(?:[Gg]etenv|\.get|\.fetch)\(["'][\w.-]++["'],[ \t]*+)?(?:
        (?P<prefix>[bfru@]{0,2})(?P<quote>\"\"\"|'''|["'`])
      | (?P<bare>(?:\$\{[^{}\s]*+\}|[^\s"'`,;&<>()\[\]{}])++)(?P<applied>[(\[])?)""",
    re.VERBOSE,
)
_STRING_BODIES = {
    **{quote: re.compile(rf"(?:[^{quote}\\\n]|\\.)*+(?={quote})") for quote in "\"'`"},
    **{quote * 3: re.compile(rf"(?s).*?(?={quote * 3})") for quote in "\"'"},
}
_CONDITION = r"""if\b[^\n]{1,200}?\belse\b|(?<=[ \t])[?:](?=[ \t]++["'])"""
_OPERATOR = rf"(?:\+|\.(?=[ $\"'])|\|\||\?\?|or\b|\\\n|{_CONDITION})\s*+"
_TERM_SEPARATOR = re.compile(rf"[ \t]*+{_OPERATOR}")
_TERM_SEPARATOR_IN_BRACKETS = re.compile(rf"\s*+(?:{_OPERATOR}|(?=[\"']))")

_VARIABLE = r"\$\{([\w.-]++)(?::-([^{}]*+))?\}|\$([A-Za-z_]\w*+)|%\((\w++)\)s"
_HOLES = re.compile(_VARIABLE)
_FORMAT_HOLES = re.compile(r"\{([\w.]++)()\}")
_RECEIVER_PREFIX = re.compile(r"^(?:\*|self\.|this\.)")

_INDENT = re.compile(r"(?m)^[ \t]*+(?=\S)")
_TUPLE_TARGET = re.compile(rf"({_NAME}(?:,[ \t]*+{_NAME})++)[ \t]++:?=(?!=)", re.ASCII)
_COMMA, _LINE_END = re.compile(r"[ \t]*+,"), re.compile(r"(?m)\)?;?[ \t\r]*+(?=#|//|$)")

# A YAML block scalar, whose value is on the lines below its key.
_BLOCK_SCALAR = re.compile(
    r"[|>][-+]?[ \t]*+\r?\n(?P<margin>[ \t]++)(?P<body>[^\r\n]*+(?:\r?\n(?P=margin)[^\r\n]*+)*+)"
)


@dataclass
class Assignment:
    """An assigned name and the literals and references that make up its value."""

    name: str
    literals: list[tuple[int, int, bool]] = field(default_factory=list)
    """The (start, stop, is_quoted) span of each literal part."""
    sources: list[int] = field(default_factory=list)
    """Indices of the earlier assignments it references, in the text's assignment list."""
    is_choice: bool = False
    """Whether this is a branch merge (phi node) that takes the value of one of its sources."""


class _Scope:
    """Tracks the assignments parsed so far and the current binding of each name.

    An indented block may not execute. When it ends, any name it reassigned is therefore bound to a
    choice between its values before and after the block.
    """

    def __init__(self, text: str):
        self.found: list[Assignment] = []
        self.latest: dict[str, int] = {}
        self._blocks: list[tuple[int, dict[str, int | None]]] = [(0, {})]
        self._margins = _INDENT.finditer(text)
        self._next_line = next(self._margins, None)

    @property
    def indent(self) -> int:
        return self._blocks[-1][0]

    def move_to(self, pos: int) -> int | None:
        """Track indentation up to `pos`. On reaching a new line, return the offset of its text."""
        line_start = None
        while self._next_line and self._next_line.end() <= pos:
            indent = len(self._next_line[0])
            line_start = self._next_line.end()
            while self.indent > indent:
                self._end_block()
            if self.indent < indent:
                self._blocks.append((indent, {}))
            self._next_line = next(self._margins, None)
        return line_start

    def add(self, assignment: Assignment, alias: str | None = None) -> None:
        for name in filter(None, [assignment.name, alias]):
            self._blocks[-1][1].setdefault(name, self.latest.get(name))
            self.latest[name] = len(self.found)
        self.found.append(assignment)

    def _end_block(self) -> None:
        for name, previous in self._blocks.pop()[1].items():
            if previous is not None:
                self.found.append(
                    Assignment("", [], [previous, self.latest[name]], is_choice=True)
                )
                self.latest[name] = len(self.found) - 1


def parse_assignments(text: str) -> list[Assignment]:
    """Return the assignments in source order, resolving names to their reaching definitions."""
    scope, resume_pos, block_end = _Scope(text), 0, 0
    for target in _TARGET.finditer(text):
        line_start = scope.move_to(target.start())
        if target["login"]:
            scope.found.append(password := Assignment("password"))
            placeholder_re = (
                _FORMAT_HOLES if target["login"].startswith("{") else _HOLES
            )
            _add_literal_parts(
                text,
                *target.span("login"),
                True,
                placeholder_re,
                password,
                scope.latest,
            )
            continue
        if target.start() < resume_pos or not (
            name := _extract_target_name(text, target, scope.found)
        ):
            continue
        if line_start is not None and (
            end := _parse_tuple_assignment(text, line_start, scope)
        ):
            resume_pos = end
            continue
        assignment = Assignment(name)
        value_prefix = _VALUE_PREFIX.match(text, target.end())
        if target["appends"] and name in scope.latest:
            assignment.sources.append(scope.latest[name])
        block = target.start() >= block_end and _BLOCK_SCALAR.match(
            text, value_prefix.end()
        )
        if block and len(block["margin"]) > scope.indent:
            resume_pos, block_end = block.span("body")
            _add_literal_parts(
                text, resume_pos, block_end, True, _HOLES, assignment, scope.latest
            )
        else:
            _, resume_pos = _parse_value(text, value_prefix, assignment, scope.latest)
        scope.add(assignment, value_prefix["anchor"])
    return scope.found


def _extract_target_name(
    text: str, target: re.Match, assignments: list[Assignment]
) -> str:
    name = target["declared"] or target["element"] or target["name"]
    if target["call"]:
        name = "".join(_SETTER.findall(name))
    # Treat `name: X` followed by `value: Y` as assigning Y to X.
    if (
        name == "value"
        and assignments
        and assignments[-1].name in ("name", "key")
        and assignments[-1].literals
    ):
        name = text[slice(*assignments[-1].literals[0][:2])]
    return _RECEIVER_PREFIX.sub("", name)


def _parse_tuple_assignment(text: str, line_start: int, scope: _Scope) -> int | None:
    """If the line has the form `a, b = x, y`, add its assignments and return the end offset."""
    if not (names := _TUPLE_TARGET.match(text, line_start)):
        return None
    assignments = [
        Assignment(_RECEIVER_PREFIX.sub("", name.strip()))
        for name in names[1].split(",")
    ]
    pos = names.end()
    for assignment in assignments:
        pos, _ = _parse_value(
            text, _VALUE_PREFIX.match(text, pos), assignment, scope.latest
        )
        if not (
            delimiter := (_LINE_END if assignment is assignments[-1] else _COMMA).match(
                text, pos
            )
        ):
            return None
        pos = delimiter.end()
    for assignment in assignments:
        scope.add(assignment)
    return pos


def _parse_value(
    text: str, value_prefix: re.Match, assignment: Assignment, bindings: dict[str, int]
) -> tuple[int, int]:
    """Parse a value's terms into `assignment` and return the end offset and the resume offset.

    Scanning resumes inside the last term if it is a string or URL, as these can hold assignments.
    """
    separator_re = (
        _TERM_SEPARATOR_IN_BRACKETS if value_prefix["bracket"] else _TERM_SEPARATOR
    )
    pos = resume_pos = value_prefix.end()
    while term := _TERM.match(text, pos):
        if term["quote"]:
            if not (body := _STRING_BODIES[term["quote"]].match(text, term.end())):
                break
            placeholder_re = _FORMAT_HOLES if "f" in term["prefix"] else _HOLES
            _add_literal_parts(
                text, *body.span(), True, placeholder_re, assignment, bindings
            )
            pos = body.end() + len(term["quote"])
            resume_pos = body.start()
        elif term["applied"]:
            return term.end(), term.end()
        else:
            if (variable := _RECEIVER_PREFIX.sub("", term["bare"])) in bindings:
                assignment.sources.append(bindings[variable])
            else:
                _add_literal_parts(
                    text, *term.span("bare"), False, _HOLES, assignment, bindings
                )
            pos = term.end()
            resume_pos = text.rfind("?", term.start(), pos) + 1 or pos
        if not (separator := separator_re.match(text, pos)):
            break
        pos = separator.end()
    return pos, resume_pos


def _add_literal_parts(
    text: str,
    start: int,
    stop: int,
    is_quoted: bool,
    placeholder_re: re.Pattern,
    assignment: Assignment,
    bindings: dict[str, int],
) -> None:
    """Split a literal on interpolated variables. A non-leading `$name` counts only if defined."""
    spans = []
    for placeholder in placeholder_re.finditer(text, start, stop):
        variable = placeholder[1] or placeholder[placeholder.lastindex]
        if (
            placeholder.lastindex == 3
            and variable not in bindings
            and placeholder.start() > start
        ):
            continue
        spans += [(start, placeholder.start()), placeholder.span(2)]
        assignment.sources += [bindings[variable]] if variable in bindings else []
        start = placeholder.end()
    assignment.literals += [
        (low, high, is_quoted) for low, high in [*spans, (start, stop)] if low < high
    ]
