"""Detect credentials in text by pattern, and by the names they are assigned to in source code and configuration.

Patterns alone miss ``key = "..."`` followed by ``db_password = key``. Assignments are therefore lexed into names and
literals, constants are propagated through copies, concatenation and interpolation, and every literal is scored by
the most sensitive name that it reaches.
"""

import re
from collections import ChainMap
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.llm.batches import column, with_batch_computed_columns

# Patterns that are always reported, as (kind, regex, capture group of the secret, minimum secret length).
_PATTERNS = (
    (
        "assign",
        re.compile(
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        2,
        6,
    ),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
)
PATTERN_KINDS = tuple(kind for kind, *_ in _PATTERNS)
KINDS = (*PATTERN_KINDS, "literal", "constant")

# Suffixes of snake_case names, weighted by how strongly they indicate a secret.
_SENSITIVE_SUFFIXES = (
    (
        re.compile(
            r"(password|passwd|passphrase|secret|(api|access|private|secret|signing|encryption)_?key)$"
        ),
        1.0,
    ),
    (re.compile(r"(token|credentials?|(^|_)(pwd|authorization)|_pass)$"), 0.9),
    (re.compile(r"(^|_)(key|auth|pass|salt|dsn)$"), 0.55),
)
_PLACEHOLDER = re.compile(
    r"(?i)null|none|true|false|undefined|required|optional|string|password|example|change_?me|todo|(your|my)[ _-].*"
    r"|<.*>|\[.*]|\{.*}|%.*%|[x*.#-]*"
)
_CHARACTER_CLASSES = tuple(
    map(re.compile, (r"[a-z]", r"[A-Z]", r"[0-9]", r"[^\w\s.,-]"))
)
_MIN_LENGTH, _FULL_LENGTH = 6, 16

_NAME = r"[A-Za-z_][\w.-]*"
_ASSIGNMENT_OPERATOR = r"""(?:["']?[ \t]*[:=][ \t]*|>)"""
_ASSIGNMENT_TARGET = re.compile(
    rf"""(?:<|(?<![\w.-])) (?i:name|key) {_ASSIGNMENT_OPERATOR} ["']?(?P<entry>{_NAME})(?:["']|</\w+>)?  # name: X, value: ...
      ,?\s* ["'<]?(?i:value) {_ASSIGNMENT_OPERATOR}
    | <(?P<element>{_NAME})>(?P<content>[^<>\n]+)</(?P=element)>
    | \((?<=\w\() \s* ["'](?P<argument>{_NAME})["'], \s*  # getenv("X", ...)
    | \.set_?(?P<setter>\w+)\( \s*+ (?!["']{_NAME}["'],)  # .setX(...)
    | (?<![\w.-]) (?:
        (?:\#define|ENV|setenv) [ \t]+ (?P<directive>\w+) [ \t]++ (?![=:])
      | -{{0,2}}(?P<name>{_NAME}+) (?:["']]?|\[\d*])? [ \t]*
        (?::[ \t]+[\w\[\]&]+[ \t]+(?==))?  # a type annotation
        (?P<operator>:=|=>|\+=|=(?!=)|:(?![:/])) [ \t]*
        (?:&(?P<anchor>\w+)[ \t]+)? (?:(?:Bearer|Basic)[ ]+)? )""",
    re.VERBOSE,
)
_NAME_GROUPS = ("entry", "element", "argument", "setter", "directive", "name")
_ASSIGNMENT_MARKERS = ("=", ":", "<", "(", "#define", "ENV", "setenv")
_URL_PASSWORD = re.compile(r"""://[^\s:/@]*:(?!\$)([^\s/@"'{}]+)@""")
# Repeated groups are possessive: otherwise the regex engine stores hundreds of bytes per character of a long literal.
_TERM = re.compile(
    r"""(?:\(\s*)? (?P<prefix>[bfru]{0,2})
      (?: \"{3}(?P<long>[\s\S]*?)\"{3} | "(?P<double>(?:[^"\\\n]+|\\.)*+)" | '(?P<single>(?:[^'\\\n]+|\\.)*+)'
        | `(?P<template>[^`]*)` )
    | [|>][+-]? [ \t]* \r?\n (?P<indent>[ ]++) (?P<block>[^\r\n]+(?:\r?\n(?P=indent)[^\r\n]+)*+)
    | (?P<bare>(?:\$\{\w+}|[^\s"'`,;&()\[\]{}<>])++) (?P<call>[(\[])?""",
    re.VERBOSE,
)
_CONCATENATION = re.compile(r"""[ \t]*(?:\+|\.\.?|\|\|)\s*|[ \t]+(?=["'])""")
_REFERENCES = re.compile(rf"[$*]?{_NAME}(?:\+\$?{_NAME})*+")
_SHELL_FIELD = re.compile(r"\$\{([\w.]+)}|\$([A-Za-z_]\w*)")
_FORMAT_FIELD = re.compile(r"\{([\w.]+)}")
_WORD_BREAK = re.compile(r"(?<=[a-z0-9])(?=[A-Z])|[.-]")
_VARIABLE_PREFIX = re.compile(r"^(?:\$|self\.|this\.)")


class Span(NamedTuple):
    """A secret at code point offsets ``[start, end)``. ``target`` is the name that caused a literal to be flagged.

    A pattern match begins ``lead`` code points before the secret, e.g. the length of the prefix ``token = "``.
    """

    kind: str
    start: int
    end: int
    score: float = 1.0
    target: str | None = None
    lead: int = 0


def score_name_sensitivity(name: str) -> float:
    """Score how strongly a name such as ``dbPassword`` or ``API_KEY_2`` indicates a secret, from 0 to 1."""
    normalized_name = _WORD_BREAK.sub("_", name).lower().rstrip("0123456789_")
    return next(
        (
            weight
            for suffix, weight in _SENSITIVE_SUFFIXES
            if suffix.search(normalized_name)
        ),
        0.0,
    )


@dataclass(eq=False, slots=True)
class Assignment:
    """A name and its value, stored as literal spans and earlier assignments. The value is never materialized."""

    name: str
    literals: list[tuple[int, int]] = field(default_factory=list)
    sources: list["Assignment"] = field(default_factory=list)
    length: int = 0
    classes: set[int] = field(default_factory=set)
    quoted: bool = False
    prose: bool = False

    def add_literal(self, text: str, start: int, end: int, quoted: bool) -> None:
        """Append ``text[start:end]`` to the value, unless it is a placeholder."""
        value = text[start:end]
        if not _PLACEHOLDER.fullmatch(value):
            self.literals.append((start, end))
            classes = {
                i
                for i, pattern in enumerate(_CHARACTER_CLASSES)
                if pattern.search(value, int(i == 1))
            }
            self._grow(len(value), classes, quoted, value.count(" ") > 1)

    def add_source(self, source: "Assignment") -> None:
        """Append the value of an earlier assignment."""
        self.sources.append(source)
        self._grow(source.length, source.classes, source.quoted, source.prose)

    def _grow(self, length: int, classes: set[int], quoted: bool, prose: bool) -> None:
        self.length = min(self.length + length, _FULL_LENGTH)
        self.classes |= classes
        self.quoted |= quoted
        self.prose |= prose

    def score(self) -> float:
        """Return the name's sensitivity multiplied by a heuristic score of how much the value resembles a secret."""
        if self.length < _MIN_LENGTH:
            return 0.0
        value_score = (
            0.25 * self.length / _FULL_LENGTH
            + 0.22 * len(self.classes)
            + 0.25 * (self.quoted - self.prose)
        )
        return score_name_sensitivity(self.name) * min(1.0, value_score)


def _parse_literal(
    text: str,
    term: re.Match,
    assignment: Assignment,
    constants: Mapping[str, Assignment],
) -> None:
    """Add a literal and the constants it interpolates to the assignment's value."""
    start, end = term.span(term.lastgroup)
    quoted = term.lastgroup != "bare"
    field_pattern = _FORMAT_FIELD if "f" in (term["prefix"] or "") else _SHELL_FIELD
    for match in field_pattern.finditer(text, start, end):
        source = constants.get(_VARIABLE_PREFIX.sub("", match[match.lastindex]))
        if source or match[0].endswith("}") or match[0] == term[term.lastgroup]:
            assignment.add_literal(text, start, match.start(), quoted)
            start = match.end()
        if source:
            assignment.add_source(source)
    assignment.add_literal(text, start, end, quoted)


def _begins_assignment(text: str, pos: int, end: int, outer_name: str) -> bool:
    """Return whether another assignment starts at ``pos``. After a sensitive name, ``ab=cd`` counts as the value."""
    inner = _ASSIGNMENT_TARGET.match(text, pos, end)
    if not inner or inner.end() == end or text[inner.end()].isspace():
        return False
    return (
        not score_name_sensitivity(outer_name)
        or inner[0][-1].isspace()
        or text[inner.end()] in "\"'"
    )


def _parse_value(
    text: str,
    pos: int,
    end: int,
    assignment: Assignment,
    constants: Mapping[str, Assignment],
) -> int:
    """Parse concatenated literals and names starting at ``pos``. Return the offset at which to resume scanning."""
    while not _begins_assignment(text, pos, end, assignment.name) and (
        term := _TERM.match(text, pos, end)
    ):
        if term["call"]:
            return term.start("call")
        bare = term["bare"]
        names = (
            [_VARIABLE_PREFIX.sub("", name) for name in bare.split("+")]
            if bare and _REFERENCES.fullmatch(bare)
            else []
        )
        if names and all(name in constants for name in names):
            for name in names:
                assignment.add_source(constants[name])
        else:
            _parse_literal(text, term, assignment, constants)
        if not (concat_match := _CONCATENATION.match(text, term.end(), end)):
            return term.end()
        pos = concat_match.end()
    return pos


def _parse_assignments_in_range(
    text: str, pos: int, end: int, constants: ChainMap
) -> Iterator[Assignment]:
    while target := _ASSIGNMENT_TARGET.search(text, pos, end):
        name = next(filter(None, target.group(*_NAME_GROUPS)))
        assignment = Assignment(_VARIABLE_PREFIX.sub("", name))
        pos = target.end()
        if target["element"]:
            assignment.add_literal(text, *target.span("content"), quoted=True)
        else:
            if target["operator"] == "+=" and assignment.name in constants:
                assignment.add_source(constants[assignment.name])
            pos = _parse_value(text, pos, end, assignment, constants)
        constants[assignment.name] = assignment
        if target["anchor"]:
            constants[f"*{target['anchor']}"] = assignment
        yield assignment
        if (
            assignment.quoted
            and not score_name_sensitivity(assignment.name)
            and len(constants.maps) == 1
        ):
            # A quoted value, such as a connection string, may contain nested assignments.
            for literal in assignment.literals:
                yield from _parse_assignments_in_range(
                    text, *literal, constants.new_child()
                )


def parse_assignments(text: str) -> Iterator[Assignment]:
    """Yield assignments in Python, JavaScript, Java, Go, C, shell, Dockerfiles, YAML, JSON, INI, XML and the like.

    Setters, defaults of named settings, name-value entries and passwords in URLs also count as assignments.
    """
    if any(marker in text for marker in _ASSIGNMENT_MARKERS):
        yield from _parse_assignments_in_range(text, 0, len(text), ChainMap())
        for match in _URL_PASSWORD.finditer(text):
            password = Assignment("password")
            password.add_literal(text, *match.span(1), quoted=True)
            yield password


def _find_suspect_literals(text: str, min_score: float) -> Iterator[Span]:
    """Yield literals that flow into flagged assignments, highest score first so each assignment is visited once."""
    scores = {
        assignment: score
        for assignment in parse_assignments(text)
        if (score := assignment.score()) >= min_score
    }
    visited = set()
    for target in sorted(
        scores, key=lambda candidate: (scores[candidate], candidate.name), reverse=True
    ):
        stack = [target]
        while stack:
            if (assignment := stack.pop()) not in visited:
                visited.add(assignment)
                stack += assignment.sources
                kind = "literal" if assignment in scores else "constant"
                yield from (
                    Span(kind, *offsets, scores[target], target.name)
                    for offsets in assignment.literals
                )


def find_secrets(text: str, min_score: float) -> list[Span]:
    """Return all findings in a text, sorted by start offset and then in the order of ``KINDS``."""
    spans = [
        Span(kind, *match.span(group), lead=match.start(group) - match.start())
        for kind, pattern, group, min_length in _PATTERNS
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
    ]
    matched_offsets = {(span.start, span.end) for span in spans}
    spans += [
        span
        for span in _find_suspect_literals(text, min_score)
        if (span.start, span.end) not in matched_offsets
    ]
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def _redact_spans(text: str, spans: list[Span], mask: str) -> str:
    parts, pos = [], 0
    for span in spans:
        if span.start > pos or not parts:
            parts += [text[pos : span.start], mask]
        pos = max(pos, span.end)
    return "".join([*parts, text[pos:]])


def scan_secrets(
    docs: DataFrame,
    *,
    text_column: str = "text",
    min_score: float = 0.5,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Add ``secrets``, the findings in the full text, and ``redacted``, the text with findings replaced by ``mask``.

    A finding has the fields of ``Span``. Findings in ``PATTERN_KINDS`` are always reported. A ``literal`` is assigned
    to a sensitive name directly and a ``constant`` through other names; both are reported if they score at least
    ``min_score``, unless a pattern matched the same span. Overlapping or adjacent findings share one mask.

    Null and empty texts have no findings and are unchanged. Rows are processed independently, so duplicates are kept
    and empty input produces empty output. Other columns are preserved, unless an output column replaces them.
    """

    def scan_batch(batch: pa.Array) -> tuple[list, list]:
        texts = [(text or b"").decode(errors="replace") for text in batch.to_pylist()]
        findings = [find_secrets(text, min_score) for text in texts]
        return findings, [
            _redact_spans(text, spans, mask) if spans else None
            for text, spans in zip(texts, findings, strict=True)
        ]

    finding_type = "struct<kind: string, start: int, end: int, score: double, target: string, lead: int>"
    schema = f"secrets array<{finding_type}>, redacted string"
    scanned_df = with_batch_computed_columns(
        docs, column(text_column).cast("binary"), scan_batch, schema
    )
    return scanned_df.withColumn(
        "redacted", F.coalesce("redacted", column(text_column))
    )
