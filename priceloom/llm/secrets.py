"""Secret detection for source code, configuration and prose, in a single scan with no shuffle.

A lexer parses assignments into name-literal pairs, covering common programming languages, JSON,
YAML, INI, shell and XML. Constants are propagated through variables, concatenation and interpolation, so
each literal is scored by the most sensitive name it flows into. Three well-known secret patterns
are also reported wherever they occur.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, transform
from pyspark.sql.pandas.types import from_arrow_type

from priceloom.llm.spans import redact, span

# Patterns that need no context: a value after a sensitive keyword, a cloud access key ID, and a long hex string.
SECRET_PATTERNS = {
    "assign": re.compile(
        r"""(?ai:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?(?P<value>[A-Za-z0-9+/_.=-]+)"""
    ),
    "access": re.compile(r"(?P<value>AKIA[A-Z0-9]{16,})"),
    "hex": re.compile(r"(?P<value>[0-9a-f]{24,})"),
}
MIN_SECRET_CHARS = 6

# Confidence that a name refers to a secret, based on the words in it. The first matching pattern applies.
_NAME_WEIGHTS = (
    (
        re.compile(
            r"\b(file|path|dir|url|name|id|type|count|length|size|field|label|prompt|policy|ttl|env)$"
        ),
        0.0,
    ),
    (re.compile(r"pass(word|wd|phrase|code)|secret\b|\b(pwd|pass|pw)\b"), 1.0),
    (
        re.compile(
            r"(api|access|private|secret|signing|encryption|master|account|licen[cs]e|ssh) ?key"
        ),
        0.95,
    ),
    (re.compile(r"token\b|\b(credentials?|creds|bearer|jwt)\b"), 0.9),
    (re.compile(r"\b(auth|authorization|salt|cookie)\b"), 0.7),
)
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")

_ASSIGNMENT_TARGET = re.compile(
    r"""
      (?<![\w.-]) (?P<name> [\w.-]++ ) ["'`]? \]?                        # name, "name", settings["name"], --name
      (?: :[ \t]*+ (?P<type> &?[A-Za-z][\w.\[\]]*+ ) (?=[ \t]++=[ \t]) )?  # a type, or the name after a label
      [ \t]*+ (?: := | => | =(?!=) | :(?![:/]) ) [ \t]*+
    | < (?P<tag> [\w.:-]++ ) > (?P<content> [^<>\n]++ ) </ (?P=tag) >
    """,
    re.VERBOSE | re.ASCII,
)
_OPERAND = re.compile(
    r"""
      [rbfuRBFU]{0,2} (?P<fence> "{3} | '{3} ) (?P<block> .*? ) (?P=fence)
    | [rbfuRBFU]{0,2} (?P<quote> ["'`] ) (?P<quoted> (?: \\. | (?!(?P=quote)) [^\\\n] )*+ ) (?P=quote)
    | \$ \{? (?P<variable> [A-Za-z_][\w.]*+ ) \}?
    | (?P<bare> [^\s"'`,;&<>(){}\[\]]++ ) (?<!:) (?![(\[])       # neither a key, a call nor a lookup
    | (?P<code> [^\s"'`,;&<>(){}\[\]]++ )                        # one of those three, and so no value
    """,
    re.VERBOSE | re.DOTALL,
)
_CONCAT_OPERATOR = re.compile(
    r"""[ \t]*+(?:(?:\+|\|\||\.\.?(?=[ \t]*+["'$]))\s*+|(?=["']))"""
)
_INTERPOLATION = re.compile(r"\$?\{\{? *+([A-Za-z_][\w.]*+) *+\}\}?|\$([A-Za-z_]\w*+)")
_PLACEHOLDER = re.compile(
    r"(?i)(.)\1*+|<.*>|none|null|true|false|required|optional|(your|example|dummy|placeholder|\[?redacted|change_?me).*"
)
_PLAIN_WORDS = re.compile(r"[^\W\d]++(?:[ .-][^\W\d]++)*+[.!?]?")
_CHARACTER_CLASSES = tuple(
    map(re.compile, ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9 ]"))
)

# Literals such as connection strings and URLs can contain nested assignments.
_MAX_NESTING = 2

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "value_start": pa.int32(),
            "score": pa.float64(),
        }
    )
)


class SecretFinding(NamedTuple):
    """A detected secret. The value begins at `value_start`; any earlier part of the span is the assignment target."""

    kind: str
    start: int
    end: int
    value_start: int
    score: float


@dataclass
class _Assignment:
    """An assigned value: its literals, the earlier assignments it references, its length and its highest name weight."""

    weight: float
    length: int = 0
    literals: list[re.Match] = field(default_factory=list)
    uses: list["_Assignment"] = field(default_factory=list)


def name_weight(name: str) -> float:
    """Return the confidence, from 0 to 1, that a variable or key with this name holds a secret."""
    words = " ".join(_NAME_WORD.findall(name)).lower()
    return next(
        (weight for pattern, weight in _NAME_WEIGHTS if pattern.search(words)), 0.0
    )


def _parse_assignments(
    text: str, start: int, end: int, depth: int = 0
) -> Iterator[tuple[str, list[re.Match]]]:
    """Yield (name, operands) for each assignment. An operand's last matched group holds its content."""
    # A value cannot start inside a `code` token. Track its end to avoid rescanning it after each name it contains.
    code_end = start
    while target := _ASSIGNMENT_TARGET.search(text, start, end):
        start = pos = target.end()
        operands = [target] if target["tag"] else []
        while (
            not target["tag"]
            and pos >= code_end
            and (operand := _OPERAND.match(text, pos, end))
        ):
            if operand.lastgroup == "code":
                code_end = operand.end()
                break
            operands.append(operand)
            start = operand.end()
            if not (concat_match := _CONCAT_OPERATOR.match(text, start, end)):
                break
            pos = concat_match.end()
        yield max(
            filter(None, target.group("name", "type", "tag")), key=name_weight
        ), operands
        for operand in operands if depth < _MAX_NESTING else ():
            yield from _parse_assignments(
                text, *operand.span(operand.lastgroup), depth + 1
            )


def _resolve_assignments(text: str) -> list[_Assignment]:
    """Return all assignments in order, resolving each variable reference to its latest preceding assignment."""
    assignments, constants, pending_name = [], {}, ""
    for name, operands in _parse_assignments(text, 0, len(text)):
        # Config files often split a key-value pair in two, e.g. `name: DB_PASSWORD` followed by `value: ...`.
        assignment = _Assignment(
            name_weight(pending_name if name.lower() == "value" else name)
        )
        pending_name = (
            operands[0][operands[0].lastgroup]
            if operands and name.lower() in ("name", "key")
            else ""
        )
        for operand in operands:
            content = operand[operand.lastgroup]
            if operand.lastgroup == "variable" or (
                operand.lastgroup == "bare" and content in constants
            ):
                variables = [content]
            else:
                variables = [
                    braced or plain for braced, plain in _INTERPOLATION.findall(content)
                ]
                if literal_text := _INTERPOLATION.sub("", content):
                    assignment.literals.append(operand)
                    assignment.length += len(literal_text)
            assignment.uses += [
                constants[variable] for variable in variables if variable in constants
            ]
        assignment.length = min(
            assignment.length + sum(dep.length for dep in assignment.uses), len(text)
        )
        assignments.append(assignment)
        constants[name] = assignment
    return assignments


def _score_literal(literal: re.Match) -> float:
    """Return the confidence, from 0 to 1, that a literal is a secret rather than a placeholder, message or variable."""
    content = literal[literal.lastgroup].strip()
    if not content or _PLACEHOLDER.fullmatch(content):
        return 0.0
    if _PLAIN_WORDS.fullmatch(content):
        return 0.4 if literal.lastgroup == "bare" else 0.6
    return 0.6 + 0.1 * sum(
        1 for char_class in _CHARACTER_CLASSES if char_class.search(content)
    )


def _find_assigned_secrets(text: str) -> Iterator[SecretFinding]:
    # Assignments depend only on earlier ones, so one reverse pass propagates each name's weight to all its literals.
    for assignment in reversed(_resolve_assignments(text)):
        if assignment.length < MIN_SECRET_CHARS or not assignment.weight:
            continue
        for dep in assignment.uses:
            dep.weight, dep.length = max(dep.weight, assignment.weight), max(
                dep.length, assignment.length
            )
        for literal in assignment.literals:
            start, end = literal.span(literal.lastgroup)
            yield SecretFinding(
                "literal",
                start,
                end,
                start,
                round(assignment.weight * _score_literal(literal), 3),
            )


def find_secrets(text: str, min_score: float) -> list[SecretFinding]:
    """Return a text's secrets sorted by start. On ties, `SECRET_PATTERNS` matches come first, in definition order."""
    may_have_assignments = "=" in text or ":" in text or "</" in text
    findings = [
        SecretFinding(kind, *match.span(), match.start("value"), 1.0)
        for kind, pattern in SECRET_PATTERNS.items()
        if may_have_assignments or kind != "assign"
        for match in pattern.finditer(text)
        if len(match["value"]) >= MIN_SECRET_CHARS
    ]
    if may_have_assignments:
        findings += [
            secret
            for secret in _find_assigned_secrets(text)
            if secret.score >= min_score
        ]
    return sorted(findings, key=lambda secret: secret.start)


def secret_spans(text: Column, min_score: float = 0.5) -> Column:
    """Return the secrets in the full text as an array of (kind, start, end, value_start, score), sorted by start.

    `kind` is a key of `SECRET_PATTERNS`, or 'literal' for lexer findings. Spans of different kinds may overlap.
    Null or empty text returns an empty array.
    """

    @arrow_udf(from_arrow_type(_SPANS_TYPE))
    def secrets(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_secrets(value.as_py() or "", min_score) for value in texts],
            _SPANS_TYPE,
        )

    return secrets(text)


def redact_secrets(text: Column, min_score: float = 0.5) -> Column:
    """Mask every secret value in the text, preserving the names they are assigned to. Null text returns null."""
    return redact(
        text,
        transform(
            secret_spans(text, min_score), lambda s: span(s["value_start"], s["end"])
        ),
    )
