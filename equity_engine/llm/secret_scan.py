"""Detect credentials in text using regex patterns and analysis of literal assignments."""

import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import partial
from math import log2
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equity_engine.llm.assignments import Constant, assignments
from equity_engine.llm.batches import map_texts

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "literal", "constant")

_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 8
_STANDALONE_PATTERNS = {"access": r"AKIA[A-Z0-9]{12,}", "hex": r"[0-9a-f]{32,}"}

# Name suffixes keyed by the confidence that they indicate a credential, highest first.
_SENSITIVE_SUFFIXES = {
    1.0: "password passwd passphrase secret apikey accesskey privatekey secretkey signingkey encryptionkey masterkey",
    0.9: "pwd token credential credentials authorization",
    0.6: "pass auth",
}
# Trailing words ignored when matching a suffix, since they do not change its meaning.
_NEUTRAL_WORDS = set(
    "value str string raw plain hex b base prod dev test live old new".split()
)
_PLACEHOLDER = re.compile(
    r"(?i)<.*>|\{\{.*\}\}|\$[A-Z_]+|(.)\1*|(?:your|my|insert|enter)[-_ ].*|null|none|nil|true|false|undefined|required"
    r"|changeme|redacted|example|placeholder|todo|password|secret|token"
)
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_SECRET_ENTROPY_BITS = 32

# Texts that do not match this pattern cannot contain a finding, so they skip the lexer.
_PREFILTER_PATTERN = "|".join(
    [
        *_STANDALONE_PATTERNS.values(),
        "(?i:pass|pwd|secret|token|key|credential|auth)",
        "://[^/@]+@",
    ]
)


class Finding(NamedTuple):
    """A detected secret: its code point span (end exclusive), assignment target (if any) and score from 0 to 1."""

    kind: str
    start: int
    end: int
    name: str | None
    score: float


def scan_secrets(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Add a ``findings`` column: an array of ``Finding`` sorted by start offset, then in ``KINDS`` order.

    Three kinds come from regex patterns: ``assign`` (spanning a sensitive keyword, an operator and a
    value), ``access`` (a cloud access key id) and ``hex`` (32 or more hexadecimal digits). The lexer adds
    ``literal`` (a literal assigned to a sensitive name, unless covered by an ``assign``) and ``constant``
    (a literal that reaches a sensitive name through other variables). Lexer findings are scored as name
    sensitivity times the full value's secret score, and must score at least ``min_score``.

    Null and empty texts have no findings. Rows are processed independently, with no shuffle.
    """
    result_type = (
        "array<struct<kind:string, start:long, end:long, name:string, score:double>>"
    )
    return docs.withColumn(
        "findings",
        map_texts(partial(_scan_batch, min_score), F.col("text"), result_type),
    )


def find_secrets(text: str, min_score: float = 0.5) -> list[Finding]:
    """Return the sorted findings for a single text."""
    assign_findings = [
        Finding("assign", *match.span(), match[1], 1.0)
        for match in re.finditer(_ASSIGNMENT_PATTERN, text, re.ASCII | re.IGNORECASE)
        if len(match[2]) >= _MIN_ASSIGNED_LENGTH
    ]
    findings = list(assign_findings)
    for kind, pattern in _STANDALONE_PATTERNS.items():
        findings += [
            Finding(kind, *match.span(), None, 1.0)
            for match in re.finditer(pattern, text)
        ]
    for finding in _find_assigned_literals(text, min_score):
        n_preceding = bisect_right(
            assign_findings, finding.start, key=lambda match: match.start
        )
        if not n_preceding or assign_findings[n_preceding - 1].end < finding.end:
            findings.append(finding)
    return sorted(
        findings,
        key=lambda finding: (finding.start, KINDS.index(finding.kind), finding.end),
    )


def score_name_sensitivity(name: str) -> float:
    """Score how likely a name is to hold a credential: 1 for ``dbPassword2``, 0 for ``password_file`` or ``bypass``."""
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    while words and words[-1] in _NEUTRAL_WORDS:
        words.pop()
    for weight, suffixes in _SENSITIVE_SUFFIXES.items():
        if words and any(
            words[-1] == suffix or len(suffix) > 4 and "".join(words).endswith(suffix)
            for suffix in suffixes.split()
        ):
            return weight
    return 0.0


def _scan_batch(min_score: float, texts: pa.Array) -> list[list[Finding]]:
    prefilter_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    return [
        find_secrets(texts[row].as_py(), min_score) if matched else []
        for row, matched in enumerate(prefilter_mask)
    ]


def _find_assigned_literals(text: str, min_score: float) -> Iterator[Finding]:
    """Yield one finding per literal, attributed to the first sensitive name it propagates to."""
    seen: set[Constant] = set()
    for name, position, value in assignments(text):
        score = score_name_sensitivity(name) * _score_secret_value(value)
        stack = [value] if score and score >= min_score else []
        while stack:
            if (part := stack.pop()) in seen:
                continue
            seen.add(part)
            stack += part.parts
            if part.span and not _PLACEHOLDER.fullmatch(text, *part.span):
                yield Finding(
                    "literal" if part.span[0] >= position else "constant",
                    *part.span,
                    name,
                    score,
                )


def _score_secret_value(value: Constant) -> float:
    """Score a value by estimated entropy, penalising bare words (likely variables) and phrases (likely messages)."""
    entropy_bits = min(value.length, _SECRET_ENTROPY_BITS) * log2(len(value.alphabet))
    is_word_like = all(
        character.isalpha() or character in "_.,:!?- " for character in value.alphabet
    )
    return min(1.0, entropy_bits / _SECRET_ENTROPY_BITS) * (
        0.3 if is_word_like and (value.is_bare or " " in value.alphabet) else 1.0
    )
