"""Credentials in texts: fixed formats, and literals assigned to names that promise a secret.

Besides three plain formats (a keyword with a value, access-key ids, long hexadecimal strings), source and
configuration syntax is read as pairs of a name and a literal.  A name assigned from another name takes over
that name's literal, so ``key = "..."`` followed by ``db_password = key`` reports the literal.  The words of the
target name and the look of the literal give the score.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FORMATS = ("assign", "access", "hex")
SPANS_TYPE = "array<struct<kind:string,start:bigint,end:bigint,name:string,score:double>>"

_KEYWORD = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                      re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

# name = "literal", "name": 'literal', name: type = "literal", name := other, <name>literal</name>
_PAIR = re.compile(r"""(?<![\w$.-])(?P<name>[A-Za-z_$][\w$.-]*+)["'\]]{0,2}[ \t]*+"""
                   r"""(?::[ \t]*+[A-Za-z_][\w.<>\[\]|?]*+[ \t]*+=(?![=>])|:=|=>|=(?!=)|:)[ \t]*+"""
                   r"""(?:"(?P<double>[^"\n]*+)"|'(?P<single>[^'\n]*+)'|(?P<bare>[^\s"',;(){}<>\[\]]++))"""
                   r"""|<(?P<tag>[A-Za-z_][\w.-]*+)>(?P<inner>[^<>\n]*+)</""", re.ASCII)
_NAME_WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_IDENTIFIER = re.compile(r"[A-Za-z_$][\w$.]*", re.ASCII)

# How strongly a word of the target name promises a secret; harmless words take the promise back.
NAME_WEIGHTS = {"password": 0.6, "passwd": 0.6, "pwd": 0.6, "passphrase": 0.6, "secret": 0.6, "credential": 0.5,
                "credentials": 0.5, "token": 0.5, "apikey": 0.6, "key": 0.3, "private": 0.3, "api": 0.2, "access": 0.2,
                "auth": 0.3, "signing": 0.3, "encryption": 0.3, "bearer": 0.4, "cookie": 0.2, "pin": 0.3}
HARMLESS_WORDS = frozenset("file path name length size count type url uri public id policy hint label field".split())
PLACEHOLDERS = re.compile(r"(?i)^(?:null|none|true|false|changeme|example|placeholder|undefined|x+|\*+|<.*>|\$.*|%.*)$")


def _name_score(name: str) -> float:
    words = [word.lower() for word in _NAME_WORDS.findall(name)]
    return sum(NAME_WEIGHTS.get(w, 0.0) for w in words) - 0.5 * sum(w in HARMLESS_WORDS for w in words)


def _literal_score(literal: str) -> float:
    """Up to 0.4: random-looking literals have many different characters of several classes."""
    if len(literal) < 6 or " " in literal or PLACEHOLDERS.match(literal):
        return -1.0
    counts, total = Counter(literal), len(literal)
    bits = -sum(n / total * math.log2(n / total) for n in counts.values())
    classes = sum(bool(re.search(p, literal)) for p in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    return min(0.4, 0.05 * bits + 0.05 * classes)


def assigned_literals(text: str) -> list[tuple[str, int, int]]:
    """(target name, start, end) of every literal that reaches a name, directly or through other names."""
    constants: dict[str, tuple[int, int]] = {}
    found = []
    for pair in _PAIR.finditer(text):
        name = pair["name"] or pair["tag"]
        group = next(g for g in ("double", "single", "bare", "inner") if pair[g] is not None)
        span = pair.span(group)
        if group == "bare" and _IDENTIFIER.fullmatch(pair["bare"]):
            span = constants.get(pair["bare"], span)
        constants[name] = span
        found.append((name, *span))
    return found


def find_secrets(text: str, threshold: float) -> list[dict]:
    """Spans of one text by start, then kind; literals inside a span of a plain format are not repeated."""
    spans = [("assign", *m.span(), m[1].lower(), 1.0) for m in _KEYWORD.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [("access", *m.span(), None, 1.0) for m in _ACCESS.finditer(text)]
    spans += [("hex", *m.span(), None, 0.5) for m in _HEX.finditer(text)]
    known = sorted(s[1:3] for s in spans)
    literals: dict[tuple[int, int], tuple[str, float]] = {}
    for name, start, end in assigned_literals(text):
        promise = _name_score(name)
        if promise > 0 and (score := promise + _literal_score(text[start:end])) >= threshold:
            if score > literals.get((start, end), ("", 0.0))[1]:
                literals[start, end] = name, min(score, 1.0)
    at = 0
    for (start, end), (name, score) in sorted(literals.items()):
        while at < len(known) and known[at][1] <= start:
            at += 1
        if at == len(known) or known[at][0] >= end:
            spans.append(("literal", start, end, name, score))
    order = {kind: i for i, kind in enumerate((*FORMATS, "literal"))}
    spans.sort(key=lambda s: (s[1], order[s[0]]))
    return [dict(zip(("kind", "start", "end", "name", "score"), s)) for s in spans]


def with_secrets(docs: DataFrame, text: str = "text", into: str = "secrets", threshold: float = 0.6) -> DataFrame:
    """``docs`` with the secrets of each whole text as an array of (kind, start, end, name, score).

    Positions are code points, end exclusive.  A null or empty text has an empty array.  A column named ``into``
    is replaced; all others and all rows stay.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                               ("name", pa.string()), ("score", pa.float64())]))

    @F.arrow_udf(SPANS_TYPE)
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([find_secrets(t.as_py() or "", threshold) for t in texts], kind)

    return docs.withColumn(into, scan(F.col(text)))
