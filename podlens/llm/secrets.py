"""Find credentials in texts, source files and configuration.

Three patterns give the base findings: ``assign`` (a password, secret, token
or key next to its value), ``access`` (cloud access key ids) and ``hex`` (long
hexadecimal strings).  Assignment-aware lexing adds ``literal`` findings: text
is read as name-literal pairs (``name = "..."``, ``name: ...``, ``"name": "..."``),
names that stand for a known literal carry it on, and a literal is reported
when a name it reaches asks for secrecy and its characters look random enough.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Kinds in the order in which findings that start together are listed.
KINDS = ("assign", "access", "hex", "literal")

PAIR = re.compile(r"""(?<![\w.-])[\d.-]*+(?P<name>[A-Za-z_][\w.-]*+)["']?[ \t]*(?::=|=>|=(?!=)|:)[ \t]*"""
                  r"""(?:(?P<quote>["']?)\$\{(?P<reference>[A-Za-z_][\w.-]*)\}(?P=quote)|"""
                  r""""(?P<double>[^"\n]+)"|'(?P<single>[^'\n]+)'|(?P<bare>[^\s"',;(){}\[\]]+))""", re.ASCII)
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|\d+")
#: How much each part of a name asks for secrecy; 1 is enough alone.
SECRECY = {"password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 1.0, "secret": 1.0, "token": 1.0, "credential": 1.0,
           "credentials": 1.0, "apikey": 1.0, "auth": 0.6, "key": 0.5, "private": 0.5, "access": 0.5, "api": 0.5,
           "signing": 0.5, "encryption": 0.5, "public": -1.0, "id": -0.3, "name": -0.6, "url": -0.6, "path": -0.6}
LEAST_LENGTH = 12
LEAST_BITS = 36.0

FINDINGS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]))


def secrecy(name: str) -> float:
    """How sensitive a variable or setting name is, from its parts."""
    return sum(SECRECY.get(part.lower(), 0.0) for part in NAME_PARTS.findall(name))


def looks_made_up(literal: str) -> bool:
    """Whether a literal is unlike words: digits, letters that keep changing case, or hardly a vowel."""
    if re.search("[0-9]", literal):
        return True
    switches = len(re.findall("[a-z](?=[A-Z])|[A-Z](?=[a-z])", literal))
    return 4 * switches >= len(literal) or 6 * len(re.findall("[aeiouAEIOU]", literal)) <= len(literal)


def randomness(literal: str) -> float:
    """Bits of the literal under its own character frequencies; words and placeholders score low."""
    if len(literal) < LEAST_LENGTH or " " in literal or not looks_made_up(literal):
        return 0.0
    counts = Counter(literal)
    return -sum(n * math.log2(n / len(literal)) for n in counts.values())


def secret_literals(text: str) -> set[tuple[int, int]]:
    """Spans of literals that reach a sensitive name, directly or through other names.

    A name stands for what it was last given before its use, or else for what
    it is given first after it.
    """
    pairs = list(PAIR.finditer(text))
    given: dict[str, list[int]] = defaultdict(list)
    for number, pair in enumerate(pairs):
        given[pair["name"]].append(number)
    literals: dict[int, tuple[int, int]] = {}

    def literal(number: int) -> tuple[int, int]:
        """Follow names from a pair to a literal; a circle of names has none."""
        path = []
        while number not in literals:
            path.append(number)
            literals[number] = (0, 0)
            pair = pairs[number]
            name = pair["reference"] or (pair["bare"] or "").lstrip("$")
            places = given.get(name)
            if not places:
                literals[number] = (0, 0) if pair["reference"] else pair.span(pair.lastgroup)
                break
            number = places[max(0, bisect_right(places, number - 1) - 1)]
        for step in path:
            literals[step] = literals[number]
        return literals[number]

    found = set()
    for number, pair in enumerate(pairs):
        if secrecy(pair["name"]) >= 1:
            span = literal(number)
            if randomness(text[slice(*span)]) >= LEAST_BITS:
                found.add(span)
    return found


def find_in_text(text: str) -> list[tuple[str, int, int]]:
    """All findings of a text as (kind, start, stop) in characters, by start and kind."""
    found = [("hex", *m.span()) for m in HEX.finditer(text)]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    if "=" in text or ":" in text:
        assigned = [m for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
        found += [("assign", *m.span()) for m in assigned]
        starts, stops = [-1, *(m.start(2) for m in assigned)], [-1, *(m.end(2) for m in assigned)]
        found += [("literal", a, b) for a, b in secret_literals(text) if b > stops[bisect_right(starts, a) - 1]]
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0]), f[2]))


def find_secrets(text: Column | str) -> Column:
    """``array<struct<kind,start,stop>>``: findings in characters, stop exclusive; none in a null text."""

    def find(texts: pa.Array) -> pa.Array:
        rows = (find_in_text(text.as_py() or "") for text in texts)
        return pa.array([[{"kind": k, "start": a, "stop": b} for k, a, b in row] for row in rows], FINDINGS)

    return F.arrow_udf(find, "array<struct<kind:string,start:int,stop:int>>").asNondeterministic()(text)


def _mask(texts: pa.Array) -> pa.Array:
    """Texts without their secrets; null where there are none."""
    out = []
    for text in texts:
        raw, kept, at = text.as_py() or "", [], 0
        for a, b in sorted((a, b) for _, a, b in find_in_text(raw)):
            if a >= at:
                kept += [raw[at:a], "[secret]"]
            at = max(at, b)
        out.append("".join([*kept, raw[at:]]) if kept else None)
    return pa.array(out, pa.string())


def mask_secrets(documents: DataFrame) -> DataFrame:
    """Documents with every finding in ``text`` replaced by ``[secret]``; other rows stay as they are."""
    masked = F.arrow_udf(_mask, "string").asNondeterministic()("text")
    return documents.withColumn("text", F.coalesce(masked, "text"))
