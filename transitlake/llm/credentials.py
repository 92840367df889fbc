"""Credentials left in texts: passwords, access keys, long hex strings and tokens with a checksum.

An Aho-Corasick automaton finds the keywords of all rules in one pass over a
text; a rule's regular expression is tried only at the places of its keywords.
Hex strings have no keyword; their hits are runs of 16 hex digits. Tokens that
embed a CRC-32 of their random part (``gh?_`` and ``npm_`` tokens) are reported
only if the checksum is right.

Matching works on UTF-8 bytes, with ASCII rules only; places are reported in
code points, end exclusive.
"""

from __future__ import annotations

import re
import zlib
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ASSIGN = re.compile(
    rb"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))"""
)
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]+")
CHECKED = re.compile(rb"(?:gh[opsur]|npm)_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")

#: Keywords in small letters, with the kind of secret that they may begin.
KEYWORDS = {
    **dict.fromkeys(("password", "passwd", "secret", "token", "apikey", "api_key"), "assign"),
    "akia": "access",
    **dict.fromkeys(("gho_", "ghp_", "ghs_", "ghu_", "ghr_", "npm_"), "checked"),
}
KINDS = ("assign", "access", "hex", "checked")
BASE_KINDS = KINDS[:3]
DIGITS = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
MIN_VALUE, MIN_ACCESS, MIN_HEX = 12, 18, 16

_HEX_MARKS = bytes(104 if b in b"0123456789abcdef" else 46 for b in range(256))
FOUND = T.ArrayType(
    T.StructType(
        [T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]
    )
)


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for word, kind in KEYWORDS.items():
        automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def checksum_holds(match: re.Match[bytes]) -> bool:
    """Whether the last six characters are the CRC-32 of the thirty before them, in base 62."""
    value = 0
    for digit in match[2]:
        value = value * 62 + DIGITS.index(digit)
    return value == zlib.crc32(match[1])


_RULES = {
    "assign": (ASSIGN, lambda m: len(m[2]) >= MIN_VALUE),
    "access": (ACCESS, lambda m: len(m[0]) >= MIN_ACCESS),
    "checked": (CHECKED, checksum_holds),
}


def secrets_in(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret of a text, by start and then in the order of ``KINDS``."""
    if not text:
        return []
    raw = text.encode()
    found, free = [], dict.fromkeys(_RULES, 0)
    hits = [(end + 1 - length, kind) for end, (kind, length) in _automaton().iter(raw.lower().decode("latin-1"))]
    for start, kind in sorted(hits):
        rule, keep = _RULES[kind]
        if start >= free[kind] and (match := rule.match(raw, start)):
            free[kind] = match.end()
            if keep(match):
                found.append((start, KINDS.index(kind), match.end()))
    marks, start = raw.translate(_HEX_MARKS), -1
    while (start := marks.find(b"h" * MIN_HEX, start + 1)) >= 0:
        end = HEX.match(raw, start).end()
        found.append((start, KINDS.index("hex"), end))
        start = end
    if len(raw) == len(text):
        return [(KINDS[kind], start, end) for start, kind, end in sorted(found)]
    place = lambda at: len(raw[:at].decode())
    return [(KINDS[kind], place(start), place(end)) for start, kind, end in sorted(found)]


@F.arrow_udf(FOUND)
def find_secrets(texts: pa.Array) -> pa.Array:
    """The secrets of a text column as an array of (kind, start, end); empty for null, empty and clean texts."""
    struct = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    rows = ([dict(zip(("kind", "start", "end"), one)) for one in secrets_in(text)] for text in texts.to_pylist())
    return pa.array(rows, pa.list_(struct))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_scan_job(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets of every document: counts of the basic kinds, a digest of their places, and all places as text."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    found = docs.select("doc_id", find_secrets("text").alias("found"))
    of = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    basic = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id",
        *[of(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(_joined(basic), 256).alias("base_sha256"),
        _joined(F.col("found")).alias("spans"),
    )
