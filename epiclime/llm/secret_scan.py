"""Secrets in text: keyword automaton, patterns at its hits, then checksums.

An Aho-Corasick automaton finds the keywords that a secret starts with in one
pass; a regular expression is tried only where a keyword begins.  Tokens of the
formats that carry a checksum of their own are kept only when it holds.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kinds in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex", "checked")

#: Keyword that begins a match, its kind, and the pattern tried there.
_ASSIGN = re.compile(
    rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I)
_ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
#: Prefix, 30 characters of payload, 6 of checksum: CRC-32 of the payload in base 62.
_CHECKED = re.compile(rb"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
_AT = {"assign": _ASSIGN, "access": _ACCESS, "checked": _CHECKED}
_KEYWORDS = {
    "password": "assign", "passwd": "assign", "secret": "assign", "token": "assign",
    "apikey": "assign", "api_key": "assign", "akia": "access",
    "ghp_": "checked", "gho_": "checked", "ghu_": "checked", "ghs_": "checked", "ghr_": "checked",
    "npm_": "checked",
}
_HEX = re.compile(rb"(?<![0-9a-f])[0-9a-f]{24,}")
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def checksum(payload: bytes) -> bytes:
    """Six base-62 digits of the CRC-32 of ``payload``."""
    value, out = zlib.crc32(payload), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        out = _DIGITS[digit] + out
    return out.encode()


def automaton() -> ahocorasick.Automaton:
    """The automaton over the keywords, each with its length and kind."""
    found = ahocorasick.Automaton()
    for word, kind in _KEYWORDS.items():
        found.add_word(word, (len(word), kind))
    found.make_automaton()
    return found


def _accepted(kind: str, match: re.Match) -> bool:
    if kind == "assign":
        return len(match[1]) >= 6
    if kind == "access":
        return len(match[0]) >= 20
    return checksum(match[1]) == match[2]


def find_secrets(text: str, keywords: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """``kind, start, end`` of each secret, by start, in code points.

    Matches of one kind don't overlap: the leftmost one wins, also when it is
    then refused for its length or checksum.
    """
    raw = text.encode()
    spans = [(m.start(), KINDS.index("hex"), m.end()) for m in _HEX.finditer(raw)]
    free = dict.fromkeys(_AT, 0)
    # One character per byte, so that positions are those of the raw text.
    hits = sorted((end + 1 - length, kind)
                  for end, (length, kind) in keywords.iter(raw.lower().decode("latin-1")))
    for start, kind in hits:
        if start >= free[kind] and (match := _AT[kind].match(raw, start)):
            free[kind] = match.end()
            if _accepted(kind, match):
                spans.append((start, KINDS.index(kind), match.end()))
    spans.sort()
    if len(raw) == len(text):
        return [(KINDS[kind], start, end) for start, kind, end in spans]
    points, at, seen = {}, 0, 0
    for place in sorted({x for start, _, end in spans for x in (start, end)}):
        seen += len(raw[at:place].decode())
        points[place], at = seen, place
    return [(KINDS[kind], points[start], points[end]) for start, kind, end in spans]


def secret_spans(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``secrets``, an array of ``kind, start, end``, for every document.

    Spans count code points, the end is exclusive.  Null and empty texts have
    no secrets; repeated rows give repeated results.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keywords = automaton()
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), span, strict=True))
                      for span in find_secrets(text.as_py() or "", keywords)] for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, kind)], ["doc_id", "secrets"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        rows, f"doc_id {id_type}, secrets array<struct<kind: string, start: int, end: int>>")


def documents_with_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its secrets by kind; the digest covers the kinds without a checksum."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    written = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")
    plain = F.filter("secrets", lambda s: s.kind != "checked")
    number = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return secret_spans(documents).select(
        "doc_id", number("assign"), number("access"), number("hex"), number("checked"),
        F.sha2(written(plain), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))
