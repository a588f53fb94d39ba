"""Document fingerprints that stay comparable between very unequal texts.

A fingerprint keeps every shingle hash below a fixed fraction of the hash
range.  Its size follows the text, the fingerprint of joined sets is the union
of theirs, and the share of one found in another estimates containment.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiclime.llm.text import shingle_hashes

#: One shingle in so many is kept.
SCALE = 4


def fingerprint(text: bytes | None, width: int = 5, scale: int = SCALE) -> np.ndarray:
    """The kept hashes, 32 bits each, in ascending order.

    A text with words but no hash below the limit keeps its least one.
    """
    hashes = np.unique(shingle_hashes(text, width) >> np.uint64(32)).astype(np.uint32)
    kept = hashes[:np.searchsorted(hashes, np.uint32(2 ** 32 // scale - 1), "right")]
    return kept if len(kept) else hashes[:1]


def as_text(prints: np.ndarray) -> str:
    """Eight hexadecimal digits per hash."""
    return prints.astype(">u4").tobytes().hex()


def containment(part: np.ndarray, whole: np.ndarray) -> float:
    """Estimated share of the first text's shingles that the second has; of nothing, 0."""
    return len(np.intersect1d(part, whole, assume_unique=True)) / len(part) if len(part) else 0.0


def likeness(first: np.ndarray, second: np.ndarray) -> float:
    """Estimated shared part of both texts' shingles; 1 for equal fingerprints, empty ones included."""
    both = len(np.intersect1d(first, second, assume_unique=True))
    union = len(first) + len(second) - both
    return both / union if union else 1.0


def with_successor(documents: DataFrame, blocks: int) -> DataFrame:
    """``block, guest, doc_id, text``: the documents in blocks of ascending ids.

    Each block ends with a guest, the first document of the next block (of the
    first block, after the last), so that every document's successor is in its
    own block.  Only the blocks' bounds are gathered, never the texts.
    """
    ids = documents.select("doc_id")
    cuts = sorted(set(ids.approxQuantile("doc_id", [i / blocks for i in range(1, blocks)], 0.01)))
    block = F.lit(0)
    if cuts:
        block = F.size(F.filter(F.array(*[F.lit(int(c)) for c in cuts]), lambda c: c < F.col("doc_id")))
    own = documents.select(block.alias("block"), "doc_id", "text")
    firsts = sorted(own.groupBy("block").agg(F.min("doc_id")).collect())
    host = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}
    if not host:
        return own.select("block", F.lit(0).alias("guest"), "doc_id", "text")
    hosts = F.create_map(*[F.lit(x) for pair in host.items() for x in pair])
    guests = own.where(F.col("doc_id").isin(list(host))).select(
        F.element_at(hosts, F.col("doc_id")).alias("block"), F.lit(1).alias("guest"), "doc_id", "text")
    return own.select("block", F.lit(0).alias("guest"), "doc_id", "text").union(guests)


def edited_fingerprints(documents: DataFrame, tasks: int) -> DataFrame:
    """Each document's fingerprint beside that of an edited copy and of the next document.

    The edit puts the start of the next document, by ascending ``doc_id``, in
    place of the last quarter of the code points.  Ids are distinct; null texts
    count as empty.  A single document is its own successor.
    """
    def result(own, following):
        (doc_id, text, prints), (_, next_text, next_prints) = own, following
        part = len(text) // 4
        edited = (text[:len(text) - part] + next_text[:part]).encode()
        edited_prints = fingerprint(edited)
        return (doc_id, len(text), hashlib.sha256(edited).hexdigest(), as_text(prints), as_text(edited_prints),
                likeness(prints, edited_prints), likeness(prints, next_prints))

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            out = []
            for block, guest, doc_id, text in zip(*(batch[c] for c in ("block", "guest", "doc_id", "text")),
                                                  strict=True):
                text = text.as_py() or ""
                this = (doc_id.as_py(), text, fingerprint(text.encode()))
                if before and before[0] == block:
                    out.append(result(before[1], this))
                before = None if guest.as_py() else (block, this)
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(zip(*out, strict=True), types, strict=True)]
                if out else [pa.array([], kind) for kind in types], names)

    # Several small blocks for each task even out what hashing deals it.
    return (with_successor(documents, 4 * tasks).repartition(tasks, "block")
            .sortWithinPartitions("block", "guest", "doc_id")
            .mapInArrow(rows, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                              "edited_fingerprint string, near_edited double, near_next double"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document, with its likeness to an edited copy and to its successor."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return edited_fingerprints(documents, int(spark.conf.get("spark.sql.shuffle.partitions")))
