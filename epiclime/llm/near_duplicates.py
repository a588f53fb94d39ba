"""Near-duplicate documents, found with SetSketch registers and confirmed on full shingle sets.

A document's set holds its distinct runs of ``width`` words.  Per register, each
shingle draws an exponential variate; the register keeps the exponent of the
least one on a scale of base ``BASE``, cut off at both ends.  Registers of a
union are the maxima of the parts' registers, and two sets agree in a register
about as often as they overlap.  Documents that agree in all registers of some
band are candidates; the likelihood of their registers rules out what cannot
reach the threshold, and the full sets decide.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiclime.llm.components import connected_components
from epiclime.llm.stored import stored
from epiclime.llm.text import mixed, shingle_hashes

REGISTERS = 256
BANDS = 60
BAND_WIDTH = 8
BASE = 1.001
RATE = 20.0
TOP = 65534
#: A candidate is ruled out when the threshold is e^12 times less likely than its best estimate.
LEAST_LOG_LIKELIHOOD = -12.0
#: Sets of a group that one task compares with as many others.
BLOCK = 4000

_random = np.random.default_rng(20240607)
_MULTIPLIERS = (_random.integers(0, 1 << 31, REGISTERS, dtype=np.uint32) << np.uint32(1)) | np.uint32(1)
_BAND_REGISTERS = np.stack([_random.permutation(REGISTERS)[:BAND_WIDTH] for _ in range(BANDS)])


def registers(hashes: np.ndarray) -> np.ndarray:
    """The SetSketch registers of a non-empty set of 64-bit hashes."""
    low = np.full(REGISTERS, np.uint32(0xFFFFFFFF))
    short = hashes.astype(np.uint32)
    for at in range(0, len(short), 1024):
        np.minimum(low, (_MULTIPLIERS[:, None] * short[at:at + 1024]).min(axis=1), out=low)
    least = -np.log1p(-(low + 0.5) / 2.0 ** 32) / RATE
    return np.clip(np.floor(1 - np.log(least) / np.log(BASE)), 0, TOP).astype(np.uint16)


def log_likelihood(overlap: np.ndarray, share: np.ndarray, more: np.ndarray, less: np.ndarray) -> np.ndarray:
    """Log-likelihood of a Jaccard similarity, given how the registers of two sets compare.

    ``share`` is the first set's part of the summed set sizes; ``more`` and
    ``less`` count the registers in which it is above and below the second.
    """
    tail = lambda x: -np.log1p(-np.clip(x, 1e-12, 1) * (BASE - 1) / BASE) / np.log(BASE)
    above, below = tail(share - (1 - share) * overlap), tail((1 - share) - share * overlap)
    return (more * np.log(above) + less * np.log(below)
            + (REGISTERS - more - less) * np.log(np.clip(1 - above - below, 1e-12, 1)))


def plausible(first: np.ndarray, second: np.ndarray, n_first: np.ndarray, n_second: np.ndarray,
              threshold: float) -> np.ndarray:
    """Whether pairs of register rows leave room for a similarity of ``threshold``."""
    share = n_first / (n_first + n_second)
    more, less = (first > second).sum(axis=1), (first < second).sum(axis=1)
    reach = np.minimum(share / (1 - share), (1 - share) / share)  # no similarity lies above
    grid = [log_likelihood(np.minimum(x, reach), share, more, less) for x in np.linspace(0, threshold, 41)]
    at = log_likelihood(np.minimum(threshold, reach), share, more, less)
    return (reach >= threshold - 1e-9) & (at - np.max(grid, axis=0) >= LEAST_LOG_LIKELIHOOD)


def sketches(documents: DataFrame, width: int) -> DataFrame:
    """``doc_id, n_shingles, digest, registers``; texts with equal sets have equal digests."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, signs = [], [], []
            for text in batch["text"]:
                hashes = shingle_hashes(text.as_py(), width)
                counts.append(len(hashes))
                digests.append(hashlib.blake2b(hashes, digest_size=16).digest() if len(hashes) else None)
                signs.append(registers(hashes).tobytes() if len(hashes) else None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(signs, pa.binary())], ["doc_id", "n_shingles", "digest", "registers"])

    return documents.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        rows, "doc_id long, n_shingles long, digest binary, registers binary")


def band_entries(sets: DataFrame) -> DataFrame:
    """``band, node``: a hash of each band's registers, for each set."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 2048):
                part = batch.slice(at, 2048)
                signs = np.frombuffer(b"".join(part["registers"].to_pylist()), np.uint16)
                chosen = signs.reshape(-1, REGISTERS)[:, _BAND_REGISTERS].astype(np.uint64)
                bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), chosen.shape[:2])
                for column in range(BAND_WIDTH):
                    bands = mixed(bands * np.uint64(0x9E3779B97F4A7C15) + chosen[:, :, column])
                nodes = np.repeat(part["node"].to_numpy(), BANDS)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bands.ravel().view(np.int64)), pa.array(nodes)], ["band", "node"])

    return sets.select("node", "registers").mapInArrow(rows, "band long, node long")


def _joined(pairs: DataFrame, sets: DataFrame, *columns: str) -> DataFrame:
    """``pairs`` (``u, v``) with the columns of both sets, as ``<column>_u`` and ``<column>_v``."""
    for side in "vu":  # the pairs come grouped by v
        pairs = pairs.join(sets.select(
            F.col("node").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in columns]), side)
    return pairs


def _with_texts(rows: DataFrame, node: str, documents: DataFrame) -> DataFrame:
    """``rows`` with the ``text``, in UTF-8, of the document that column ``node`` names.

    ``rows`` are stored ones: the planner knows their size, and where they are few
    it sends them to the texts instead of moving all texts.
    """
    texts = documents.select(F.col("doc_id").alias(node), F.col("text").cast("binary").alias("text"))
    return rows.join(texts, node)


def plausible_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose registers leave room for the threshold."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch.slice(at, 1024)
                first, second = (np.frombuffer(b"".join(part[c].to_pylist()), np.uint16).reshape(-1, REGISTERS)
                                 for c in ("registers_u", "registers_v"))
                keep = plausible(first, second, part["n_shingles_u"].to_numpy(),
                                 part["n_shingles_v"].to_numpy(), percent / 100)
                yield part.select(["u", "v"]).filter(pa.array(keep))

    joined = _joined(pairs, sets, "n_shingles", "registers").where(
        100 * F.least("n_shingles_u", "n_shingles_v") >= percent * F.greatest("n_shingles_u", "n_shingles_v"))
    return joined.select("u", "v", "n_shingles_u", "n_shingles_v", "registers_u", "registers_v").mapInArrow(
        rows, "u long, v long")


def confirmed_pairs(pairs: DataFrame, documents: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets reach the threshold.

    Only texts of the pairs meet, at their ``u``, which many pairs may share.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for first, second in zip(batch["text_u"], batch["text_v"], strict=True):
                a, b = (shingle_hashes(x.as_py(), width) for x in (first, second))
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["u", "v"]).filter(pa.array(keep, pa.bool_()))

    pairs = stored(pairs, "pairs")
    leaders = stored(pairs.select("u").distinct(), "leaders")
    first = _with_texts(leaders, "u", documents).withColumnRenamed("text", "text_u")
    second = _with_texts(pairs, "v", documents).withColumnRenamed("text", "text_v")
    return second.join(first, "u").select("u", "v", "text_u", "text_v").mapInArrow(rows, "u long, v long")


def links_between(loose: DataFrame, members: DataFrame, documents: DataFrame, width: int,
                  percent: int) -> DataFrame:
    """Links from the ``loose`` nodes of each group to its ``members`` in other components.

    Both have ``main, node, component``.  A task holds one block of each side; an
    index of the members' shingles gives every overlap without listing pairs, and
    one link for each component reached is enough.
    """
    def find(asked: pa.Table, held: pa.Table) -> pa.Table:
        out = [[], []]
        if len(asked) and len(held):
            sets = [shingle_hashes(x.as_py(), width) for x in held["text"]]
            sizes = np.array([len(x) for x in sets])
            shingles, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
            order = np.argsort(shingles, kind="stable")
            shingles, owners = shingles[order], owners[order]
            nodes, components = held["node"].to_numpy(), held["component"].to_numpy()
            for node, component, text in zip(*(asked[c].to_pylist() for c in ("node", "component", "text")),
                                             strict=True):
                own = shingle_hashes(text, width)
                starts, ends = (np.searchsorted(shingles, own, side) for side in ("left", "right"))
                met = [owners[i:j] for i, j in zip(starts, ends, strict=True) if i < j]
                both = np.bincount(np.concatenate(met), minlength=len(sets)) if met else np.zeros(len(sets), int)
                linked = (100 * both >= percent * (len(own) + sizes - both)) & (components != component)
                for at in np.unique(components[linked], return_index=True)[1]:
                    out[0].append(node), out[1].append(nodes[linked][at])
        return pa.table({"u": pa.array(out[0], pa.int64()), "v": pa.array(out[1], pa.int64())})

    # Both sides come from the same tables: new names for their columns keep them apart.
    members = members.select(*[F.col(c).alias(c) for c in members.columns])
    many = lambda rows: rows.groupBy("main").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("n"))
    sizes = many(loose).withColumnRenamed("n", "loose_blocks").join(
        many(members).withColumnRenamed("n", "member_blocks"), "main")
    own = lambda blocks: F.pmod(F.xxhash64("node"), F.col(blocks)).cast("int")
    each = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    asked = stored(
        loose.join(sizes, "main").select("*", own("loose_blocks").alias("a"))
        .select("main", "node", "component", "a", each("member_blocks").alias("b")), "asked")
    held = stored(
        members.join(sizes, "main").select("*", own("member_blocks").alias("b"))
        .select("main", "node", "component", "b", each("loose_blocks").alias("a")), "held")
    asked, held = (_with_texts(side, "node", documents) for side in (asked, held))
    return (asked.groupBy("main", "a", "b").cogroup(held.groupBy("main", "a", "b"))
            .applyInArrow(find, "u long, v long"))


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of each document (``doc_id, text``; ids are distinct).

    Documents are linked when their sets share ``percent`` in a hundred of their
    union; a component is named by its least ``doc_id``.  Documents without
    words (null, empty or blank texts) are linked with nothing.

    Texts with equal sets count once from the start.  Each set is first compared
    with one other only, the least set of a bucket, picked for the most buckets
    in common; this joins large groups of near copies at a cost that grows with
    their size.  Sets that share a bucket with a component they don't belong to
    are then compared with all of it, so that no candidate link is lost however
    large a bucket is.
    """
    known = stored(sketches(documents, width), "sketches")
    first_of = stored(known.where("digest IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("node")),
                      "distinct-sets")
    sets = stored(known.join(first_of.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
                  .select(F.col("doc_id").alias("node"), "n_shingles", "registers"), "sets")
    entries = band_entries(sets).repartition("band")  # shuffled once, for the leaders and for the buckets
    leaders = entries.groupBy("band").agg(F.min("node").alias("u"), F.max("node").alias("last")).where("u < last")
    buckets = stored(entries.join(leaders.select("band", "u"), "band"), "buckets")

    closest = (buckets.where("node != u").groupBy("node", "u").agg(F.count("*").alias("bands"))
               .groupBy(F.col("node").alias("v")).agg(F.max_by("u", F.struct("bands", -F.col("u"))).alias("u")))
    links = stored(confirmed_pairs(plausible_pairs(closest, sets, percent), documents, width, percent), "near-links")
    grouped = stored(connected_components(links), "near-groups")

    placed = stored(buckets.join(grouped, "node", "left").select(
        "band", "node", F.coalesce("component", "node").alias("component")), "placed")
    main = (placed.groupBy("band", "component").agg(F.count("*").alias("n"))
            .groupBy("band").agg(F.max_by("component", F.struct("n", -F.col("component"))).alias("main"),
                                 F.count("*").alias("parts")).where("parts > 1").select("band", "main"))
    members = stored(placed.join(main, "band").select("main", "node", "component").distinct(), "open-groups")
    more = stored(links_between(members.where("component != main"), members, documents, width, percent), "near-links")
    final = stored(connected_components(links.union(more)), "near-groups")

    return (known.select("doc_id", "n_shingles", "digest").join(first_of, "digest", "left")
            .join(final, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "node", "doc_id").alias("component_id")))


def deduplicated(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents without those that are near-duplicates of one with a lower id.

    Where ids are missing or repeated, rows are numbered in the order of their
    ids first, so that each row counts by itself.
    """
    rows = documents.withColumn("__row", F.col("doc_id"))
    if not documents.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1").isEmpty():
        ordered = documents.orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text"))
        rows = stored(ordered.withColumn("__row", F.monotonically_increasing_id()), "numbered")
    # Copies are fewer than documents kept: where they are few, they are sent to the texts and no text moves.
    copies = near_duplicates(rows.select(F.col("__row").alias("doc_id"), "text"), width, percent).where(
        "doc_id != component_id")
    return rows.join(stored(copies.select(F.col("doc_id").alias("__row")), "copies"), "__row", "left_anti").drop("__row")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its near-duplicate group, by two-word shingles."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicates(documents, width=2).withColumn("kept", F.col("doc_id") == F.col("component_id"))
