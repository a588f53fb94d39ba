"""Token ids of whole texts in compact files.

Texts are encoded in the order of their ids and their tokens laid end to end.
Each ``BLOCK`` ids are turned into four planes, the first bytes of all ids, the
second ones and so on, and each plane is compressed by itself: high bytes repeat
far more than ids do.  A small index tells where each block starts, so that a
reader of any stretch of tokens touches only its blocks.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from struct import pack

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from epiclime.llm.stored import new_folder

TOKENIZER = "word_bpe_49k.json"
END = 2
BLOCK = 1 << 16
#: Bytes of known words that an encoder holds before it starts anew.
KNOWN_BYTES = 200 << 20

#: Bytes that are plain letters, and punctuation.
LETTER, STOP = (np.isin(np.arange(256), list(x)) for x in (b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", b".,;:!?"))
#: Lower-case Latin letters without marks of their own: such a word is one piece for the tokenizer's model.
ONE_PIECE = re.compile("[a-zß-öø-ÿ]+")

BLOCKS = ("part int, block int, n int, planes array<binary>, "
          "ended array<struct<doc_id: bigint, n_tokens: bigint>>")


class Encoder:
    """Ids of texts, as little-endian 32-bit integers, from a tokenizer that lowers all letters.

    Its tokens never span white space, nor a letter and the punctuation after it.
    Each word is therefore encoded once and then looked up, which is what makes
    this fast.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.as_letters = ByteLevel(add_prefix_space=False, use_regex=False)
        self.known: dict[bytes, bytes] = {}
        self.held = 0

    def word_ids(self, word: str) -> list[int]:
        """The ids of a word; only words with more than plain letters need the tokenizer's rules for text."""
        letters = word.lower()
        if not ONE_PIECE.fullmatch(letters):
            return self.tokenizer.encode(word, add_special_tokens=False).ids
        piece = letters if letters.isascii() else self.as_letters.pre_tokenize_str(letters)[0][0]
        return [token.id for token in self.model.tokenize(piece)]

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        if self.held > KNOWN_BYTES:
            self.known, self.held = {}, 0
        split = [text.split() for text in words_apart(texts)]
        for word in set().union(*(set(words).difference(self.known) for words in split)):
            ids = self.word_ids(word.decode())
            self.known[word] = pack(f"<{len(ids)}I", *ids)
            self.held += len(word) + 4 * len(ids) + 200
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


def words_apart(texts: list[bytes]) -> list[bytes]:
    """The texts in lower case, with a space between a letter and the punctuation after it."""
    # Names of special tokens keep their case.
    texts = [text if b"<|" in text else text.lower() for text in texts]
    letters = np.frombuffer(b"".join(texts), np.uint8)
    gaps = np.flatnonzero(LETTER[letters[:-1]] & STOP[letters[1:]]) + 1
    ends = np.cumsum([len(text) for text in texts])
    spaced, ends = np.insert(letters, gaps, ord(" ")).tobytes(), (ends + np.searchsorted(gaps, ends)).tolist()
    return [spaced[start:end] for start, end in zip([0, *ends], ends, strict=False)]


def packed(ids: bytes) -> list[bytes]:
    """The compressed byte planes of little-endian 32-bit ids, lowest bytes first."""
    compress = zstandard.ZstdCompressor().compress
    return [compress(plane.tobytes()) for plane in np.frombuffer(ids, np.uint8).reshape(-1, 4).T]


def unpacked(planes: list[bytes]) -> bytes:
    """The ids that ``packed`` was given."""
    expand = zstandard.ZstdDecompressor().decompress
    return np.stack([np.frombuffer(expand(p), np.uint8) for p in planes], axis=1).tobytes()


def write_tokens(documents: DataFrame, path: str, definition: str, end: int = END) -> None:
    """Encodes ``documents`` (``doc_id, text``) and writes their ids and the index below ``path``, a new folder.

    ``definition`` is the tokenizer's JSON text.  Every document, also one with a
    null or empty text, is closed by ``end``.  Documents lie in ascending order
    of ``doc_id``, null first; rows with equal ids are ordered by a hash of
    their text, and repeated rows all stay.  Other columns are ignored.
    """
    spark = documents.sparkSession
    # A Python worker keeps this value, and the encoder with the words it knows, for its next tasks.
    shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in shared.value:
            shared.value["encoder"] = Encoder(definition=shared.value["definition"])
        encoder, close = shared.value["encoder"], np.array([end], "<u4").tobytes()
        part, block, waiting, ended = TaskContext.get().partitionId(), 0, bytearray(), []

        def row(ids: bytes) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(
                [{"part": part, "block": block, "n": len(ids) // 4, "planes": packed(ids), "ended": done}], schema)

        schema = pa.schema([
            ("part", pa.int32()), ("block", pa.int32()), ("n", pa.int32()), ("planes", pa.list_(pa.binary())),
            ("ended", pa.list_(pa.struct([("doc_id", pa.int64()), ("n_tokens", pa.int64())])))])
        first = 0  # place of the first waiting id in this part
        last = 0   # place after the last one
        for rows in (batch.slice(at, 200) for batch in batches for at in range(0, len(batch), 200)):
            doc_ids, texts = (rows[c].to_pylist() for c in ("doc_id", "text"))
            for doc_id, ids in zip(doc_ids, encoder([text or b"" for text in texts]), strict=True):
                ids += close
                waiting += ids
                last += len(ids) // 4
                ended.append((last, {"doc_id": doc_id, "n_tokens": len(ids) // 4}))
                while last - first >= BLOCK:
                    done = [e for at, e in ended if at <= first + BLOCK]
                    yield row(bytes(waiting[:4 * BLOCK]))
                    del waiting[:4 * BLOCK]
                    first, block, ended = first + BLOCK, block + 1, ended[len(done):]
        if waiting:
            done = [e for _, e in ended]
            yield row(bytes(waiting))

    ordered = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text")))
    ordered.mapInArrow(encode, BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks")

    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks").select("part", "block", "n")
    # One row for each task that wrote, in one ordered pass; blocks are summed up within their part.
    parts = blocks.groupBy("part").agg(F.sum("n").alias("ids")).select(
        "part", (F.sum("ids").over(Window.orderBy("part")) - F.col("ids")).alias("before"))
    within = F.sum("n").over(Window.partitionBy("part").orderBy("block")) - F.col("n")
    (blocks.withColumn("within", within).join(parts, "part")
     .select("part", "block", (F.col("before") + F.col("within")).alias("start"), "n")
     .write.parquet(f"{path}/index"))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids``: the tokens of each document as little-endian 32-bit integers.

    ``start`` counts the tokens of all documents before it.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, waiting, at = None, b"", 0
        for batch in batches:
            for row in batch.to_pylist():
                if row["part"] != part:
                    part, waiting, at = row["part"], b"", row["start"]
                waiting += unpacked(row["planes"])
                starts, ids, taken = [], [], 0
                for document in row["ended"]:
                    size = 4 * document["n_tokens"]
                    starts.append(at)
                    ids.append(waiting[taken:taken + size])
                    taken, at = taken + size, at + document["n_tokens"]
                waiting = waiting[taken:]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([d["doc_id"] for d in row["ended"]], pa.int64()), pa.array(starts, pa.int64()),
                     pa.array(ids, pa.binary())], ["doc_id", "start", "ids"])

    index = spark.read.schema("part int, block int, start long, n int").parquet(f"{path}/index")
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    return (blocks.join(index.where("block = 0").select("part", "start"), "part")
            .repartition("part").sortWithinPartitions("part", "block")
            .select("part", "start", "planes", "ended").mapInArrow(decode, "doc_id long, start long, ids binary"))


def read_tokens(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """``start, ids``: the tokens from place ``start`` up to ``stop``, in pieces of one block at most."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                first, last = max(start, row["start"]), min(stop, row["start"] + row["n"])
                ids = unpacked(row["planes"])[4 * (first - row["start"]):4 * (last - row["start"])]
                yield pa.RecordBatch.from_pydict({"start": pa.array([first], pa.int64()), "ids": pa.array([ids], pa.binary())})

    index = spark.read.schema("part int, block int, start long, n int").parquet(f"{path}/index")
    wanted = index.where((F.col("start") < stop) & (F.col("start") + F.col("n") > start))
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks").select("part", "block", "planes")
    return blocks.join(wanted, ["part", "block"]).select("start", "n", "planes").mapInArrow(decode, "start long, ids binary")


def tokenizer_definition(folder: str | None = None) -> str:
    """The JSON text of the tokenizer, from ``folder`` or else ``TOKENIZER_DIR``; tasks get it with their code."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        return file.read()


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the tokens of all documents and returns their places and checksums, as read from the files."""
    path = new_folder(spark, "tokens")
    write_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), path, tokenizer_definition())
    return read_documents(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
