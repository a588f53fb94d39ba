"""Phrases whose words occur together far more often than apart.

Word runs are counted by fingerprint: with a prefix polynomial over the hashes
of all words of many texts, the fingerprint of any run is one subtraction and
one multiplication.  Fingerprints are summed up with a pointer to a document
that holds the run, and only the runs that turn out frequent are ever spelled
out.  A run can only be frequent if the runs in it are, so each length is looked
for among what the length before left.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiclime.llm.stored import stored

#: Characters that no phrase reaches across.
BREAKS = b".,;:!?\n\v\f\r"
#: Stands for a break among words; this byte never occurs in UTF-8.
BREAK = b"\xff"
#: Words whose runs are counted at a time.
SLICE = 1 << 20
#: Bits of the filter of likely runs; where it fills up, more runs are counted than needed.
FILTER_BITS = 26

_TO_BREAK = bytes.maketrans(BREAKS, BREAK * len(BREAKS))
_BASE = 0x9E3779B97F4A7C17


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text, A to Z lowered, with a ``BREAK`` for each break and one at the end."""
    return (text or b"").lower().translate(_TO_BREAK).replace(BREAK, b" \xff ").split() + [BREAK]


class Runs:
    """Fingerprints of all runs of some words."""

    def __init__(self, hashes: np.ndarray):
        self.breaks = np.concatenate([[0], np.cumsum(hashes[:, 0] == word_hashes([BREAK])[0, 0])])
        steps = np.full(len(hashes), _BASE, np.uint64)
        steps[:1] = 1
        self.powers = np.cumprod(steps)
        steps[1:] = pow(_BASE, -1, 1 << 64)
        self.inverse = np.cumprod(steps)
        self.prefixes = [np.concatenate([[np.uint64(0)], np.cumsum(column * self.powers)]) for column in hashes.T]

    def of(self, length: int, kind: int = 0) -> np.ndarray:
        """The hash of the run that starts at each word; ``kind`` 1 is the second hash."""
        sums = self.prefixes[kind]
        n = max(0, len(sums) - length)
        return (sums[length:] - sums[:n]) * self.inverse[:n]

    def checks(self, length: int) -> np.ndarray:
        """24 bits of another hash of each run; a sum of them never overflows."""
        return (self.of(length, 1) >> np.uint64(40)).view(np.int64)

    def whole(self, length: int) -> np.ndarray:
        """Which of these runs have no break in them."""
        return self.breaks[length:] == self.breaks[:max(0, len(self.breaks) - length)]


def word_hashes(words: list[bytes]) -> np.ndarray:
    """Two 64-bit hashes of each word."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, words)), np.uint64).reshape(-1, 2)


def cut(prints: np.ndarray, bits: int) -> np.ndarray:
    """Fingerprints of which only the first ``bits`` count."""
    return prints & np.uint64((1 << 64) - (1 << (64 - bits)))


def held(prints: np.ndarray, filled: np.ndarray) -> np.ndarray:
    """Which fingerprints a filter may hold."""
    places = prints >> np.uint64(64 - FILTER_BITS)
    return (filled[places >> np.uint64(6)] >> (places & np.uint64(63))) & np.uint64(1) == 1


def filter_of(prints: DataFrame) -> np.ndarray:
    """A filter of the ``print`` column: 2 ** FILTER_BITS bits, whatever the number of rows."""
    place = F.shiftrightunsigned("print", 64 - FILTER_BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
    found = (prints.select(F.shiftright(place, 6).alias("at"), bit.alias("bit"))
             .groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow())
    filled = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    filled[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return filled


def counted(texts: DataFrame, length: int, likely: np.ndarray | None, bits: int) -> DataFrame:
    """``lang, print, n, check, doc``: counts of all likely runs, several rows for each.

    ``check`` sums up a second hash of each occurrence, ``doc`` points to a text that holds the run.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list] = {}

        def summed(lang: str) -> pa.RecordBatch:
            hashes, docs = (np.concatenate(x) for x in zip(*waiting.pop(lang), strict=True))
            runs = Runs(hashes)
            keep = runs.whole(length)
            if likely is not None:
                shorter = held(cut(runs.of(length - 1), bits), likely)
                keep &= shorter[:-1] & shorter[1:]
            keep = np.flatnonzero(keep)
            prints = cut(runs.of(length), bits)[keep]
            order = np.argsort(prints)
            prints, keep = prints[order], keep[order]
            starts = np.flatnonzero(np.append(True, prints[1:] != prints[:-1])[:len(prints)])
            grouped = lambda f, x: f.reduceat(x[keep], starts) if len(starts) else x[:0]
            return pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * len(starts), pa.string()), "print": prints[starts].view(np.int64),
                "n": np.diff(np.append(starts, len(prints))), "check": grouped(np.add, runs.checks(length)),
                "doc": grouped(np.minimum, docs)})

        sizes: dict[str, int] = {}
        total = 0
        for batch in batches:
            for lang, doc, text in zip(*(batch[c].to_pylist() for c in ("lang", "doc", "text")), strict=True):
                hashes = word_hashes(words_of(text))
                waiting.setdefault(lang, []).append((hashes, np.full(len(hashes), doc, np.int32)))
                sizes[lang] = sizes.get(lang, 0) + len(hashes)
                total += len(hashes)
                if total > SLICE:
                    largest = max(sizes, key=sizes.get)
                    total -= sizes.pop(largest)
                    yield summed(largest)
        for lang in list(waiting):
            yield summed(lang)

    return texts.mapInArrow(rows, "lang string, print long, n long, check long, doc int")


def spelled(texts: DataFrame, bits: int) -> DataFrame:
    """``lang, n_words, print, phrase, a, sole``: the runs that each text is asked for in ``wanted``.

    Where not all occurrences of a fingerprint have the second hash of this text's run, ``sole`` is false.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text, wanted in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), batch["wanted"], strict=True):
                words, fields = words_of(text), wanted.values.flatten()
                runs = Runs(word_hashes(words))
                lengths, prints, counts, checks = (x.to_numpy(zero_copy_only=False) for x in fields)
                for length in np.unique(lengths):
                    asked = np.flatnonzero(lengths == length)
                    whole = np.flatnonzero(runs.whole(length))
                    own, first = np.unique(cut(runs.of(length), bits)[whole].view(np.int64), return_index=True)
                    _, at, among = np.intersect1d(own, prints[asked], return_indices=True)
                    at, among = whole[first[at]], asked[among]
                    yield pa.RecordBatch.from_pydict({
                        "lang": pa.array([lang] * len(at), pa.string()), "n_words": lengths[among], "print": prints[among],
                        "phrase": pa.array([b" ".join(words[i:i + length]).decode(errors="replace") for i in at], pa.string()),
                        "a": counts[among], "sole": counts[among] * runs.checks(length)[at] == checks[among]})

    return texts.select("lang", "text", "wanted").mapInArrow(
        rows, "lang string, n_words int, print long, phrase string, a long, sole boolean")


def counted_by_text(texts: DataFrame, length: int, shared: DataFrame, bits: int) -> DataFrame:
    """``lang, phrase, a`` of all runs of ``length`` words with one of the ``shared`` fingerprints (``lang, print``)."""
    wanted = filter_of(shared)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
                words = words_of(text)
                runs = Runs(word_hashes(words))
                prints = cut(runs.of(length), bits)
                at = np.flatnonzero(runs.whole(length) & held(prints, wanted))
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([lang] * len(at), pa.string()), "print": prints[at].view(np.int64),
                    "phrase": pa.array([b" ".join(words[i:i + length]).decode(errors="replace") for i in at], pa.string())})

    return (texts.select("lang", "text").mapInArrow(rows, "lang string, print long, phrase string")
            .join(shared, ["lang", "print"], "left_semi").groupBy("lang", "phrase").agg(F.count("*").alias("a")))


def frequent_phrases(texts: DataFrame, most_words: int, least: int, bits: int = 64) -> DataFrame:
    """``lang, phrase, n_words, a``: all runs of up to ``most_words`` words that occur ``least`` times or more.

    ``texts`` has ``lang, doc, text``, the text in UTF-8.  Every frequent
    fingerprint is checked against the text it points to; runs that turn out to
    share one are counted anew by their text.
    """
    levels, likely = [], None
    for length in range(1, most_words + 1):
        sums = counted(texts, length, likely, bits).groupBy("lang", "print").agg(
            F.sum("n").alias("a"), F.sum("check").alias("check"), F.min("doc").alias("doc")).where(F.col("a") >= least)
        levels.append(stored(sums.withColumn("n_words", F.lit(length)), "runs"))
        likely = filter_of(levels[-1])

    wanted = functools.reduce(DataFrame.unionByName, levels).groupBy("lang", "doc").agg(
        F.collect_list(F.struct("n_words", "print", "a", "check")).alias("wanted"))
    named = stored(spelled(texts.join(wanted, ["lang", "doc"]), bits), "spelled")
    # Several texts can answer to one pointer.
    found = [named.where("sole").select("lang", "phrase", "n_words", "a").distinct()]
    shared = named.where("NOT sole").select("n_words", "lang", "print").distinct()
    for length in sorted(r.n_words for r in shared.select("n_words").distinct().collect()):
        again = counted_by_text(texts, length, shared.where(F.col("n_words") == length).select("lang", "print"), bits)
        found.append(again.where(F.col("a") >= least).select("lang", "phrase", F.lit(length).alias("n_words"), "a"))
    return stored(functools.reduce(DataFrame.unionByName, found), "phrases")


def collocations(documents: DataFrame, most_words: int = 3, least: int = 10, within: int = 50, top: int = 2000,
                 bits: int = 64) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each language.

    ``documents`` has ``doc_id, lang, text``.  A phrase has 2 to ``most_words``
    words, none of ``BREAKS`` between them, and occurs ``a`` times, ``least`` or
    more.  Cut in two parts that occur ``l`` and ``r`` times, it scores
    ``a * a / (l * r)`` in millionths; the cut that scores least counts, the
    first of equal ones.  Phrases that occur inside a longer one at least
    ``within`` in a hundred times are left out.  ``n`` is the number of words in
    the language.

    A null language is ``und``; null, empty and blank texts hold no words;
    repeated rows count as often as they occur; equal scores rank by ``a`` and
    then by the phrase's bytes; without documents there are no rows.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.hash("doc_id", "text").alias("doc"),
                             F.col("text").cast("binary").alias("text"))
    words = F.coalesce(F.regexp_count(documents["text"], F.lit(r"[^\x20\x09.,;:!?\x0A-\x0D]+")), F.lit(0))
    sizes = documents.groupBy(F.coalesce("lang", F.lit("und")).alias("lang")).agg(F.sum(words).cast("long").alias("n"))

    known = frequent_phrases(texts, most_words, least, bits)
    phrases = known.where("n_words > 1").withColumn("words", F.split("phrase", " "))
    joined = lambda first, count: F.array_join(F.slice("words", first, count), " ")

    lengths = F.explode(F.sequence(F.lit(2), F.col("n_words") - 1))
    inner = (phrases.where("n_words > 2").select("*", lengths.alias("size"))
             .select("*", F.explode(F.sequence(F.lit(1), F.col("n_words") - F.col("size") + 1)).alias("at"))
             .groupBy("lang", joined(F.col("at"), F.col("size")).alias("phrase")).agg(F.max("a").alias("longer")))
    lone = phrases.join(inner, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < within * F.col("a")))

    part = lambda name, count: known.select("lang", F.col("phrase").alias(name), F.col("a").alias(count))
    cuts = (lone.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("k"))
            .select("lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("first"),
                    joined(F.col("k") + 1, F.size("words")).alias("rest"))
            .join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]))
    # Decimals hold these products exactly.
    score = F.expr("(CAST(a AS DECIMAL(15,0)) * CAST(a AS DECIMAL(15,0)) * 1000000BD)"
                   " DIV (CAST(l AS DECIMAL(15,0)) * CAST(r AS DECIMAL(15,0)))")
    best = (cuts.withColumn("score", score).groupBy("lang", "phrase", "a")
            .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.*"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(sizes, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 2000 phrases of two or three words in each language of the documents."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
