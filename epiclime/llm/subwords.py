"""SentencePiece encoding and decoding of whole texts.

An Aho-Corasick automaton over the vocabulary drives a single-pass Viterbi
search.  At each character it reports the longest piece that ends there and,
along its output links, all shorter ones; each relaxes the best score at that
position.  Characters that no piece holds become byte pieces.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator
from itertools import groupby
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MODEL = "piece_bpe_32k.model"
#: The character that stands for a space in pieces.
SPACE = "▁"
#: Words whose pieces a task remembers.
REMEMBERED = 500_000
_UNIT = re.compile(f"{SPACE}*[^{SPACE}]*")


class _Units(dict):
    """The ids of units of text, as bytes; the first ``REMEMBERED`` short ones stay."""

    def __init__(self, encode: Callable[[str], list[int]]):
        self.encode = encode

    def __missing__(self, unit: str) -> bytes:
        ids = array("i", self.encode(unit)).tobytes()
        if len(self) < REMEMBERED and len(unit) < 64:
            self[unit] = ids
        return ids


class Subwords:
    """The pieces of one SentencePiece model file.

    Unigram models have log-probabilities as scores.  BPE models number their
    merges 0, -1, -2, ... instead; the piece of rank r then counts as the r-th
    most frequent one under Zipf's law.
    """

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.pieces, self.bytes = {}, {}
        scores = {}
        self.text_of = [b""] * model.get_piece_size()
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(piece[3:5], 16)
                self.bytes[value], self.text_of[i] = i, bytes([value])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.pieces[piece], scores[piece] = i, model.get_score(i)
                self.text_of[i] = piece.replace(SPACE, " ").encode()
        self.unknown = model.unk_id()
        ranks = all(s <= 0 and s == int(s) for s in scores.values())
        weights = {p: -float(np.log(10.0 - x)) - 2.5 if ranks else x for p, x in scores.items()}
        self.characters = frozenset("".join(weights))
        fallback = min(weights.values()) - 10
        self.automaton = ahocorasick.Automaton()
        for piece in weights.keys() | self.characters:
            self.automaton.add_word(piece, (len(piece), weights.get(piece, fallback), self.pieces.get(piece, -1)))
        self.automaton.make_automaton()
        # Between such units no piece lies across, so each can be encoded alone.
        self.units = not any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.pieces)
        self.known = _Units(self.viterbi)

    def _in_bytes(self, text: str) -> list[int]:
        return [self.bytes.get(x, self.unknown) for x in text.encode()]

    def viterbi(self, text: str) -> list[int]:
        """The ids of the best segmentation of ``text``, in which spaces are already ``SPACE``."""
        if not self.characters.issuperset(text):  # no piece reaches over such characters
            runs = groupby(text, self.characters.__contains__)
            return [i for known, run in runs
                    for i in (self.viterbi if known else self._in_bytes)("".join(run))]
        best, back = [0.0] + [-inf] * len(text), [None] * (len(text) + 1)
        for last, found in self.automaton.iter(text):
            end = last + 1
            score = best[end - found[0]] + found[1]
            if score > best[end]:
                best[end], back[end] = score, found
        ids, at = [], len(text)
        while at:
            length, _, piece = back[at]
            ids.extend([piece] if piece >= 0 else reversed(self._in_bytes(text[at - length:at])))
            at -= length
        return ids[::-1]

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of ``text``, after the space that SentencePiece puts before it; empty gives none.

        A ``SPACE`` character in the text itself is written in bytes, so that
        decoding tells it from a space.
        """
        if not text:
            return np.empty(0, np.int32)
        out = []
        for i, part in enumerate(text.split(SPACE)):
            if i:
                out.append(array("i", self._in_bytes(SPACE)).tobytes())
            part = (" " if not i else "") + part
            part = part.replace(" ", SPACE)
            out.extend(map(self.known.__getitem__, _UNIT.findall(part) if self.units else [part]))
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``encode``'s ids."""
        return b"".join(map(self.text_of.__getitem__, ids.tolist())).decode(errors="replace")[1:]


def encoded(documents: DataFrame, model_path: str) -> DataFrame:
    """``doc_id, pieces, n_pieces, restored`` of every document.

    ``restored`` tells whether decoding the pieces gives the text again.  Null
    and empty texts have no pieces and count as restored.  ``model_path`` is
    read once in each task, so it must be on every executor.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = Subwords(model_path)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                texts = [t or "" for t in part["text"].to_pylist()]
                ids = [subwords.encode(t) for t in texts]
                counts = np.array([len(x) for x in ids], np.int64)
                pieces = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(np.concatenate(ids)))
                same = [subwords.decode(x) == t for x, t in zip(ids, texts, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pieces, pa.array(counts), pa.array(same)],
                    ["doc_id", "pieces", "n_pieces", "restored"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        rows, f"doc_id {id_type}, pieces array<int>, n_pieces long, restored boolean")


def vocabulary(folder: str | None = None) -> str:
    """Path of the vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as SentencePiece ids."""
    return encoded(spark.read.parquet(f"{tables_dir}/documents.parquet"), vocabulary())
