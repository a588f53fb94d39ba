"""Token files: the ids of whole texts, written and read back."""

import functools
import os

import numpy as np
import pytest
from corpus import DOCUMENTS, odd_rows, prose, row
from tokenizers import Tokenizer

from epiclime.llm import token_files
from epiclime.llm.stored import new_folder


@functools.cache
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER))


def whole_text_ids(text):
    return [*tokenizer().encode(text or "", add_special_tokens=False).ids, token_files.END]


@pytest.fixture(scope="module")
def definition():
    return token_files.tokenizer_definition()


@pytest.mark.parametrize("text", [
    "It's ΌΣΟΣ\x1c\x85x y z w é ́a  don't\r\n\v\f!", "a<|endoftext|>b <|startoftext|> c", "ﬁ İ ẞ 漢字 \U0001F600‍!!", "\x00 \t",
    'Say ",a" or b.,c;! don\'t. É, I\u0307. A\u030a: 3.5 x.\u0308y', "<|EndOfText|> A, B"])
def test_words_one_by_one_give_the_ids_of_the_whole_text(definition, text):
    ids = np.frombuffer(token_files.Encoder(definition)([text.encode()])[0], "<u4")
    assert [*ids, token_files.END] == whole_text_ids(text)


def test_full_encoders_start_anew(definition, monkeypatch):
    monkeypatch.setattr(token_files, "KNOWN_BYTES", 3000)
    encoder = token_files.Encoder(definition)
    for i in range(20):
        assert [*np.frombuffer(encoder([prose(i, 50).encode()])[0], "<u4"), token_files.END] == whole_text_ids(prose(i, 50))


def test_documents_and_stretches_read_back(spark, definition):
    rows = [row(i, prose(i, 900), None) for i in range(300, 20, -1)] + odd_rows() + [row(None, "no id"), row(25, prose(25, 900), None)]
    docs = spark.createDataFrame(rows, DOCUMENTS).selectExpr("*", "1 AS start", "'x' AS ids", "2 AS part").repartition(5)
    path = new_folder(spark, "test-tokens")
    token_files.write_tokens(docs, path, definition)
    got = token_files.read_documents(spark, path).orderBy("start").collect()
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i or 0))
    texts, at, everything = {r[0]: r[1] for r in rows}, 0, []
    for r in got:
        assert r.start == at
        assert list(np.frombuffer(r.ids, "<u4")) == whole_text_ids(texts[r.doc_id])
        at += len(r.ids) // 4
        everything += np.frombuffer(r.ids, "<u4").tolist()
    assert spark.read.parquet(f"{path}/index").count() > 5
    for start, stop in ((0, 10), (token_files.BLOCK - 3, token_files.BLOCK + 70_000), (at - 5, at + 5), (at, at + 1)):
        pieces = token_files.read_tokens(spark, path, start, stop).orderBy("start").collect()
        assert np.frombuffer(b"".join(bytes(p.ids) for p in pieces), "<u4").tolist() == everything[start:stop]


def test_no_documents(spark, definition):
    path = new_folder(spark, "test-tokens")
    token_files.write_tokens(spark.createDataFrame([], DOCUMENTS), path, definition)
    assert token_files.read_documents(spark, path).count() == 0
