"""Collocations against a plain count of all word runs."""

import random
import re
from collections import Counter, defaultdict

import pytest
from corpus import DOCUMENTS, odd_rows, row

from epiclime.llm import collocations

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def expected(rows, least, top):
    counts, sizes = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        sizes[lang] += 0
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            sizes[lang] += len(words)
            for n in (1, 2, 3):
                counts[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, own in counts.items():
        kept, frequent = [], {p: a for p, a in own.items() if a >= least and len(p) > 1}
        longer = Counter()
        for p in frequent:
            for inner in {p[:2], p[1:]} if len(p) == 3 else ():
                longer[inner] = max(longer[inner], own[p])
        for phrase, a in frequent.items():
            if not (longer[phrase] and 100 * longer[phrase] >= 50 * a):
                score, _, left, right = min((10**6 * a * a // (own[phrase[:k]] * own[phrase[k:]]), k, own[phrase[:k]],
                                             own[phrase[k:]]) for k in range(1, len(phrase)))
                kept.append((-score, -a, " ".join(phrase).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, sizes[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(kept)[:top], 1)]
    return sorted(out)


def texts(n):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(12)] + ["É", "漢字", "San\tFran", "New York City", "of. the", "x,y", "a\vb", "Up"]
    return [row(100 + i, " ".join(rng.choice(words) for _ in range(rng.randrange(60))), rng.choice(["en", "de", None]))
            for i in range(n)]


@pytest.mark.parametrize("bits", [64, 6])  # with six bits, most runs share their fingerprint with others
def test_collocations_equal_a_plain_count(spark, bits):
    rows = texts(150) + odd_rows() + odd_rows()
    docs = spark.createDataFrame(rows, DOCUMENTS).selectExpr("*", "'x' AS phrase", "'y' AS print", "0 AS n", "1 AS doc")
    got = collocations.collocations(docs, least=10, top=40, bits=bits)
    assert got.columns == COLUMNS
    assert sorted(map(tuple, got.collect())) == expected(rows, 10, 40)


def test_slices_of_any_size_give_the_same(spark, monkeypatch):
    rows = texts(60)
    docs = spark.createDataFrame(rows, DOCUMENTS).coalesce(1)
    monkeypatch.setattr(collocations, "SLICE", 100)
    assert sorted(map(tuple, collocations.collocations(docs, least=3).collect())) == expected(rows, 3, 2000)


def test_scores_beyond_64_bits(spark, monkeypatch):
    known = spark.createDataFrame([("en", "a b", 2, 3 * 10**12), ("en", "a", 1, 4 * 10**12), ("en", "b", 1, 3 * 10**12)],
                                  "lang string, phrase string, n_words int, a long")
    monkeypatch.setattr(collocations, "frequent_phrases", lambda *_: known)
    [got] = collocations.collocations(spark.createDataFrame([row(1, "a b")], DOCUMENTS)).collect()
    assert got.score == 750_000


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], DOCUMENTS)).count() == 0
