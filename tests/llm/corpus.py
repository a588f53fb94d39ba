"""Small tables for the tests.  All texts, names, numbers and keys in them are made up."""

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b for a in "ba be bi bo bu da de di do du ka ke ki ko ku".split() for b in "lan mer tos vik".split()]


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def row(doc_id, text, lang="en", source="a"):
    return doc_id, text, lang, source, None if text is None else len(text)


def odd_rows():
    """Null, empty, blank, one-word, very long and repeated texts, with nulls in other columns."""
    return [row(1, None), row(2, ""), row(3, " \n\t "), row(4, "one"), row(5, prose(5, 60_000), None, None),
            row(6, prose(6, 80)), row(7, prose(6, 80), "de", "b"), row(8, "é漢字 ▁ \U0001F600 x", "fr", None)]
