"""Words and shingles, as the text operators count them.

A word is a longest run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.  Only the letters A to Z are
lowered, so that the result does not depend on a locale or Unicode version.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"

_BASE = np.uint64(0x9E3779B97F4A7C15)


def word_count(text: Column) -> Column:
    """Number of words as a long; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly over their range (a bijection)."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def shingle_hashes(text: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``width`` lowered words.

    ``text`` is UTF-8.  A text with fewer words has one shingle, its whole
    word sequence; a null text or one without words has none.
    """
    words = (text or b"").lower().split()  # on bytes, both touch ASCII only
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    taken = min(width, len(words))
    runs = np.full(len(words) - taken + 1, taken, np.uint64)
    for at in range(taken):
        runs = mixed(runs * _BASE + hashes[at:at + len(runs)])
    return np.unique(runs)
