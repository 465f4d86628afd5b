"""Cutting texts where byte-pair tokens cannot cross, so that repeated parts are tokenised once.

The split patterns used with byte-level vocabularies let white space stand only
at the start of a token or alone. A single space between two other characters
therefore always starts a new token, whatever follows or precedes it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd

CUT = re.compile(r"(?<=\S) (?=\S)")
WIDE = re.compile(r" \s|\s ")
LONG_KEY = 64


def parts(text: str) -> list[str]:
    """``text`` without its cut spaces; every part but the first stands for a space and itself."""
    return CUT.split(text) if WIDE.search(text) else text.split(" ")


def slices(rows: pd.DataFrame, text_col: str = "text", chars: int = 1 << 20) -> Iterator[pd.DataFrame]:
    """``rows`` in order, in frames whose texts have about ``chars`` characters together, or one long text."""
    so_far = np.cumsum([len(t) if t else 0 for t in rows[text_col]], dtype=np.int64)
    starts = np.flatnonzero(np.diff(so_far // chars, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(rows)]):
        yield rows.iloc[start:end]


class RecentCache(dict):
    """``compute(key)`` by key, kept for the keys used of late: between ``limit`` and twice as many.

    A long key, as in scripts without spaces, counts once more for every ``LONG_KEY`` characters.
    """

    def __init__(self, compute: Callable, limit: int = 250_000):
        super().__init__()
        self.compute, self.limit, self.older, self.room = compute, limit, {}, limit

    def __missing__(self, key: str):
        if len(self) >= self.room:
            self.older, self.room = dict(self), self.limit
            self.clear()
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        self[key] = value
        if len(key) >= LONG_KEY:
            self.room -= len(key) // LONG_KEY
        return value
