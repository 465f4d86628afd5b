"""Token counts of texts under a byte-level byte-pair vocabulary, without producing token ids.

A word starts as one symbol per byte; every merge of two neighbours removes one.
The count is therefore the number of bytes less the number of merges.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.llm.segments import RecentCache, parts

# The word pattern that byte-level vocabularies of this kind are trained with.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary file.

    Visible Latin-1 characters stand for themselves, the other bytes in ascending
    order for the characters from U+0100 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(spare)) for b in range(256)]


def pair_key(left: int, right: int) -> int:
    return left << 32 | right


def count_symbols(word: bytes, ranks: dict[int, int]) -> int:
    """Symbols left when the adjacent pair of lowest rank, leftmost first, is merged until none has a rank.

    Bytes are the symbols 0 to 255; the pair of rank r becomes symbol 256 + r.
    Pairs wait in a heap; the symbols form a linked list, so a merge touches only
    its neighbours. A pair whose symbols have changed meanwhile is skipped.
    """
    n = len(word)
    symbols, before, after = list(word), list(range(-1, n - 1)), list(range(1, n + 1))
    waiting = [r * n + i for i in range(n - 1) if (r := ranks.get(word[i] << 32 | word[i + 1])) is not None]
    heapify(waiting)
    merges = 0
    while waiting:
        rank, i = divmod(heappop(waiting), n)
        j = after[i]
        if j >= n or symbols[i] < 0 or ranks.get(symbols[i] << 32 | symbols[j]) != rank:
            continue
        symbols[i], symbols[j] = 256 + rank, -1
        merges += 1
        after[i] = k = after[j]
        if k < n:
            before[k] = i
            if (r := ranks.get(symbols[i] << 32 | symbols[k])) is not None:
                heappush(waiting, r * n + i)
        h = before[i]
        if h >= 0 and (r := ranks.get(symbols[h] << 32 | symbols[i])) is not None:
            heappush(waiting, r * n + h)
    return n - merges


class TokenCounter:
    """Counts for one tokenizer file (byte-level BPE in the JSON format of the ``tokenizers`` library)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        if model["type"] != "BPE" or (spec.get("pre_tokenizer") or {}).get("type") != "ByteLevel" or spec.get("normalizer"):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        number = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        ranks: dict[int, int] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            ranks[pair_key(number[left], number[right])] = rank
            number[left + right] = 256 + rank
        special = [t["content"] for t in spec.get("added_tokens", [])]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.by_word = RecentCache(lambda word: count_symbols(word.encode(), ranks))
        self.by_part = RecentCache(lambda part: self._count(" " + part))

    def _count(self, text: str) -> int:
        plain = self.special.split(text) if self.special else [text]
        return len(plain) - 1 + sum(self.by_word[word] for piece in plain for word in WORDS.findall(piece))

    def count(self, text: str | None) -> int:
        """Tokens of ``text``; a special token's string counts as one token, none is added."""
        if not text:
            return 0
        first, *rest = parts(text)
        return self._count(first) + sum(map(self.by_part.__getitem__, rest))


@lru_cache(maxsize=4)
def token_counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def token_counts(
    documents: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document: ``id_col``, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``tokenizer`` is the path of the tokenizer file on every machine, by default
    ``byte_bpe_50k.json`` in the folder named by ``TOKENIZER_DIR``. NULL and empty
    texts have no bytes and no tokens. Rows are counted one by one, so repeated
    rows, NULL ids and empty tables need no care; other columns are ignored.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    @F.pandas_udf("bigint")
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = token_counter(path)
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return documents.select(
        F.col(id_col), F.octet_length(text).cast("bigint").alias("n_bytes"), counts(text).alias("n_tokens")
    )
