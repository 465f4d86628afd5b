"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.llm.segments import CUT
from callscope.llm.token_counts import WORDS, byte_symbols

LONG = 1 << 16


@lru_cache(maxsize=4)
def encoding(path: str, pattern: str = WORDS.pattern) -> tiktoken.Encoding:
    """The encoding of a rank file: a line for each token with its bytes in base64 and its rank."""
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, f))}
    return tiktoken.Encoding(os.path.basename(path), pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=4)
def encoding_of_json(path: str) -> tiktoken.Encoding:
    """The encoding of a byte-level BPE file in the ``tokenizers`` library's JSON format.

    It gives the ids that the library gives, several times faster. That needs
    tokens numbered in the order of their merges, which is checked.
    """
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    vocabulary = {token: i for token, i in spec["model"]["vocab"].items() if token not in special}
    merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
    if merged != sorted(merged) or spec.get("normalizer") or spec["pre_tokenizer"]["type"] != "ByteLevel":
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer numbered by merges")
    byte = {symbol: b for b, symbol in enumerate(byte_symbols())}
    ranks = {bytes(byte[c] for c in token): i for token, i in vocabulary.items()}
    return tiktoken.Encoding(os.path.basename(path), pat_str=WORDS.pattern, mergeable_ranks=ranks, special_tokens=special)


def stretches(text: str, size: int = LONG) -> Iterator[str]:
    """A long text in stretches of ``size`` characters or a little more, cut where no token can cross."""
    start = 0
    while len(text) - start > size and (cut := CUT.search(text, start + size)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode(text: str | None, codec: tiktoken.Encoding) -> np.ndarray:
    """Token ids as unsigned 32-bit integers; special tokens' strings are ordinary text."""
    ids = [np.array(codec.encode_ordinary(s), dtype="<u4") for s in stretches(text or "")]
    return ids[0] if len(ids) == 1 else np.concatenate(ids)


def encode_documents(
    documents: DataFrame, ranks: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document: ``id_col``, ``n_tokens`` and ``ids``, the token ids as little-endian 32-bit integers in bytes.

    ``ranks`` is the path of the rank file on every machine, by default
    ``byte_bpe_50k.tiktoken`` in the folder named by ``TOKENIZER_DIR``. NULL and
    empty texts have no ids. Rows are encoded one by one, so repeated rows, NULL
    ids and empty tables need no care; other columns are ignored.
    """
    path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    @F.pandas_udf("binary")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = encoding(path)
        for texts in batches:
            yield pd.Series([encode(t, codec).tobytes() for t in texts], dtype=object)

    return documents.select(F.col(id_col), encoded(F.col(text_col).cast("string")).alias("ids")).select(
        id_col, (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), "ids"
    )


def decode_documents(encoded: DataFrame, ranks: str | None = None, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with ``decoded``: the bytes that the ids stand for (NULL ids: none).

    Decoding gives raw bytes, as a token may end inside a character.
    """
    path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    @F.pandas_udf("binary")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = encoding(path)
        for column in batches:
            yield pd.Series([codec.decode_bytes(np.frombuffer(b or b"", "<u4").tolist()) for b in column], dtype=object)

    return encoded.withColumn("decoded", decoded(F.col(ids_col)))
