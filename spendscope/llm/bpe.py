"""Byte-pair encoding and decoding of whole texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.llm.bpe_trie import TrieEncoder
from spendscope.llm.word_ids import WordTable, joined, share_tokenizer
from spendscope.llm.words import by_slices, once

_encoders: dict[int, tuple[TrieEncoder, WordTable]] = {}


def _encoder(shared: Broadcast) -> tuple[TrieEncoder, WordTable]:
    """This process's encoder, with the words that it has seen."""
    text = shared.value
    key = hash(text)
    if key not in _encoders:
        _encoders.clear()
        trie = TrieEncoder(text)
        _encoders[key] = trie, WordTable(lambda words: joined(trie.encode(words)))
    return _encoders[key]


def encode_texts(df: DataFrame, tokenizer_path: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``df`` with the token ids of each whole text, no special tokens added.

    A null or empty text has no ids.  A column of ``df`` named as ``ids`` is replaced.
    """
    shared = share_tokenizer(df.sparkSession, tokenizer_path)

    @once
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        table = _encoder(shared)[1]

        def part(texts: pa.Array) -> pa.Array:
            found = table.texts(texts)
            return pa.ListArray.from_arrays(pa.array(found.offsets, pa.int32()), pa.array(found.ids.view(np.int32)))

        return by_slices(texts, part, pa.list_(pa.int32()))

    return df.withColumn(ids, encode(F.col(text)))


def decode_ids(df: DataFrame, tokenizer_path: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``df`` with the text of each array of token ids: the tokens, special ones too, with a space between.

    No ids, null or empty, give an empty text.  A column of ``df`` named as ``text`` is replaced.
    """
    shared = share_tokenizer(df.sparkSession, tokenizer_path)

    @once
    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        names = _encoder(shared)[0].names
        table = pa.array([names.get(i) for i in range(1 + max(names))])
        offsets, parts = lists.offsets.to_numpy(), []
        for at in range(0, len(lists), 1000):
            to = min(at + 1000, len(lists))
            tokens = table.take(lists.values.slice(offsets[at], offsets[to] - offsets[at]))
            parts.append(pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets[at : to + 1] - offsets[at]), tokens), " "))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return df.withColumn(text, decode(F.coalesce(F.col(ids), F.array().cast("array<int>"))))
