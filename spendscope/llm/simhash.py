"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Each distinct fingerprint sends itself and all variants within half the allowed distance to
the groups of those variants.  Two fingerprints within the distance always share a variant,
and all that share one are within the distance of each other, so linking a group to its
smallest member keeps every connection without listing pairs.  A group has as many members
as a fingerprint has variants at most, however often documents repeat.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.llm.components import connected_components
from spendscope.llm.shared import kept
from spendscope.llm.words import by_slices, once, word_lists

SEED = 42
# Hashes whose bits are counted at once.
HASHES = 1 << 17


def fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Fingerprints of non-null texts as signed 64-bit integers."""
    lowered = pc.ascii_lower(texts)
    words, offsets = word_lists(lowered)
    counts = np.diff(offsets)
    lengths = pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(lengths + 1) - 1
    line = b" ".join(words.to_pylist()) if pa.types.is_binary(words.type) else " ".join(words.to_pylist()).encode()
    shingles = np.where(counts > 0, np.maximum(counts - shingle_words + 1, 1), 0)
    heads = np.repeat(offsets[:-1], shingles) + np.arange(shingles.sum()) - np.repeat(np.cumsum(shingles) - shingles, shingles)
    tails = heads + np.repeat(np.minimum(counts, shingle_words), shingles) - 1
    begin, end = (ends - lengths)[heads].tolist(), ends[tails].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in zip(begin, end, strict=True)], np.uint64)
    owner = np.repeat(np.arange(len(counts)), shingles)
    ones = np.zeros((len(counts), 64), np.int64)
    for at in range(0, len(hashes), HASHES):
        bits = np.unpackbits(hashes[at : at + HASHES].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        own = owner[at : at + HASHES]
        firsts = np.flatnonzero(np.diff(own, prepend=-1))
        ones[own[firsts]] += np.add.reduceat(bits, firsts, axis=0, dtype=np.int64)
    major = (2 * ones > shingles[:, None]).astype(np.uint8)
    return pa.array(np.packbits(major, axis=1, bitorder="little").view("<u8").ravel().view(np.int64))


def add_fingerprints(df: DataFrame, shingle_words: int = 3, text: str = "text", fingerprint: str = "fingerprint") -> DataFrame:
    """``df`` with the 64-bit fingerprint of each whole text.

    A text of fewer words than a shingle is one shingle; null or wordless texts get 0.  A
    column of ``df`` named as ``fingerprint`` is replaced.
    """

    @once
    @F.arrow_udf("bigint")
    def hashed(texts: pa.Array) -> pa.Array:
        return by_slices(texts, lambda part: fingerprints(part, shingle_words), pa.int64())

    return df.withColumn(fingerprint, hashed(F.col(text)))


def variants(max_distance: int) -> list[int]:
    """Signed masks of all sets of at most half of ``max_distance`` bits."""
    masks = [sum(1 << b for b in bits) for n in range(max_distance // 2 + 1) for bits in combinations(range(64), n)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def link_fingerprints(prints: DataFrame, max_distance: int) -> DataFrame:
    """Component of each of the distinct ``fingerprint`` values that differs from another in at most ``max_distance`` bits."""
    if max_distance % 2 or not 0 <= max_distance <= 6:
        raise ValueError("max_distance must be 0, 2, 4 or 6, so that both halves of a difference are whole bits")
    masks = F.array(*map(F.lit, variants(max_distance)))
    sent = prints.select("fingerprint", F.explode(masks).alias("mask")).select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"))
    # At most as many members as there are variants.
    groups = sent.groupBy("variant").agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1)
    pairs = groups.select(F.array_min("members").alias("a"), F.explode("members").alias("b")).where("a <> b").distinct()
    near = pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
    return connected_components(near, "a", "b").withColumnRenamed("node", "fingerprint")


def _classes(prints: DataFrame, max_distance: int) -> DataFrame:
    """The ``component`` of each fingerprint in ``prints``, and ``component_id``, the smallest ``doc_id`` in it."""
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    linked = link_fingerprints(distinct, max_distance)
    named = distinct.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    ids = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return named.join(ids, "component").select("fingerprint", "component", "component_id")


def near_duplicates(df: DataFrame, shingle_words: int = 3, max_distance: int = 2, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``df``: ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id it is linked to, directly or through others.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, those of
    wordless texts among them.  Repeated rows stay.  Null ids are kept and never name a component
    unless it has no other id.
    """
    prints = kept(add_fingerprints(df.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), shingle_words).drop("text"), "fingerprints")
    return prints.join(_classes(prints, max_distance), "fingerprint").select("doc_id", "fingerprint", "component_id")


def first_of_each_group(df: DataFrame, shingle_words: int = 3, max_distance: int = 2, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of ``df`` for each group of near-duplicates: that with the smallest id, null ids last.

    Among rows that repeat this id, a hash of the text decides, and then the order in which they were read.
    """
    number, fingerprint = "_row", "_fingerprint"
    # Row numbers are written with the rows, so that they can't change between two readings.
    rows = kept(add_fingerprints(df, shingle_words, text, fingerprint).withColumn(number, F.monotonically_increasing_id()), "rows")
    prints = rows.select(F.col(doc_id).alias("doc_id"), F.col(fingerprint).alias("fingerprint"), F.xxhash64(text).alias("code"), number)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "code", number)
    # Fingerprints that repeat are settled before groups are looked up.
    firsts = prints.groupBy("fingerprint").agg(F.min(order).alias("first"))
    chosen = firsts.join(_classes(prints, max_distance), "fingerprint").groupBy("component").agg(F.min("first").alias("first"))
    return rows.join(chosen.select(F.col(f"first.{number}").alias(number)), number, "left_semi").select(df.columns)
