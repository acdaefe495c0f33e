"""Groups of texts that share most of their five-word shingles, by MinHash signatures.

The share of equal values in two signatures estimates the similarity (shared shingles over all
shingles) of their texts.  Signatures are cut into bands, and texts with an equal band are
candidates.  Each band's candidates are compared with one of them only, another one in each
band, so work grows with the texts and not with the pairs in a group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.llm.components import connected_components
from spendscope.llm.shared import kept
from spendscope.llm.words import words_of

SHINGLE_WORDS = 5
# Two texts of similarity 0.8 share no band once in 40,000 times.
BANDS, BAND_VALUES = 20, 4
# Estimated similarity from which texts are linked: 0.8 less four standard errors, so that no such pair is missed.
LINKED = 0.62


def signatures(texts: pa.Array) -> pa.Array:
    """16-bit MinHash signatures of non-null texts; ASCII case doesn't count.

    A text of fewer words than a shingle is one shingle, and one without words has no signature.
    """
    words = words_of(pc.ascii_lower(texts))
    counts = np.diff(words.offsets)
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in words.distinct.to_pylist()], np.uint64)[words.index]
    shingles = np.where(counts > 0, np.maximum(counts - SHINGLE_WORDS + 1, 1), 0)
    starts = np.cumsum(shingles) - shingles
    heads = np.repeat(words.offsets[:-1] - starts, shingles) + np.arange(shingles.sum())
    ends = np.repeat(words.offsets[1:], shingles)
    mixed = np.zeros(len(heads), np.uint64)
    for n in range(SHINGLE_WORDS):
        inside = heads + n < ends
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + np.where(inside, hashes[np.minimum(heads + n, len(hashes) - 1)], np.uint64(n))
        mixed ^= mixed >> np.uint64(29)
    filled = np.flatnonzero(counts > 0)
    random = np.random.default_rng(11)
    values = np.empty((len(filled), BANDS * BAND_VALUES), np.int16)
    for n in range(values.shape[1] if len(filled) else 0):
        factor, plus = random.integers(1 << 62, size=2, dtype=np.uint64)
        least = np.minimum.reduceat((mixed * (factor | np.uint64(1)) + plus) >> np.uint64(16), starts[filled])
        # Minima are small numbers, so they are mixed again before they are cut to 16 bits.
        values[:, n] = (least * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(48)).astype(np.uint16).view(np.int16)
    offsets = np.concatenate([[0], np.cumsum(counts > 0)]) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.ravel()), mask=pa.array(counts == 0))


def near_groups(df: DataFrame, node: str, signature: str) -> DataFrame:
    """One row ``(node, component)`` for each ``node`` whose text is nearly that of another, directly or through others.

    Texts of similarity 0.8 or more share a component; some a little less similar do too.  Rows
    of one ``node`` have one signature; those without a signature are left out.
    """
    nodes = df.where(F.col(signature).isNotNull()).select(F.col(node).alias("node"), F.col(signature).alias("signature")).dropDuplicates(["node"])
    keys = F.array(*[F.xxhash64(F.lit(n), F.slice("signature", n * BAND_VALUES + 1, BAND_VALUES)) for n in range(BANDS)])
    sent = nodes.select("node", F.explode(keys).alias("band"))
    chosen = sent.groupBy("band").agg(F.min_by("node", F.xxhash64("node", "band")).alias("other"), F.count("*").alias("members")).where("members > 1")
    pairs = sent.join(chosen, "band").where("node <> other").select("node", "other").distinct()
    others = nodes.select(F.col("node").alias("other"), F.col("signature").alias("its"))
    equal = F.size(F.filter(F.zip_with("signature", "its", lambda a, b: a == b), lambda same: same))
    near = pairs.join(nodes, "node").join(others, "other").where(equal >= LINKED * BANDS * BAND_VALUES)
    return connected_components(kept(near.select("node", "other"), "near"), "node", "other")
