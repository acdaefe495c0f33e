"""Approximate nearest neighbours by inner product, with a forest of hash prefixes.

The vectors are dealt into blocks and the queries into parts, and each task searches one
block for one part, so that what it holds does not grow with the table.  In a block every tree is a sorted array of long hash
strings, whose bits tell on which side of random hyperplanes a vector lies.  A query
descends to its longest matching prefix in each tree; all trees then shorten their prefixes
together, bit by bit, until they hold enough candidates, which are scored exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendscope.llm.shared import kept

TREES = 32
BLOCK_ROWS = 8192
# Queries that are put to a block in one task, about.
PART_QUERIES = 32_768
# Tree entries, repeats included, that a search collects in a block.
SEARCHED = 6500
QUERIES_AT_ONCE = 2048
BITS = 64


class HashForest:
    """Sorted hash strings of the rows of ``vectors`` in every tree."""

    def __init__(self, vectors: np.ndarray, trees: int):
        self.vectors = vectors
        random, width = np.random.default_rng(7), vectors.shape[1]
        self.planes = [np.hstack([np.linalg.qr(random.normal(size=(width, width)))[0] for _ in range(-(-BITS // width))])[:, :BITS] for _ in range(trees)]
        codes = [self._codes(vectors, p) for p in self.planes]
        self.order = [np.argsort(c, kind="stable") for c in codes]
        self.sorted = [c[o] for c, o in zip(codes, self.order, strict=True)]

    @staticmethod
    def _codes(vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
        return np.packbits(vectors @ planes > 0, axis=1).view(">u8").ravel().astype(np.uint64)

    def ranges(self, queries: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        """For each tree and query, the range of entries that share the prefix at which all trees together hold ``wanted``."""
        codes = [self._codes(queries, p) for p in self.planes]
        longest = np.zeros(len(queries), np.int64)
        for code, known in zip(codes, self.sorted, strict=True):
            at = np.searchsorted(known, code)
            for beside in (known[np.minimum(at, len(known) - 1)], known[np.maximum(at - 1, 0)]):
                differ = (beside ^ code) >> np.uint64(11)  # 53 bits, which a float holds exactly
                longest = np.maximum(longest, 53 - np.frexp(differ.astype(np.float64))[1])
        low, high = np.zeros((2, len(codes), len(queries)), np.int64)
        todo = np.arange(len(queries))
        while len(todo):
            shift = (BITS - longest[todo]).astype(np.uint64)
            whole = longest[todo] == 0
            shift = np.where(whole, np.uint64(1), shift)
            for tree, (code, known) in enumerate(zip(codes, self.sorted, strict=True)):
                first = code[todo] >> shift << shift
                last = first | ((np.uint64(1) << shift) - np.uint64(1))
                low[tree, todo] = np.where(whole, 0, np.searchsorted(known, first))
                high[tree, todo] = np.where(whole, len(known), np.searchsorted(known, last, side="right"))
            few = ((high - low)[:, todo].sum(axis=0) < wanted) & ~whole
            todo = todo[few]
            longest[todo] -= 1
        return low, high

    def nearest(self, queries: np.ndarray, k: int, wanted: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Rows and scores of each query's best ``k`` candidates, those tied with the last one too."""
        low, high = self.ranges(queries, wanted)
        found = []
        for number, query in enumerate(queries):
            seen = np.zeros(len(self.vectors), bool)
            for tree, order in enumerate(self.order):
                seen[order[low[tree, number] : high[tree, number]]] = True
            rows = np.flatnonzero(seen)
            scores = self.vectors[rows] @ query
            if len(rows) > k:
                best = scores >= np.partition(scores, len(rows) - k)[len(rows) - k]
                rows, scores = rows[best], scores[best]
            found.append((rows, scores))
        return found


def _usable(vector: Column) -> Column:
    """Whether a vector has only finite components, and one that is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def in_parts(asked: DataFrame, blocks: int, part_queries: int) -> tuple[DataFrame, int]:
    """Every query once for each ``block``, dealt into ``part``s of about ``part_queries``, and how many parts there are."""
    parts = max(1, math.ceil(asked.count() / part_queries))
    part = F.pmod(F.xxhash64("vec_id", F.lit("part")), F.lit(parts)).cast("int")
    return asked.withColumn("part", part).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))), parts


def nearest_neighbours(df: DataFrame, queries: Column, k: int, vec_id: str = "vec_id", vector: str = "embedding", trees: int = TREES, block_rows: int = BLOCK_ROWS, searched: int = SEARCHED, part_queries: int = PART_QUERIES) -> DataFrame:
    """The ``k`` nearest other rows found for each row of ``df`` where ``queries`` holds.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner product; ties go to
    the smaller id.  Vectors that are null, zero or hold a null or non-finite component take no
    part; those of different lengths never meet.  Equal vectors are indexed once, with the
    smallest ids that an answer can need, so copies don't crowd out other candidates.
    """
    rows = df.where(F.col(vec_id).isNotNull() & _usable(F.col(vector))).select(F.col(vec_id).cast("bigint").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"), F.coalesce(queries, F.lit(False)).alias("asked"))
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    first = rows.select("vec_id", "vector").withColumn("copy", copy).where(F.col("copy") <= k + 1)
    index = kept(first.groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")).withColumn("width", F.size("vector")), "vectors")
    blocks = max(1, math.ceil(index.count() / block_rows))
    asked, parts = in_parts(rows.where("asked").select("vec_id", "vector", F.size("vector").alias("width")), blocks, part_queries)
    dealt = index.withColumn("block", F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(blocks)).cast("int")).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

    def search(block: pa.Table, asked: pa.Table) -> pa.Table:
        names, scores, ids = [], [], []
        if len(block) and len(asked):
            width = block["width"][0].as_py()
            matrix = lambda t: t["vector"].combine_chunks().flatten().to_numpy().reshape(-1, width)
            forest, own, wanted = HashForest(matrix(block), trees), block["ids"].to_pylist(), max(k + 1, searched)
            points, asking = matrix(asked), asked["vec_id"].to_pylist()
            for at in range(0, len(points), QUERIES_AT_ONCE):
                part = forest.nearest(points[at : at + QUERIES_AT_ONCE], k + 1, wanted)
                for name, (near, score) in zip(asking[at : at + QUERIES_AT_ONCE], part, strict=True):
                    pairs = sorted((-s, i) for r, s in zip(near.tolist(), score.tolist(), strict=True) for i in own[r] if i != name)[:k]
                    names += [name] * len(pairs)
                    scores += [-s for s, _ in pairs]
                    ids += [i for _, i in pairs]
        return pa.table({"query_id": pa.array(names, pa.int64()), "vec_id": pa.array(ids, pa.int64()), "score": pa.array(scores, pa.float64())})

    found = dealt.groupBy("width", "block", "part").cogroup(asked.groupBy("width", "block", "part")).applyInArrow(search, "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
