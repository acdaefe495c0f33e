"""Hard negatives: rows of another label that score almost as well with an anchor as its positives do.

Anchors are clustered by direction.  All members of a cluster share one list of candidates,
sorted by an upper bound of the score that any member can reach with them, which follows from
angles and lengths.  Each member walks down the list and stops where the bound certifies that
no later candidate belongs to its answer, so the answers are exact.

Candidates are dealt into blocks and anchors into parts of bounded size, and a task walks one
block for one part.  Where there are many blocks, a share of them is searched first; the scores
found there are floors that spare the other blocks nearly all candidates.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendscope.llm.shared import kept
from spendscope.llm.whitening import usable

BLOCK_ROWS = 8192
PART_ANCHORS = 8192
# Anchors that share a list of candidates, about.
CLUSTER_ANCHORS = 64
# Beyond this many blocks, one row in as many is searched first.
MANY_BLOCKS = 8
# Candidates that a cluster scores before it first looks at the bound; the steps double.
FIRST_STEP = 256
# Rounding errors of angles, in parts of the lengths.
SLACK = 1e-7

FOUND = "ask bigint, range int, vec_id bigint, score double"


def clusters(directions: np.ndarray, size: int) -> np.ndarray:
    """A cluster for each unit vector, about ``size`` in each, by a few rounds of spherical k-means."""
    count = math.ceil(len(directions) / size)
    centres = directions[np.linspace(0, len(directions) - 1, count).astype(int)]
    for _ in range(4):
        nearest = (directions @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, directions)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(lengths > 0, sums / np.where(lengths > 0, lengths, 1), centres)
    return nearest


def score_bounds(rows: np.ndarray, lengths: np.ndarray, members: np.ndarray) -> np.ndarray:
    """For each row, a bound of its inner product with any of the unit vectors ``members``."""
    centre = members.sum(axis=0)
    centre /= np.linalg.norm(centre) or 1
    widest = np.arccos(np.clip(members @ centre, -1, 1)).max()
    angles = np.arccos(np.clip(rows @ centre / np.where(lengths > 0, lengths, 1), -1, 1))
    return lengths * (np.cos(np.maximum(angles - widest, 0)) + SLACK)


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    flat = vectors.combine_chunks().flatten()
    return flat.to_numpy().reshape(len(vectors), -1)


class Walk:
    """The best ``k`` candidates of each anchor in each of its score ranges, among the candidates seen so far."""

    def __init__(self, asked: pa.Table, k: int, same_label: bool):
        self.k, self.same_label = k, same_label
        self.ask, self.own, self.label = (asked[c].to_numpy() for c in ("ask", "vec_id", "label"))
        self.vectors = _matrix(asked["vector"])
        self.lengths = np.linalg.norm(self.vectors, axis=1)
        ranges = asked["ranges"].to_pylist()
        most = max(map(len, ranges))
        self.low, self.high = np.full((len(ranges), most), np.inf), np.full((len(ranges), most), -np.inf)
        for at, own in enumerate(ranges):
            self.low[at, : len(own)], self.high[at, : len(own)] = [r["low"] for r in own], [r["high"] for r in own]
        self.best: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}

    def _take(self, member: int, scores: np.ndarray, ids: np.ndarray) -> None:
        for at in range(self.low.shape[1]):
            fits = (scores >= self.low[member, at]) & (scores <= self.high[member, at])
            if fits.any():
                known = self.best.get((member, at), (np.zeros(0), np.zeros(0, np.int64)))
                s, i = np.append(known[0], scores[fits]), np.append(known[1], ids[fits])
                first = np.lexsort((i, -s))[: self.k]
                self.best[member, at] = s[first], i[first]
                if len(first) == self.k:
                    self.low[member, at] = s[first[-1]]

    def search(self, rows: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
        lengths = np.linalg.norm(rows, axis=1)
        directions = self.vectors / np.where(self.lengths > 0, self.lengths, 1)[:, None]
        cluster = clusters(directions, CLUSTER_ANCHORS)
        for members in (np.flatnonzero(cluster == c) for c in np.unique(cluster)):
            bounds = score_bounds(rows, lengths, directions[members])
            order = np.argsort(-bounds, kind="stable")
            at, step = 0, FIRST_STEP
            while len(members) and at < len(order):
                some = order[at : at + step]
                scores = self.vectors[members] @ rows[some].T
                for member, score in zip(members.tolist(), scores, strict=True):
                    fits = ((labels[some] == self.label[member]) == self.same_label) & (ids[some] != self.own[member]) & (score >= self.low[member].min())
                    self._take(member, score[fits], ids[some[fits]])
                at, step = at + step, 2 * step
                if at < len(order):
                    reach = self.lengths[members] * bounds[order[at]]
                    members = members[reach >= self.low[members].min(axis=1)]

    def found(self) -> pa.Table:
        keys = list(self.best)
        sizes = [len(self.best[k][0]) for k in keys]
        columns = [np.repeat(np.array([self.ask[m] for m, _ in keys], np.int64), sizes), np.repeat(np.array([r for _, r in keys], np.int32), sizes)]
        columns += [np.concatenate([np.zeros(0, kind), *(self.best[k][part] for k in keys)]) for part, kind in ((1, np.int64), (0, np.float64))]
        return pa.table(columns, names=["ask", "range", "vec_id", "score"])


def _best(asks: DataFrame, rows: DataFrame, count: int, k: int, same_label: bool, block_rows: int, part_anchors: int) -> DataFrame:
    """For each range of each of ``asks`` the first ``k`` of the ``count`` ``rows``, with ``rank`` from 1."""
    blocks = max(1, math.ceil(count / block_rows))
    if blocks > MANY_BLOCKS:
        few = rows.where(F.pmod(F.xxhash64("vec_id", F.lit(count)), F.lit(MANY_BLOCKS)) == 0)
        first = _best(asks, few, count // MANY_BLOCKS, k, same_label, block_rows, part_anchors)
        floors = first.where(F.col("rank") == k).groupBy("ask").agg(F.map_from_entries(F.collect_list(F.struct("range", "score"))).alias("floors"))
        raised = F.transform("ranges", lambda r, at: F.struct(F.greatest(r["low"], F.col("floors")[at]).alias("low"), r["high"].alias("high")))
        asks = kept(asks.join(floors, "ask", "left").withColumn("ranges", F.when(F.col("floors").isNull(), F.col("ranges")).otherwise(raised)).drop("floors"), "asks")
    parts = max(1, math.ceil(asks.count() / part_anchors))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda c, n: F.pmod(F.xxhash64(F.col(c), F.lit("deal")), F.lit(n)).cast("int")
    asked = asks.withColumn("part", dealt("ask", parts)).withColumn("block", every(blocks))
    block = rows.withColumn("block", dealt("vec_id", blocks)).withColumn("part", every(parts))

    def search(asked: pa.Table, block: pa.Table) -> pa.Table:
        if not len(asked) or not len(block):
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.int32(), pa.int64(), pa.float64())], names=["ask", "range", "vec_id", "score"])
        walk = Walk(asked, k, same_label)
        walk.search(_matrix(block["vector"]), block["vec_id"].to_numpy(), block["label"].to_numpy())
        return walk.found()

    keys = ["width", "part", "block"]
    found = asked.groupBy(*keys).cogroup(block.groupBy(*keys)).applyInArrow(search, FOUND)
    rank = F.row_number().over(Window.partitionBy("ask", "range").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def mine_hard_negatives(
    df: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 5,
    percent: tuple[int, int] = (80, 100),
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    block_rows: int = BLOCK_ROWS,
    part_anchors: int = PART_ANCHORS,
) -> DataFrame:
    """The ``negatives`` best rows of another label for each positive of each row of ``df`` where ``anchors`` holds.

    The positives of an anchor are the ``positives`` other rows of its label with the highest inner
    products.  A negative's score lies within ``percent`` of the positive's.  Returns ``anchor_id``,
    ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and ``negative_score``;
    ties go to the smaller id.  Scores of whole numbers are exact below 2**53.

    Rows without an id or a label, and those whose vector is null, empty or not finite, take no part;
    vectors of different lengths never meet.  Rows with an anchor's id count as the anchor itself,
    and an anchor that is there twice is answered twice.
    """
    whole = F.col(vec_id).isNotNull() & F.col(label).isNotNull() & usable(F.col(vector)) & (F.size(vector) > 0)
    chosen = df.where(whole).select(F.col(vec_id).cast("bigint").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"), F.xxhash64(F.col(label)).alias("label"), F.coalesce(anchors, F.lit(False)).alias("asked"))
    rows = kept(chosen.withColumn("width", F.size("vector")), "vectors")
    count = rows.count()
    limits = lambda low, high: F.struct(low.cast("double").alias("low"), high.cast("double").alias("high"))
    whole_range = F.array(limits(F.lit("-Infinity"), F.lit("Infinity")))
    asks = kept(rows.where("asked").drop("asked").withColumns({"ask": F.monotonically_increasing_id(), "ranges": whole_range}), "anchors")
    rows = rows.drop("asked")
    near = kept(_best(asks, rows, count, positives, True, block_rows, part_anchors).select("ask", "rank", "vec_id", "score"), "positives")
    near_best = F.array_sort(F.collect_list(F.struct("rank", "vec_id", "score")))
    with_positives = asks.drop("ranges").join(near.groupBy("ask").agg(near_best.alias("positives")), "ask")
    within = F.transform("positives", lambda p: limits(p["score"] * percent[0] / 100, p["score"] * percent[1] / 100))
    asked = kept(with_positives.withColumn("ranges", within), "asked")
    mined = _best(asked.drop("positives"), rows, count, negatives, False, block_rows, part_anchors).withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
    positive = F.col("positives")[F.col("range")]
    named = mined.join(asked.select("ask", F.col("vec_id").alias("anchor_id"), "positives"), "ask")
    return named.select("anchor_id", positive["vec_id"].alias("positive_id"), "rank", "negative_id", positive["score"].alias("positive_score"), "negative_score")
