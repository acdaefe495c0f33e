"""Joins against small per-service tables, broadcast only behind a size check.

Every per-request enrichment joins a per-service (or per-run) table back onto the
requests.  Such a table has one row per distinct service name, which is small for a
fleet but is still data, so its row count is measured before it is broadcast.  Above
the limit the join falls back to a shuffle join, which is correct at any size.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest small side, in rows, that is shipped to every executor.
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


def join_small(
    big: DataFrame,
    small: DataFrame,
    condition: Column,
    how: str,
    small_rows: int,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``small`` onto ``big``, broadcasting it only when ``small_rows`` is within the limit."""
    side = F.broadcast(small) if small_rows <= max_broadcast_rows else small
    return big.join(side, condition, how)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for several consumers.

    With a checkpoint folder configured for the session (``spark.checkpoint.dir``
    on a cluster) the rows are checkpointed there, which cuts the lineage and
    survives the loss of executors; they are persisted first so that writing the
    checkpoint reads them back instead of computing them a second time.  Without
    a checkpoint folder they are persisted, and lost blocks are recomputed from
    lineage.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    if df.sparkSession.sparkContext.getCheckpointDir():
        saved = kept.checkpoint(eager=True)
        kept.unpersist()
        return saved
    return kept


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a batch input with too few partitions over the cluster before CPU-heavy work.

    A small input file is one scan task; per-row decoding then runs on one core.
    Inputs that already have at least ``min_partitions`` partitions (by default
    the cluster's parallelism), and streaming frames, are returned unchanged.
    """
    if df.isStreaming:
        return df
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
