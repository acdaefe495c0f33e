"""Snapshots of a small running result that readers can open at any time.

Each snapshot is a folder of its own and counts only once it is marked as complete, so a reader
finds the newest complete one while the next is being written, and also after a failure midway.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from spendscope.sources.files import exists, fs_path, touch

COMPLETE = "_COMPLETE"
# Snapshots that a writer leaves in place for readers that opened them a moment ago.
KEPT = 5


class SnapshotWriter:
    """Publishes snapshots under ``path``, and removes those of its own that newer ones have replaced."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")
        self.made: list[str] = []

    def publish(self, df: DataFrame) -> None:
        """Write ``df`` as the newest snapshot."""
        folder = f"{self.path}/{time.time_ns():020d}-{uuid.uuid4().hex}"
        df.write.parquet(folder)
        touch(df.sparkSession, f"{folder}/{COMPLETE}")
        self.made.append(folder)
        while len(self.made) > KEPT:
            fs, old = fs_path(df.sparkSession, self.made.pop(0))
            fs.delete(old, True)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete snapshot under ``path``; a ``FileNotFoundError`` if there is none yet."""
    fs, root = fs_path(spark, path)
    names = [s.getPath().getName() for s in fs.listStatus(root)] if fs.exists(root) else []
    for name in sorted(names, reverse=True):
        folder = f"{path.rstrip('/')}/{name}"
        if exists(spark, f"{folder}/{COMPLETE}"):
            return spark.read.parquet(folder)
    raise FileNotFoundError(f"no complete snapshot under {path} yet")
