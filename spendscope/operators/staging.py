"""Staging: the typed six-column view every analytics model reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.schema import LOG_SCHEMA, STAGED_COLUMNS


def stage_logs(logs: DataFrame) -> DataFrame:
    """Keep the six analytics columns of a log table of either width, typed as declared.

    Nothing is filtered, trimmed or recomputed; CPU and memory are dropped.  Casts to
    a column's own type are removed by the optimizer, so a typed input costs nothing.
    """
    types = {f.name: f.dataType for f in LOG_SCHEMA.fields}
    return logs.select(*[F.col(c).cast(types[c]).alias(c) for c in STAGED_COLUMNS])
