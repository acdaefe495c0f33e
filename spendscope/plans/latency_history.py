"""Tail latency over any period, from small hourly summaries instead of the requests.

A summary holds a mergeable quantile sketch, so the summaries of a day or a month combine into
that period's percentile.  Requests are read once, when they are added.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.functions.clock import time_bucket
from spendscope.functions.numeric import half_away, safe_div
from spendscope.operators.staging import stage_logs
from spendscope.sources.changes import ensure_table, replace_rows

# Size of a sketch.  Its error in rank, about 0.3 %, does not grow when sketches are merged.
SKETCH_SIZE = 1000
HOUR = ["service_name", "hour"]


def hourly_latency(logs: DataFrame) -> DataFrame:
    """One summary per service and hour; requests without a timestamp are left out."""
    return stage_logs(logs).where(F.col("timestamp").isNotNull()).groupBy("service_name", time_bucket("timestamp", "hour").alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count("response_ms").alias("latency_count"),
        F.sum("response_ms").alias("latency_sum"),
        F.max("response_ms").alias("latency_max"),
        F.kll_sketch_agg_double("response_ms", SKETCH_SIZE).alias("sketch"),
    )


def _merged(summaries: DataFrame, keys: list[str]) -> DataFrame:
    """Summaries with equal ``keys`` as one."""
    sums = [F.sum(c).alias(c) for c in ("requests", "latency_count", "latency_sum")]
    known = F.when(F.col("latency_count") > 0, F.col("sketch"))
    return summaries.groupBy(*keys).agg(*sums, F.max("latency_max").alias("latency_max"), F.kll_merge_agg_double(known, SKETCH_SIZE).alias("sketch"))


def add_latency(logs: DataFrame, table: str) -> None:
    """Add requests to the summaries in ``table``, also to hours that are there already.

    The table is created when absent and replaced in one step, so a failed run adds nothing.
    """
    new = hourly_latency(logs)
    ensure_table(logs.sparkSession, table, new)
    replace_rows(_merged(logs.sparkSession.table(table).unionByName(new), HOUR), table)


def latency_over_periods(summaries: DataFrame, periods: Iterable[tuple[datetime, datetime]]) -> DataFrame:
    """Requests, mean, approximate 95th percentile and maximum latency per service in each period.

    A period runs from one whole hour until before another; periods may overlap.  Latencies are
    NULL where none is known.
    """
    spans = [F.struct(*[F.lit(t).cast("timestamp_ntz").alias(n) for t, n in zip(p, ("period_start", "period_end"), strict=True)]) for p in periods]
    within = F.filter(F.array(*spans), lambda p: (p["period_start"] <= F.col("hour")) & (F.col("hour") < p["period_end"]))
    merged = _merged(summaries.select("*", F.inline(within)), ["period_start", "period_end", "service_name"])
    known = F.col("latency_count") > 0
    return merged.select(
        "period_start",
        "period_end",
        "service_name",
        F.col("requests").alias("total_requests"),
        half_away(safe_div(F.col("latency_sum"), F.col("latency_count").cast("double")), 2).alias("avg_latency_ms"),
        half_away(F.when(known, F.kll_sketch_get_quantile_double("sketch", F.lit(0.95))), 2).alias("p95_latency_ms"),
        half_away("latency_max", 2).alias("max_latency_ms"),
    )
