"""One small table of per-service facts that every enrichment plan is sized by.

Per service it holds the row count, the time span, the latency count, mean and maximum,
and exact latency percentiles.  Requests are first counted per service and whole
millisecond, which spreads a hot service over many tasks and shuffles little; exact
latencies are read again only around the percentiles.  A profile without percentiles is a
single aggregate.  The table is checkpointed (or, without a checkpoint folder,
persisted) and measured once; its totals (services, rows, largest service) decide
broadcasts and task splits.  A checkpointed table is a plain scan in later plans,
so plans that read it in several branches can share their shuffles.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.functions.numeric import safe_div
from spendscope.operators.percentiles import latency_bucket, percentiles_from_buckets
from spendscope.operators.sizing import materialize


class ServiceProfile:
    """Per-service row counts, spans, latency statistics and exact percentiles.

    ``table`` has one row per service with ``_svc`` (the exact service name, NULL
    included), ``_rows``, ``_start``, ``_end``, ``_latency_rows``,
    ``_latency_mean``, ``_latency_max``, the count and cost range of rows without
    a timestamp (``_untimed_rows``, ``_untimed_cost_min``, ``_untimed_cost_max``)
    and one column per requested quantile.
    ``services``, ``total_rows`` and ``max_rows`` are measured on the driver.

    A ``live`` profile stays part of the plans that use it: it runs no job, is computed
    anew whenever they run, and its sizes are unknown, so nothing is broadcast by hint.
    """

    def __init__(self, staged: DataFrame, quantiles: Mapping[str, float] | None = None, live: bool = False):
        quantiles = dict(quantiles or {})
        untimed = F.col("timestamp").isNull()
        untimed_cost = F.when(untimed, F.col("estimated_cost_usd"))
        # A live profile can't measure anything, so it counts exact latencies in one pass.
        keys = [(F.col("response_ms") if live else latency_bucket()).alias("_bucket")] if quantiles else []
        counts = staged.groupBy("service_name", *keys).agg(
            F.count(F.lit(1)).alias("_rows"),
            F.min("timestamp").alias("_start"),
            F.max("timestamp").alias("_end"),
            F.count("response_ms").alias("_latency_rows"),
            F.sum("response_ms").alias("_latency_sum"),
            F.max("response_ms").alias("_latency_max"),
            F.count_if(untimed).alias("_untimed_rows"),
            F.min(untimed_cost).alias("_untimed_cost_min"),
            F.max(untimed_cost).alias("_untimed_cost_max"),
        )
        if quantiles and not live:
            counts = materialize(counts)
        in_place = quantiles if live else {}
        per_service = counts.groupBy(F.col("service_name").alias("_svc")).agg(
            *[F.sum(c).alias(c) for c in ("_rows", "_latency_rows", "_latency_sum", "_untimed_rows")],
            *[F.min(c).alias(c) for c in ("_start", "_untimed_cost_min")],
            *[F.max(c).alias(c) for c in ("_end", "_latency_max", "_untimed_cost_max")],
            *[F.percentile("_bucket", q, F.col("_rows")).alias(name) for name, q in in_place.items()],
        )
        if quantiles and not live:
            services = counts.select("service_name").distinct().count()
            found = percentiles_from_buckets(staged, counts, quantiles, services)
            per_service = per_service.join(found, F.col("_svc").eqNullSafe(F.col("service_name")), "left").drop("service_name")
        table = per_service.select(
            "*", safe_div(F.col("_latency_sum"), F.col("_latency_rows").cast("double")).alias("_latency_mean")
        ).drop("_latency_sum")
        self.quantiles = quantiles
        if live:
            self.table, self.services, self.total_rows, self.max_rows = table, sys.maxsize, 0, 0
            return
        self.table = materialize(table)
        totals = self.table.agg(
            F.count(F.lit(1)).alias("services"),
            F.coalesce(F.sum("_rows"), F.lit(0)).alias("rows"),
            F.coalesce(F.max("_rows"), F.lit(0)).alias("largest"),
        ).first()
        self.services = int(totals["services"])
        self.total_rows = int(totals["rows"])
        self.max_rows = int(totals["largest"])
