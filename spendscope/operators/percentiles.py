"""Exact per-service latency percentiles that stay distributed under skew.

A plain ``percentile(response_ms, q)`` grouped by service keeps a value-count map per
service and merges every partial map of a hot service in one task.  Instead the
latency column is first reduced to a histogram keyed by (service, latency), which
spreads a hot service over many shuffle partitions; partial aggregation makes that
shuffle small because latencies carry two decimals.  The exact percentile is then
read from the histogram with ``percentile(value, q, frequency)``, whose memory is
bounded by the number of distinct latencies, not by the number of requests.

The interpolation is the usual one: with the service's n non-null values sorted,
h = q * (n - 1), p = v[floor(h)] + frac(h) * (v[floor(h) + 1] - v[floor(h)]).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendscope.functions.numeric import half_away, safe_div
from spendscope.operators.sizing import DEFAULT_MAX_BROADCAST_ROWS, join_small


def latency_histogram(staged: DataFrame) -> DataFrame:
    """Rows per (service_name, response_ms), NULL latency included as its own bucket."""
    return staged.groupBy("service_name", "response_ms").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("response_ms").alias("_latency_sum"),
    )


def latency_bucket() -> Column:
    """The whole millisecond nearest to a request's latency; keeps the order of latencies."""
    return F.rint("response_ms")


def percentiles_from_buckets(
    staged: DataFrame,
    buckets: DataFrame,
    quantiles: Mapping[str, float],
    services: int,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Exact percentiles per service, reading again only the latencies near each percentile.

    ``buckets`` counts the requests (``_rows``) of each ``service_name`` and :func:`latency_bucket`
    (``_bucket``).  The counts tell which buckets hold the two ranks that a percentile lies
    between.  Only those buckets need their exact latencies; any value inside the others keeps
    the ranks right.  So little is shuffled however many distinct latencies there are.
    Services without a latency have no row.
    """
    service = Window.partitionBy("service_name")
    so_far = service.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = buckets.where(F.col("_bucket").isNotNull()).select(
        "service_name", "_bucket", "_rows", F.sum("_rows").over(so_far).alias("_to"), F.sum("_rows").over(service).alias("_all")
    )
    holds = F.lit(False)
    for q in quantiles.values():
        rank = F.floor((F.col("_all") - 1) * F.lit(float(q)))
        holds = holds | ((F.col("_to") - F.col("_rows") <= rank + 1) & (F.col("_to") > rank))
    marked = ranked.select("service_name", "_bucket", "_rows", holds.alias("_exact"))
    wanted = marked.where("_exact").select(F.col("service_name").alias("_w_service"), F.col("_bucket").alias("_w_bucket"))
    near = join_small(
        staged.select("service_name", "response_ms"),
        wanted,
        F.col("service_name").eqNullSafe(F.col("_w_service")) & (latency_bucket() == F.col("_w_bucket")),
        "left_semi",
        2 * len(quantiles) * services,
        max_broadcast_rows,
    )
    exact = near.groupBy("service_name", "response_ms").agg(F.count(F.lit(1)).alias("_rows"))
    others = marked.where(~F.col("_exact")).select("service_name", F.col("_bucket").alias("response_ms"), "_rows")
    return exact.unionByName(others).groupBy("service_name").agg(
        *[F.percentile("response_ms", q, F.col("_rows")).alias(name) for name, q in quantiles.items()]
    )


def service_latency_stats(staged: DataFrame, quantiles: Mapping[str, float]) -> DataFrame:
    """Per service: request count, non-null latency count, mean, max and exact percentiles.

    Percentile columns are unrounded; ``quantiles`` maps output name to q.
    """
    hist = latency_histogram(staged)
    aggs = [
        F.sum("_rows").alias("_requests"),
        F.sum(F.when(F.col("response_ms").isNotNull(), F.col("_rows"))).alias("_latency_rows"),
        F.sum("_latency_sum").alias("_latency_total"),
        F.max("response_ms").alias("_latency_max"),
    ]
    aggs += [F.percentile("response_ms", q, F.col("_rows")).alias(name) for name, q in quantiles.items()]
    return hist.groupBy("service_name").agg(*aggs).select(
        "service_name",
        "_requests",
        safe_div(F.col("_latency_total"), F.col("_latency_rows")).alias("_latency_mean"),
        "_latency_max",
        *quantiles.keys(),
    )


def attach_service_percentile(
    staged: DataFrame,
    q: float,
    name: str,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> tuple[DataFrame, int]:
    """Put the service's unrounded percentile on every row as ``name``.

    Returns the joined frame and the number of distinct services.  The
    per-service table is broadcast only when that measured count is within
    ``max_broadcast_rows``.
    """
    from spendscope.operators.profile import ServiceProfile

    profile = ServiceProfile(staged, {name: q})
    table = profile.table.select("_svc", name)
    joined = join_small(
        staged,
        table,
        staged["service_name"].eqNullSafe(table["_svc"]),
        "left",
        profile.services,
        max_broadcast_rows,
    ).drop("_svc")
    return joined, profile.services


def service_percentile(staged: DataFrame, q: float, out_col: str, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """The six staged columns plus the service's exact percentile, rounded to 2 places."""
    joined, _ = attach_service_percentile(staged, q, "_pct", max_broadcast_rows)
    return joined.select(*staged.columns, half_away("_pct", 2).alias(out_col))
