"""Roll-ups and feeds over raw or enriched logs.

Every grouped report has the single key ``service_name``, compared exactly (case,
blanks and Unicode spellings are distinct; NULL is its own group).  All of them are
hash aggregates with map-side partial aggregation, so a hot service is collapsed in
each task before the shuffle.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendscope.functions import rules
from spendscope.functions.clock import time_bucket
from spendscope.functions.codes import is_client_error, is_server_error
from spendscope.functions.numeric import half_away, safe_div
from spendscope.operators.percentiles import service_latency_stats
from spendscope.operators.staging import stage_logs
from spendscope.schema import SUMMARY_COLUMNS


def _rate_pct(count_col, total_col, places: int = 2):
    return half_away(safe_div(F.lit(100.0) * count_col, total_col.cast("double")), places)


def live_service_metrics(logs: DataFrame) -> DataFrame:
    """Per service: request count, mean latency (2 places), total cost (6); most expensive first."""
    return (
        stage_logs(logs)
        .groupBy("service_name")
        .agg(
            F.count(F.lit(1)).alias("total_requests"),
            half_away(F.avg("response_ms"), 2).alias("avg_latency_ms"),
            half_away(F.sum("estimated_cost_usd"), 6).alias("total_cost_usd"),
        )
        .orderBy(F.col("total_cost_usd").desc_nulls_last(), F.col("service_name").asc_nulls_last())
    )


def latency_profile(logs: DataFrame, q: float = 0.95) -> DataFrame:
    """Per service: count, mean, exact interpolated percentile and max latency; worst tail first."""
    stats = service_latency_stats(stage_logs(logs), {"_pct": q})
    return stats.select(
        "service_name",
        F.col("_requests").alias("total_requests"),
        half_away("_latency_mean", 2).alias("avg_latency_ms"),
        half_away("_pct", 2).alias("p95_latency_ms"),
        half_away("_latency_max", 2).alias("max_latency_ms"),
    ).orderBy(F.col("p95_latency_ms").desc_nulls_last(), F.col("service_name").asc_nulls_last())


def approx_latency_profile(logs: DataFrame, q: float = 0.95, accuracy: int = 10_000) -> DataFrame:
    """Latency profile whose percentile is an observed value from a bounded sketch.

    Counts, mean and max are exact; the percentile's rank is within n / ``accuracy``.
    """
    staged = stage_logs(logs)
    return (
        staged.groupBy("service_name")
        .agg(
            F.count(F.lit(1)).alias("total_requests"),
            half_away(F.avg("response_ms"), 2).alias("avg_latency_ms"),
            half_away(F.percentile_approx("response_ms", q, accuracy), 2).alias("p95_latency_ms"),
            half_away(F.max("response_ms"), 2).alias("max_latency_ms"),
        )
    )


def service_health_summary(enriched: DataFrame) -> DataFrame:
    """Executive per-service roll-up of the enriched relation."""
    total = F.count(F.lit(1))
    cost_sum = F.sum("estimated_cost_usd")
    return enriched.groupBy("service_name").agg(
        total.alias("total_requests"),
        half_away(F.avg("response_ms"), 2).alias("avg_latency_ms"),
        F.max("service_p95_ms").alias("p95_latency_ms"),
        half_away(F.max("response_ms"), 2).alias("max_latency_ms"),
        half_away(cost_sum, 6).alias("total_cost_usd"),
        half_away(F.sum("wasted_cost_usd"), 6).alias("wasted_cost_usd"),
        half_away(safe_div(cost_sum, total.cast("double")) * F.lit(1000.0), 4).alias("unit_cost_per_1k_req_usd"),
        _rate_pct(F.count_if(F.col("is_server_error")), total).alias("server_error_rate_pct"),
        F.count_if(F.col("is_cost_anomaly")).alias("cost_anomaly_count"),
        F.count_if(F.col("service_health_status") == F.lit("CRITICAL")).alias("critical_count"),
    ).select(*SUMMARY_COLUMNS)


def log_totals(logs: DataFrame) -> DataFrame:
    """One row: number of rows and total cost (6 places) of a log table."""
    return logs.agg(
        F.count(F.lit(1)).alias("total_requests"),
        half_away(F.sum("estimated_cost_usd"), 6).alias("total_cost_usd"),
    )


def spend_overview(enriched: DataFrame) -> DataFrame:
    """One row over all services: requests, total cost, cost per 1,000 requests and wasted spend."""
    total = F.count(F.lit(1))
    cost_sum = F.sum("estimated_cost_usd")
    return enriched.agg(
        total.alias("total_requests"),
        half_away(cost_sum, 6).alias("total_cost_usd"),
        half_away(safe_div(cost_sum, total.cast("double")) * F.lit(1000.0), 4).alias("unit_cost_per_1k_req_usd"),
        half_away(F.sum("wasted_cost_usd"), 6).alias("wasted_cost_usd"),
    )


def health_breakdown(enriched: DataFrame) -> DataFrame:
    """Request count per service and health status that occurs."""
    return enriched.groupBy("service_name", "service_health_status").agg(F.count(F.lit(1)).alias("request_count"))


def latency_tail_share(enriched: DataFrame) -> DataFrame:
    """Per service, the share of requests with a defined tail flag that are in the latency tail."""
    return enriched.groupBy("service_name").agg(
        safe_div(
            F.count_if(F.col("is_latency_tail")).cast("double"),
            F.count("is_latency_tail").cast("double"),
        ).alias("tail_share")
    )


def z_score_floor(enriched: DataFrame) -> DataFrame:
    """Per service, the lowest rounded cost z-score."""
    return enriched.groupBy("service_name").agg(F.min("cost_z_score").alias("min_cost_z_score"))


def cost_latency_series(logs: DataFrame, bucket: str = "hour") -> DataFrame:
    """Per service and time bucket: requests, total cost (6 places) and mean latency (2 places)."""
    return (
        stage_logs(logs)
        .groupBy("service_name", time_bucket("timestamp", bucket).alias(f"{bucket}_start"))
        .agg(
            F.count(F.lit(1)).alias("total_requests"),
            half_away(F.sum("estimated_cost_usd"), 6).alias("total_cost_usd"),
            half_away(F.avg("response_ms"), 2).alias("avg_latency_ms"),
        )
    )


def cost_latency_correlation(logs: DataFrame) -> DataFrame:
    """Per service: the hours with costs and latencies, and how hourly spend and mean latency move together.

    ``correlation`` is Pearson's over those hours, 4 places; NULL without hours or where either
    series is constant.
    """
    hourly = (
        stage_logs(logs)
        .groupBy("service_name", time_bucket("timestamp", "hour").alias("hour"))
        .agg(F.sum("estimated_cost_usd").alias("cost"), F.avg("response_ms").alias("latency"))
    )
    known = F.col("hour").isNotNull() & F.col("cost").isNotNull() & F.col("latency").isNotNull()
    cost, latency = (F.when(known, F.col(c)) for c in ("cost", "latency"))
    varies = lambda c: F.max(c) - F.min(c) > 1e-9 * F.greatest(F.abs(F.max(c)), F.abs(F.min(c)))
    pearson = safe_div(F.covar_pop(cost, latency), F.stddev_pop(cost) * F.stddev_pop(latency))
    bounded = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), pearson))
    return hourly.groupBy("service_name").agg(
        F.count_if(known).alias("hours"), half_away(F.when(varies(cost) & varies(latency), bounded), 4).alias("correlation")
    )


def spend_change_drivers(logs: DataFrame, month: date) -> DataFrame:
    """Per service: the change in spend from the month before ``month``, split by cause.

    ``volume_effect_usd`` is what more or fewer requests cost at the old cost per request, and
    ``unit_cost_effect_usd`` the rest of the change.  A service without earlier requests owes
    all its spend to volume.
    """
    start = F.trunc(F.lit(month), "month")
    of_month = F.trunc(F.to_date("timestamp"), "month")
    now, before = of_month == start, of_month == F.add_months(start, -1)
    spent = lambda when: F.coalesce(F.sum(F.when(when, F.col("estimated_cost_usd"))), F.lit(0.0))
    sums = stage_logs(logs).where(now | before).groupBy("service_name").agg(
        F.count_if(before).alias("previous_requests"), F.count_if(now).alias("current_requests"), spent(before).alias("c0"), spent(now).alias("c1")
    )
    old_unit = F.col("c0") / F.nullif("previous_requests", F.lit(0))
    volume = F.coalesce((F.col("current_requests") - F.col("previous_requests")) * old_unit, F.col("c1"))
    unit_cost = F.coalesce(F.col("c1") - F.col("current_requests") * old_unit, F.lit(0.0))
    return sums.select(
        "service_name",
        "previous_requests",
        "current_requests",
        half_away("c0", 6).alias("previous_cost_usd"),
        half_away("c1", 6).alias("current_cost_usd"),
        half_away(volume, 6).alias("volume_effect_usd"),
        half_away(unit_cost, 6).alias("unit_cost_effect_usd"),
    )


def service_cost_trend(logs: DataFrame) -> DataFrame:
    """Per service and day: requests, spend, unit cost and the change in spend from the service's previous active day.

    The window runs over the day-level aggregate, so it sees one row per service
    and day, never the requests themselves.  Requests without a timestamp share a row
    without a day, which has no previous day.  The change is relative to the size of the
    previous spend, so more spend is a rise also after a day of net credits.
    """
    total = F.count(F.lit(1))
    cost_sum = F.sum("estimated_cost_usd")
    daily = (
        stage_logs(logs)
        .groupBy("service_name", F.to_date("timestamp").alias("day"))
        .agg(
            total.alias("total_requests"),
            cost_sum.alias("_cost"),
            half_away(safe_div(cost_sum, total.cast("double")) * F.lit(1000.0), 4).alias("unit_cost_per_1k_req_usd"),
        )
    )
    by_day = Window.partitionBy("service_name").orderBy(F.col("day").asc_nulls_last())
    previous = F.when(F.col("day").isNotNull(), F.lag("_cost").over(by_day))
    return daily.select(
        "service_name",
        "day",
        "total_requests",
        half_away("_cost", 6).alias("total_cost_usd"),
        "unit_cost_per_1k_req_usd",
        half_away(previous, 6).alias("previous_day_cost_usd"),
        half_away(safe_div(F.lit(100.0) * (F.col("_cost") - previous), F.abs(previous)), 2).alias("cost_change_pct"),
    )


def error_triage(logs: DataFrame) -> DataFrame:
    """Per service: client (4xx) and server (5xx) error counts and rates."""
    total = F.count(F.lit(1))
    client = F.count_if(is_client_error())
    server = F.count_if(is_server_error())
    return stage_logs(logs).groupBy("service_name").agg(
        total.alias("total_requests"),
        client.alias("client_errors"),
        server.alias("server_errors"),
        _rate_pct(client, total).alias("client_error_rate_pct"),
        _rate_pct(server, total).alias("server_error_rate_pct"),
    )


def cost_anomalies(enriched: DataFrame, warn: float = 2.0, critical: float = 3.0) -> DataFrame:
    """Requests whose rounded z-score is at least ``warn``, with WARNING or CRITICAL severity."""
    return enriched.where(F.col("cost_z_score") >= F.lit(warn)).select(
        "timestamp",
        "service_name",
        "http_status",
        "estimated_cost_usd",
        "cost_z_score",
        rules.severity("cost_z_score", warn, critical).alias("severity"),
    )


def anomaly_feed(enriched: DataFrame, warn: float = 2.0, critical: float = 3.0) -> DataFrame:
    """The cost anomaly rows, newest first (NULL timestamps last)."""
    return cost_anomalies(enriched, warn, critical).orderBy(F.col("timestamp").desc_nulls_last())


def top_anomalies(enriched: DataFrame, k: int = 1, warn: float = 2.0, critical: float = 3.0) -> DataFrame:
    """The ``k`` rows with the highest rounded z-scores; planned as a bounded top-k, not a full sort."""
    return (
        enriched.where(F.col("cost_z_score").isNotNull())
        .select(
            "timestamp",
            "service_name",
            "http_status",
            "estimated_cost_usd",
            "cost_z_score",
            rules.severity("cost_z_score", warn, critical).alias("severity"),
        )
        .orderBy(
            F.col("cost_z_score").desc(),
            F.col("timestamp").asc_nulls_last(),
            F.col("service_name").asc_nulls_last(),
            F.col("http_status").asc_nulls_last(),
            F.col("estimated_cost_usd").asc_nulls_last(),
        )
        .limit(k)
    )


# DuckDB SQL stating what the reports above return, over views named
# ``raw_logs`` and ``enriched`` (the output of ``enrich_logs``).  Rounding first
# fixes the value to 9 decimals and then rounds half away from zero, as
# ``half_away`` does.
LIVE_SERVICE_METRICS_SQL = """
SELECT service_name,
       count(*) AS total_requests,
       CAST(round(CAST(avg(response_ms) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS avg_latency_ms,
       CAST(round(CAST(sum(estimated_cost_usd) AS DECIMAL(38, 9)), 6) AS DOUBLE) AS total_cost_usd
FROM raw_logs GROUP BY service_name
ORDER BY total_cost_usd DESC NULLS LAST, service_name ASC NULLS LAST
"""

LATENCY_PROFILE_SQL = """
SELECT service_name,
       count(*) AS total_requests,
       CAST(round(CAST(avg(response_ms) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS avg_latency_ms,
       CAST(round(CAST(quantile_cont(response_ms, 0.95) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS p95_latency_ms,
       CAST(round(CAST(max(response_ms) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS max_latency_ms
FROM raw_logs GROUP BY service_name
ORDER BY p95_latency_ms DESC NULLS LAST, service_name ASC NULLS LAST
"""

SERVICE_HEALTH_SUMMARY_SQL = """
SELECT service_name,
       count(*) AS total_requests,
       CAST(round(CAST(avg(response_ms) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS avg_latency_ms,
       max(service_p95_ms) AS p95_latency_ms,
       CAST(round(CAST(max(response_ms) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS max_latency_ms,
       CAST(round(CAST(sum(estimated_cost_usd) AS DECIMAL(38, 9)), 6) AS DOUBLE) AS total_cost_usd,
       CAST(round(CAST(sum(wasted_cost_usd) AS DECIMAL(38, 9)), 6) AS DOUBLE) AS wasted_cost_usd,
       CAST(round(CAST(sum(estimated_cost_usd) / count(*) * 1000 AS DECIMAL(38, 9)), 4) AS DOUBLE)
         AS unit_cost_per_1k_req_usd,
       CAST(round(CAST(100.0 * count(*) FILTER (WHERE is_server_error) / count(*) AS DECIMAL(38, 9)), 2) AS DOUBLE)
         AS server_error_rate_pct,
       count(*) FILTER (WHERE is_cost_anomaly) AS cost_anomaly_count,
       count(*) FILTER (WHERE service_health_status = 'CRITICAL') AS critical_count
FROM enriched GROUP BY service_name
"""

LOG_TOTALS_SQL = """
SELECT count(*) AS total_requests,
       CAST(round(CAST(sum(estimated_cost_usd) AS DECIMAL(38, 9)), 6) AS DOUBLE) AS total_cost_usd
FROM raw_logs
"""

SPEND_OVERVIEW_SQL = """
SELECT count(*) AS total_requests,
       CAST(round(CAST(sum(estimated_cost_usd) AS DECIMAL(38, 9)), 6) AS DOUBLE) AS total_cost_usd,
       CAST(round(CAST(sum(estimated_cost_usd) / count(*) * 1000 AS DECIMAL(38, 9)), 4) AS DOUBLE)
         AS unit_cost_per_1k_req_usd,
       CAST(round(CAST(sum(wasted_cost_usd) AS DECIMAL(38, 9)), 6) AS DOUBLE) AS wasted_cost_usd
FROM enriched
"""

HEALTH_BREAKDOWN_SQL = """
SELECT service_name, service_health_status, count(*) AS request_count
FROM enriched GROUP BY service_name, service_health_status
"""

LATENCY_TAIL_SHARE_SQL = """
SELECT service_name,
       CAST(count(*) FILTER (WHERE is_latency_tail) AS DOUBLE) / nullif(count(is_latency_tail), 0) AS tail_share
FROM enriched GROUP BY service_name
"""

Z_SCORE_FLOOR_SQL = """
SELECT service_name, min(cost_z_score) AS min_cost_z_score FROM enriched GROUP BY service_name
"""

COST_LATENCY_SERIES_SQL = """
SELECT service_name, date_trunc('hour', timestamp) AS hour_start,
       count(*) AS total_requests,
       CAST(round(CAST(sum(estimated_cost_usd) AS DECIMAL(38, 9)), 6) AS DOUBLE) AS total_cost_usd,
       CAST(round(CAST(avg(response_ms) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS avg_latency_ms
FROM raw_logs GROUP BY service_name, date_trunc('hour', timestamp)
"""

ERROR_TRIAGE_SQL = """
SELECT service_name,
       count(*) AS total_requests,
       count(*) FILTER (WHERE http_status >= 400 AND http_status < 500) AS client_errors,
       count(*) FILTER (WHERE http_status >= 500) AS server_errors,
       CAST(round(CAST(100.0 * count(*) FILTER (WHERE http_status >= 400 AND http_status < 500) / count(*)
                       AS DECIMAL(38, 9)), 2) AS DOUBLE) AS client_error_rate_pct,
       CAST(round(CAST(100.0 * count(*) FILTER (WHERE http_status >= 500) / count(*) AS DECIMAL(38, 9)), 2) AS DOUBLE)
         AS server_error_rate_pct
FROM raw_logs GROUP BY service_name
"""

COST_ANOMALIES_SQL = """
SELECT timestamp, service_name, http_status, estimated_cost_usd, cost_z_score,
       CASE WHEN cost_z_score >= 3.0 THEN 'CRITICAL' ELSE 'WARNING' END AS severity
FROM enriched WHERE cost_z_score >= 2.0
"""

TOP_ANOMALIES_SQL = """
SELECT timestamp, service_name, http_status, estimated_cost_usd, cost_z_score,
       CASE WHEN cost_z_score >= 3.0 THEN 'CRITICAL' WHEN cost_z_score >= 2.0 THEN 'WARNING' END AS severity
FROM enriched WHERE cost_z_score IS NOT NULL
ORDER BY cost_z_score DESC, timestamp ASC NULLS LAST, service_name ASC NULLS LAST,
         http_status ASC NULLS LAST, estimated_cost_usd ASC NULLS LAST
LIMIT 1
"""

SERVICE_COST_TREND_SQL = """
WITH d AS (
  SELECT service_name, CAST(timestamp AS DATE) AS day, count(*) AS total_requests,
         sum(estimated_cost_usd) AS cost
  FROM raw_logs GROUP BY service_name, CAST(timestamp AS DATE)
), l AS (
  SELECT *, CASE WHEN day IS NOT NULL THEN lag(cost) OVER (PARTITION BY service_name ORDER BY day ASC NULLS LAST) END AS prev FROM d
)
SELECT service_name, day, total_requests,
       CAST(round(CAST(cost AS DECIMAL(38, 9)), 6) AS DOUBLE) AS total_cost_usd,
       CAST(round(CAST(cost / total_requests * 1000 AS DECIMAL(38, 9)), 4) AS DOUBLE) AS unit_cost_per_1k_req_usd,
       CAST(round(CAST(prev AS DECIMAL(38, 9)), 6) AS DOUBLE) AS previous_day_cost_usd,
       CAST(round(CAST(100.0 * (cost - prev) / nullif(abs(prev), 0) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS cost_change_pct
FROM l
"""
