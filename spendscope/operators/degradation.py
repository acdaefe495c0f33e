"""Services that became slower, judged by ranks of all their requests."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendscope.functions.numeric import half_away, safe_div
from spendscope.operators.staging import stage_logs


def slower_services(logs: DataFrame, month: date) -> DataFrame:
    """Per service, the chance that a request of ``month`` took longer than one of the month before.

    ``slower_chance_pct`` is the share of all pairs of an earlier and a later request in which the
    later one was slower, equal latencies counting half; ``z_score`` says how far from even chances
    that is, in standard deviations.  A few spikes hardly move either.

    Requests are counted by latency before anything is sorted, and pairs follow from running counts.
    """
    start = F.trunc(F.lit(month), "month")
    of_month = F.trunc(F.to_date("timestamp"), "month")
    now, before = of_month == start, of_month == F.add_months(start, -1)
    counts = stage_logs(logs).where((now | before) & F.col("response_ms").isNotNull()).groupBy("service_name", "response_ms").agg(F.count_if(before).alias("n0"), F.count_if(now).alias("n1"))
    faster = Window.partitionBy("service_name").orderBy("response_ms").rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.withColumn("slower", F.col("n1") * (F.coalesce(F.sum("n0").over(faster), F.lit(0)) + F.col("n0") / 2))
    percentile = lambda n: F.percentile(F.when(F.col(n) > 0, F.col("response_ms")), 0.95, F.greatest(n, F.lit(1)))
    sums = ranked.groupBy("service_name").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"), F.sum("slower").alias("slower"), percentile("n0").alias("p0"), percentile("n1").alias("p1"))
    n0, n1 = F.col("n0").cast("double"), F.col("n1").cast("double")
    chance = safe_div(F.col("slower"), n0 * n1)
    return sums.select(
        "service_name",
        F.col("n0").alias("previous_requests"),
        F.col("n1").alias("current_requests"),
        half_away("p0", 2).alias("previous_p95_ms"),
        half_away("p1", 2).alias("current_p95_ms"),
        half_away(100 * chance, 2).alias("slower_chance_pct"),
        half_away((chance - 0.5) / F.sqrt(safe_div(n0 + n1 + 1, 12 * n0 * n1)), 2).alias("z_score"),
    )


# DuckDB SQL over ``raw_logs`` and ``narrow_logs`` for November 2026, with ranks instead of counts.
SLOWER_SERVICES_SQL = """
WITH l AS (
  SELECT service_name, response_ms, date_trunc('month', timestamp) = DATE '2026-11-01' AS now
  FROM (SELECT timestamp, service_name, response_ms FROM raw_logs
        UNION ALL SELECT timestamp, service_name, response_ms FROM narrow_logs)
  WHERE response_ms IS NOT NULL AND timestamp >= DATE '2026-10-01' AND timestamp < DATE '2026-12-01'
), r AS (
  SELECT *, rank() OVER (PARTITION BY service_name ORDER BY response_ms)
            + (count(*) OVER (PARTITION BY service_name, response_ms) - 1) / 2.0 AS place
  FROM l
), s AS (
  SELECT service_name, count(*) FILTER (NOT now) AS n0, count(*) FILTER (now) AS n1,
         quantile_cont(response_ms, 0.95) FILTER (NOT now) AS p0, quantile_cont(response_ms, 0.95) FILTER (now) AS p1,
         CAST(sum(place) FILTER (now) AS DOUBLE) AS places
  FROM r GROUP BY service_name
), p AS (
  SELECT *, CASE WHEN n0 > 0 AND n1 > 0 THEN (places - n1 * (n1 + 1.0) / 2) / (CAST(n0 AS DOUBLE) * n1) END AS chance FROM s
)
SELECT service_name, n0 AS previous_requests, n1 AS current_requests,
       CAST(round(CAST(p0 AS DECIMAL(38, 9)), 2) AS DOUBLE) AS previous_p95_ms,
       CAST(round(CAST(p1 AS DECIMAL(38, 9)), 2) AS DOUBLE) AS current_p95_ms,
       CAST(round(CAST(100 * chance AS DECIMAL(38, 9)), 2) AS DOUBLE) AS slower_chance_pct,
       CAST(round(CAST((chance - 0.5) / sqrt((n0 + n1 + 1) / (12.0 * n0 * n1)) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS z_score
FROM p
"""
