"""The staging and enriched relations as views stored in the catalog.

A stored view is SQL text, so every session reads it over what the log table holds at that moment:
appended rows count in percentiles and rolling frames, also on the rows before them.  Each query of
the enriched view computes one window per service; jobs over a busy fleet use
:func:`spendscope.operators.enrich.enrich_logs`, which splits busy services.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from spendscope.plans.pipelines import staging_view_sql
from spendscope.schema import STAGED_COLUMNS


def _rounded(value: str, places: int) -> str:
    """SQL for a double rounded half away from zero, as :func:`spendscope.functions.numeric.half_away` does it."""
    fixed = f"CAST(round(try_cast({value} AS DECIMAL(18, 9)), {places}) AS DOUBLE)"
    return f"CASE WHEN abs({value}) < 1E8D THEN {fixed} ELSE round({value}, {places}) END"


def enriched_view_sql(staged: str) -> str:
    """The sixteen enriched columns over a staging view, as one query."""
    return f"""
WITH tail AS (
  SELECT service_name, percentile(response_ms, 0.95D) AS p95 FROM {staged} GROUP BY service_name
), framed AS (
  SELECT {", ".join(STAGED_COLUMNS)},
         stddev_samp(estimated_cost_usd) OVER last_50 AS deviation,
         sum(estimated_cost_usd) OVER last_50 AS frame_cost,
         count(estimated_cost_usd) OVER last_50 AS frame_costs
  FROM {staged}
  WINDOW last_50 AS (
    PARTITION BY service_name
    ORDER BY timestamp ASC NULLS LAST, estimated_cost_usd ASC NULLS LAST, response_ms ASC NULLS LAST,
             http_status ASC NULLS LAST, log_level ASC NULLS LAST
    ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
), scored AS (
  SELECT f.*, t.p95, try_divide(frame_cost, CAST(frame_costs AS DOUBLE)) AS mean
  FROM framed AS f LEFT JOIN tail AS t ON f.service_name <=> t.service_name
), flagged AS (
  SELECT *, http_status >= 500 AS is_server_error, response_ms > p95 AS is_latency_tail,
         try_divide(estimated_cost_usd - mean, deviation) AS z,
         CASE WHEN estimated_cost_usd IS NOT NULL
              THEN coalesce(deviation > 0 AND estimated_cost_usd > mean + 3D * deviation, false) END AS is_cost_anomaly
  FROM scored
)
SELECT timestamp, service_name, log_level, http_status, response_ms,
       {_rounded("p95", 2)} AS service_p95_ms,
       estimated_cost_usd,
       CASE WHEN http_status >= 500 THEN {_rounded("estimated_cost_usd", 6)} ELSE 0D END AS wasted_cost_usd,
       {_rounded("(estimated_cost_usd * 1000D)", 4)} AS cost_per_1k_req_usd,
       {_rounded("(frame_cost / 50D * 1000D)", 4)} AS rolling_unit_cost_per_1k_req_usd,
       http_status >= 400 AS is_error,
       is_server_error,
       is_latency_tail,
       {_rounded("z", 2)} AS cost_z_score,
       is_cost_anomaly,
       CASE WHEN is_cost_anomaly AND is_server_error THEN 'CRITICAL'
            WHEN is_cost_anomaly OR is_latency_tail THEN 'WARNING'
            ELSE 'HEALTHY' END AS service_health_status
FROM flagged"""


def store_log_views(spark: SparkSession, log_table: str, database: str) -> tuple[str, str]:
    """Store ``stg_raw_logs`` and ``log_observability_enriched`` over ``log_table`` in ``database``; returns their names.

    Storing them again replaces them.
    """
    staged, enriched = f"{database}.stg_raw_logs", f"{database}.log_observability_enriched"
    spark.sql(staging_view_sql(staged, log_table))
    spark.sql(f"CREATE OR REPLACE VIEW {enriched} AS {enriched_view_sql(staged)}")
    return staged, enriched
