"""Per-request enrichment: percentiles, rolling cost statistics, flags and health.

Every function takes a log table of either width and returns one row per input row
(repeats kept) with the six staged columns and the columns it adds.  The flagship
:func:`enrich_logs` builds all sixteen published columns in one plan: a histogram
aggregate for the service percentile, the distributed rolling frame of
:mod:`spendscope.operators.rolling`, and one broadcast join of the per-service table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.functions import rules
from spendscope.functions.codes import is_error, is_server_error
from spendscope.functions.numeric import half_away
from spendscope.operators.percentiles import attach_service_percentile, service_percentile
from spendscope.operators.profile import ServiceProfile
from spendscope.operators.rolling import DEFAULT_BLOCK_ROWS, DEFAULT_CHUNK_ROWS, DEFAULT_FRAME, rolling_cost_frame
from spendscope.operators.sizing import DEFAULT_MAX_BROADCAST_ROWS, join_small
from spendscope.operators.staging import stage_logs
from spendscope.schema import ENRICHED_BASIC_COLUMNS, ENRICHED_COLUMNS, STAGED_COLUMNS


class EnrichOptions:
    """Tuning knobs shared by the enrichment operators.

    ``frame`` is the rolling frame in requests, ``quantile`` the tail percentile,
    ``sigma`` the anomaly threshold in deviations.  ``chunk_rows`` and
    ``block_rows`` size the tasks of the rolling frame, and ``split`` forces
    (True) or forbids (False) splitting services into blocks; by default services
    larger than one block are split.  ``max_broadcast_rows`` bounds what is
    broadcast.  ``live`` computes percentiles anew each time the result is read, as a view over
    a growing table needs.
    """

    def __init__(
        self,
        frame: int = DEFAULT_FRAME,
        quantile: float = 0.95,
        sigma: float = 3.0,
        chunk_rows: int = DEFAULT_CHUNK_ROWS,
        block_rows: int = DEFAULT_BLOCK_ROWS,
        max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
        split: bool | None = None,
        live: bool = False,
    ):
        self.frame = frame
        self.quantile = quantile
        self.sigma = sigma
        self.chunk_rows = chunk_rows
        self.block_rows = block_rows
        self.split = split
        self.max_broadcast_rows = max_broadcast_rows
        self.live = live


DEFAULTS = EnrichOptions()


def _rolled(staged: DataFrame, opts: EnrichOptions, profile: ServiceProfile | None = None) -> DataFrame:
    return rolling_cost_frame(
        staged,
        n=opts.frame,
        profile=profile,
        chunk_rows=opts.chunk_rows,
        block_rows=opts.block_rows,
        max_broadcast_rows=opts.max_broadcast_rows,
        split=opts.split,
    )


def _enriched_internal(logs: DataFrame, opts: EnrichOptions) -> DataFrame:
    """Staged columns plus ``_p95`` (unrounded) and the rolling frame statistics."""
    staged = stage_logs(logs)
    profile = ServiceProfile(staged, {"_p95": opts.quantile}, live=opts.live)
    framed = _rolled(staged, opts, profile)
    table = profile.table.select("_svc", "_p95")
    return join_small(
        framed,
        table,
        framed["service_name"].eqNullSafe(table["_svc"]),
        "left",
        profile.services,
        opts.max_broadcast_rows,
    ).drop("_svc")


def _anomaly(opts: EnrichOptions):
    return rules.cost_anomaly("estimated_cost_usd", "_roll_mean", "_roll_std", opts.sigma)


def enrich_logs(logs: DataFrame, opts: EnrichOptions = DEFAULTS) -> DataFrame:
    """The sixteen-column enriched relation, one row per request."""
    base = _enriched_internal(logs, opts)
    flags = base.select(
        *STAGED_COLUMNS,
        "_p95",
        "_roll_mean",
        "_roll_std",
        "_roll_sum",
        is_server_error().alias("is_server_error"),
        rules.latency_tail("response_ms", "_p95").alias("is_latency_tail"),
        _anomaly(opts).alias("is_cost_anomaly"),
    )
    out = flags.select(
        *STAGED_COLUMNS,
        half_away("_p95", 2).alias("service_p95_ms"),
        rules.wasted_cost().alias("wasted_cost_usd"),
        rules.cost_per_1k().alias("cost_per_1k_req_usd"),
        rules.rolling_unit_cost("_roll_sum", opts.frame).alias("rolling_unit_cost_per_1k_req_usd"),
        is_error().alias("is_error"),
        "is_server_error",
        "is_latency_tail",
        rules.z_score("estimated_cost_usd", "_roll_mean", "_roll_std").alias("cost_z_score"),
        "is_cost_anomaly",
        rules.health("is_cost_anomaly", "is_server_error", "is_latency_tail").alias("service_health_status"),
    )
    return out.select(*ENRICHED_COLUMNS)


def enrich_logs_basic(logs: DataFrame, opts: EnrichOptions = DEFAULTS) -> DataFrame:
    """The ten-column enriched view: percentile, tail flag, z-score and anomaly flag."""
    return enrich_logs(logs, opts).select(*ENRICHED_BASIC_COLUMNS)


def error_flags(logs: DataFrame) -> DataFrame:
    """Staged columns with ``is_error`` (status >= 400) and ``is_server_error`` (status >= 500)."""
    return stage_logs(logs).select(*STAGED_COLUMNS, is_error().alias("is_error"), is_server_error().alias("is_server_error"))


def wasted_cost(logs: DataFrame) -> DataFrame:
    """Staged columns with ``wasted_cost_usd``: the cost of server-side failures."""
    return stage_logs(logs).select(*STAGED_COLUMNS, rules.wasted_cost().alias("wasted_cost_usd"))


def cost_per_1k(logs: DataFrame) -> DataFrame:
    """Staged columns with ``cost_per_1k_req_usd``."""
    return stage_logs(logs).select(*STAGED_COLUMNS, rules.cost_per_1k().alias("cost_per_1k_req_usd"))


def service_p95(logs: DataFrame, opts: EnrichOptions = DEFAULTS) -> DataFrame:
    """Staged columns with the service's exact 95th-percentile latency, 2 places."""
    return service_percentile(stage_logs(logs), 0.95, "service_p95_ms", opts.max_broadcast_rows)


def service_p99(logs: DataFrame, opts: EnrichOptions = DEFAULTS) -> DataFrame:
    """Staged columns with the service's exact 99th-percentile latency, 2 places."""
    return service_percentile(stage_logs(logs), 0.99, "service_p99_ms", opts.max_broadcast_rows)


def latency_tail(logs: DataFrame, opts: EnrichOptions = DEFAULTS) -> DataFrame:
    """Staged columns, the rounded percentile and the strict tail flag against the unrounded one."""
    joined, _ = attach_service_percentile(stage_logs(logs), opts.quantile, "_p95", opts.max_broadcast_rows)
    return joined.select(
        *STAGED_COLUMNS,
        half_away("_p95", 2).alias("service_p95_ms"),
        rules.latency_tail("response_ms", "_p95").alias("is_latency_tail"),
    )


def _rolling_only(logs: DataFrame, opts: EnrichOptions) -> DataFrame:
    return _rolled(stage_logs(logs), opts)


def rolling_cost_mean(logs: DataFrame, opts: EnrichOptions = DEFAULTS) -> DataFrame:
    """Staged columns with the unrounded mean cost of the service's last ``frame`` requests."""
    return _rolling_only(logs, opts).select(*STAGED_COLUMNS, F.col("_roll_mean").alias("rolling_cost_mean"))


def rolling_cost_std(logs: DataFrame, opts: EnrichOptions = DEFAULTS) -> DataFrame:
    """Staged columns with the unrounded sample deviation of the same frame."""
    return _rolling_only(logs, opts).select(*STAGED_COLUMNS, F.col("_roll_std").alias("rolling_cost_std"))


def rolling_unit_cost(logs: DataFrame, opts: EnrichOptions = DEFAULTS) -> DataFrame:
    """Staged columns with the rolling unit cost per 1,000 requests."""
    return _rolling_only(logs, opts).select(
        *STAGED_COLUMNS,
        rules.rolling_unit_cost("_roll_sum", opts.frame).alias("rolling_unit_cost_per_1k_req_usd"),
    )


def cost_z_score(logs: DataFrame, opts: EnrichOptions = DEFAULTS) -> DataFrame:
    """Staged columns with the rolling cost z-score, 2 places."""
    return _rolling_only(logs, opts).select(
        *STAGED_COLUMNS, rules.z_score("estimated_cost_usd", "_roll_mean", "_roll_std").alias("cost_z_score")
    )


def cost_anomaly_flag(logs: DataFrame, opts: EnrichOptions = DEFAULTS) -> DataFrame:
    """Staged columns with the upper-tail rolling cost anomaly flag."""
    return _rolling_only(logs, opts).select(*STAGED_COLUMNS, _anomaly(opts).alias("is_cost_anomaly"))


def health_status(logs: DataFrame, opts: EnrichOptions = DEFAULTS) -> DataFrame:
    """Staged columns, the three flags and the request's health label."""
    base = _enriched_internal(logs, opts)
    flags = base.select(
        *STAGED_COLUMNS,
        is_server_error().alias("is_server_error"),
        rules.latency_tail("response_ms", "_p95").alias("is_latency_tail"),
        _anomaly(opts).alias("is_cost_anomaly"),
    )
    return flags.select(
        "*", rules.health("is_cost_anomaly", "is_server_error", "is_latency_tail").alias("service_health_status")
    )


# DuckDB SQL over a view named ``raw_logs``, stating what the
# operators above return with a plain per-service window, and tests compare the
# distributed plans with it.  Rounding first fixes the value to 9 decimals and then
# rounds half away from zero, as ``half_away`` does.
ENRICHED_REQUESTS_SQL = """
WITH s AS (
  SELECT timestamp, service_name, log_level, http_status, response_ms, estimated_cost_usd FROM raw_logs
), p AS (
  SELECT service_name, quantile_cont(response_ms, 0.95) AS p95 FROM s GROUP BY service_name
), r AS (
  SELECT s.*,
         avg(estimated_cost_usd) OVER w AS roll_mean,
         stddev_samp(estimated_cost_usd) OVER w AS roll_std,
         sum(estimated_cost_usd) OVER w AS roll_sum
  FROM s
  WINDOW w AS (
    PARTITION BY service_name
    ORDER BY timestamp ASC NULLS LAST, estimated_cost_usd ASC NULLS LAST, response_ms ASC NULLS LAST,
             http_status ASC NULLS LAST, log_level ASC NULLS LAST
    ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
), f AS (
  SELECT r.*, p.p95,
         r.http_status >= 500 AS is_server_error,
         r.response_ms > p.p95 AS is_latency_tail,
         CASE WHEN r.estimated_cost_usd IS NULL THEN NULL
              ELSE coalesce(r.roll_std > 0 AND r.estimated_cost_usd > r.roll_mean + 3 * r.roll_std, false) END
           AS is_cost_anomaly
  FROM r LEFT JOIN p ON r.service_name IS NOT DISTINCT FROM p.service_name
)
SELECT timestamp, service_name, log_level, http_status, response_ms,
       CAST(round(CAST(p95 AS DECIMAL(38, 9)), 2) AS DOUBLE) AS service_p95_ms,
       estimated_cost_usd,
       CASE WHEN http_status >= 500 THEN CAST(round(CAST(estimated_cost_usd AS DECIMAL(38, 9)), 6) AS DOUBLE)
            ELSE 0.0 END AS wasted_cost_usd,
       CAST(round(CAST(estimated_cost_usd * 1000 AS DECIMAL(38, 9)), 4) AS DOUBLE) AS cost_per_1k_req_usd,
       CAST(round(CAST(roll_sum / 50 * 1000 AS DECIMAL(38, 9)), 4) AS DOUBLE) AS rolling_unit_cost_per_1k_req_usd,
       http_status >= 400 AS is_error,
       is_server_error,
       is_latency_tail,
       CAST(round(CAST((estimated_cost_usd - roll_mean) / nullif(roll_std, 0) AS DECIMAL(38, 9)), 2) AS DOUBLE)
         AS cost_z_score,
       is_cost_anomaly,
       CASE WHEN is_cost_anomaly AND is_server_error THEN 'CRITICAL'
            WHEN is_cost_anomaly OR is_latency_tail THEN 'WARNING'
            ELSE 'HEALTHY' END AS service_health_status
FROM f
"""

ROLLING_COST_STATS_SQL = """
SELECT timestamp, service_name, log_level, http_status, response_ms, estimated_cost_usd,
       avg(estimated_cost_usd) OVER w AS rolling_cost_mean,
       stddev_samp(estimated_cost_usd) OVER w AS rolling_cost_std,
       CAST(round(CAST(sum(estimated_cost_usd) OVER w / 50 * 1000 AS DECIMAL(38, 9)), 4) AS DOUBLE)
         AS rolling_unit_cost_per_1k_req_usd
FROM raw_logs
WINDOW w AS (
  PARTITION BY service_name
  ORDER BY timestamp ASC NULLS LAST, estimated_cost_usd ASC NULLS LAST, response_ms ASC NULLS LAST,
           http_status ASC NULLS LAST, log_level ASC NULLS LAST
  ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
"""

SERVICE_PERCENTILES_SQL = """
WITH p AS (
  SELECT service_name, quantile_cont(response_ms, 0.95) AS p95, quantile_cont(response_ms, 0.99) AS p99
  FROM raw_logs GROUP BY service_name
)
SELECT r.timestamp, r.service_name, r.log_level, r.http_status, r.response_ms, r.estimated_cost_usd,
       CAST(round(CAST(p.p95 AS DECIMAL(38, 9)), 2) AS DOUBLE) AS service_p95_ms,
       CAST(round(CAST(p.p99 AS DECIMAL(38, 9)), 2) AS DOUBLE) AS service_p99_ms,
       r.response_ms > p.p95 AS is_latency_tail
FROM raw_logs r LEFT JOIN p ON r.service_name IS NOT DISTINCT FROM p.service_name
"""
