"""Outages, runs of consecutive server errors of one service, and incidents, outages that overlap.

Runs are found by a segmented scan.  The service order is cut into chunks of bounded size, so a
hot service is many tasks.  Each chunk finds the runs inside it.  Only a run that touches a border
of its chunk can go on in the next one; those few pieces, at most two per chunk, are joined in a
second pass over a small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendscope.functions import rules
from spendscope.functions.clock import time_bucket
from spendscope.functions.codes import is_server_error
from spendscope.functions.numeric import half_away
from spendscope.operators.profile import ServiceProfile
from spendscope.operators.rolling import DEFAULT_CHUNK_ROWS, in_chunks, service_order
from spendscope.operators.sizing import materialize
from spendscope.operators.staging import stage_logs


def _chunk_runs(chunked: DataFrame) -> DataFrame:
    """Per (service, chunk): its first timestamp, and its runs of failures with what follows each.

    ``run`` counts the successes before a run in its chunk, so runs are in order by it.
    """
    order = Window.partitionBy("service_name", "_chunk").orderBy(*service_order())
    scanned = chunked.select(
        "service_name",
        "_chunk",
        "timestamp",
        F.coalesce(is_server_error(), F.lit(False)).alias("failed"),
        rules.wasted_cost().alias("wasted"),
        F.lead("timestamp").over(order).alias("next_at"),
        F.sum(F.when(is_server_error(), 0).otherwise(1)).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("run"),
        F.row_number().over(order).alias("place"),
    )
    return scanned.where(F.col("failed") | (F.col("place") == 1)).groupBy("service_name", "_chunk", "run").agg(
        F.min(F.when(F.col("place") == 1, F.col("timestamp"))).alias("chunk_start"),
        F.count_if("failed").alias("failures"),
        F.min(F.when(F.col("failed"), F.col("timestamp"))).alias("started_at"),
        F.max(F.when(F.col("failed"), F.col("timestamp"))).alias("last_failure_at"),
        F.max(F.when(F.col("failed"), F.col("next_at"))).alias("recovered_at"),
        F.bool_or(F.col("failed") & (F.col("place") == 1)).alias("opens"),
        F.bool_or(F.col("failed") & F.col("next_at").isNull()).alias("closes"),
        F.sum(F.when(F.col("failed"), F.col("wasted"))).alias("wasted"),
    )


def service_outages(logs: DataFrame, min_failures: int = 3, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """One row per outage: a run of at least ``min_failures`` server errors that no success interrupts.

    ``outage_number`` counts a service's outages from 1, ``recovered_at`` is when its next request
    came (NULL while there is none), and ``wasted_cost_usd`` is what the failed requests cost (NULL
    when no cost is known).  Requests without a timestamp have no place in time and are left out; an
    unknown status is no failure.
    """
    timed = stage_logs(logs).where(F.col("timestamp").isNotNull())
    profile = ServiceProfile(timed)
    chunked = in_chunks(timed, profile, chunk_rows) if profile.max_rows > chunk_rows else timed.withColumn("_chunk", F.lit(0).cast("bigint"))
    runs = materialize(_chunk_runs(chunked))

    # One row per chunk: where it stands among its service's chunks, and when the next one begins.
    by_chunk = Window.partitionBy("service_name").orderBy("_chunk")
    chunks = runs.where(F.col("chunk_start").isNotNull()).select(
        F.col("service_name").alias("_service"), F.col("_chunk").alias("_at"), F.row_number().over(by_chunk).alias("number"), F.lead("chunk_start").over(by_chunk).alias("next_start")
    )
    touching = runs.where((F.col("failures") > 0) & (F.col("opens") | F.col("closes")))
    pieces = touching.join(chunks, F.col("service_name").eqNullSafe(F.col("_service")) & (F.col("_chunk") == F.col("_at"))).drop("_service", "_at")
    in_order = Window.partitionBy("service_name").orderBy("number", "run")
    goes_on = F.col("opens") & F.lag("closes").over(in_order) & (F.lag("number").over(in_order) == F.col("number") - 1)
    joined = pieces.withColumn("goes_on", F.coalesce(goes_on, F.lit(False))).withColumn("outage", F.sum(F.when(F.col("goes_on"), 0).otherwise(1)).over(in_order))
    last = F.max(F.struct("number", "run", F.when(F.col("closes"), F.col("next_start")).otherwise(F.col("recovered_at")).alias("recovered_at")))
    first = F.min(F.struct("_chunk", "run"))
    columns = ["service_name", "_chunk", "run", "started_at", "last_failure_at", "recovered_at", "failures", "wasted"]
    across = joined.groupBy("service_name", "outage").agg(
        first.alias("first"), F.min("started_at").alias("started_at"), F.max("last_failure_at").alias("last_failure_at"), last.alias("last"), F.sum("failures").alias("failures"), F.sum("wasted").alias("wasted")
    ).select("*", "first.*", "last.recovered_at").select(columns)
    inside = runs.where(~F.col("opens") & ~F.col("closes")).select(columns)
    outages = inside.unionByName(across).where(F.col("failures") >= min_failures)

    # Numbers go on from chunk to chunk, so that counting them needs no task with all of a service.
    counts = outages.groupBy(F.col("service_name").alias("_service"), F.col("_chunk").alias("_at")).agg(F.count(F.lit(1)).alias("own"))
    earlier = Window.partitionBy("_service").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("_service", "_at", F.coalesce(F.sum("own").over(earlier), F.lit(0)).alias("before"))
    numbered = outages.join(before, F.col("service_name").eqNullSafe(F.col("_service")) & (F.col("_chunk") == F.col("_at")))
    place = F.row_number().over(Window.partitionBy("service_name", "_chunk").orderBy("run"))
    return numbered.select(
        "service_name",
        (F.col("before") + place).cast("bigint").alias("outage_number"),
        "started_at",
        "last_failure_at",
        "recovered_at",
        F.col("failures").alias("failed_requests"),
        half_away("wasted", 6).alias("wasted_cost_usd"),
    )


def incident_timeline(outages: DataFrame) -> DataFrame:
    """One row per incident: outages of any services that share a moment, directly or through others.

    An outage opens an incident when all that started before it have ended.  The latest end so far
    is carried from hour to hour, so that no task sees more than the outages of one hour.
    ``first_service`` is the one whose outage started first; of several, the first by name.
    """
    dated = materialize(outages.withColumn("hour", time_bucket("started_at", "hour")))
    name_order = [F.col("started_at"), F.col("service_name").asc_nulls_last(), F.col("outage_number")]
    before_hour = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = dated.groupBy("hour").agg(F.max("last_failure_at").alias("hour_end"))
    carried = hours.select("hour", F.max("hour_end").over(before_hour).alias("carried"))
    in_hour = Window.partitionBy("hour").orderBy(*name_order)
    latest = F.greatest("carried", F.max("last_failure_at").over(in_hour.rowsBetween(Window.unboundedPreceding, -1)))
    opened = materialize(dated.join(carried, "hour").withColumn("opens", F.coalesce(F.col("started_at") > latest, F.lit(True))))
    openings = opened.groupBy("hour").agg(F.count_if("opens").alias("openings"))
    so_far = openings.select("hour", F.coalesce(F.sum("openings").over(before_hour), F.lit(0)).alias("so_far"))
    own = F.sum(F.col("opens").cast("int")).over(in_hour.rowsBetween(Window.unboundedPreceding, 0))
    numbered = opened.join(so_far, "hour").withColumn("incident", F.col("so_far") + own)
    first = F.min(F.struct("started_at", F.col("service_name").isNull().alias("unnamed"), "service_name"))
    return numbered.groupBy("incident").agg(
        F.min("started_at").alias("started_at"),
        F.max("last_failure_at").alias("ended_at"),
        first["service_name"].alias("first_service"),
        (F.count_distinct("service_name") + F.max(F.col("service_name").isNull().cast("int"))).alias("service_count"),
        F.count(F.lit(1)).alias("outage_count"),
        F.sum("failed_requests").alias("failed_requests"),
        half_away(F.sum("wasted_cost_usd"), 6).alias("wasted_cost_usd"),
    ).drop("incident")


# DuckDB SQL over ``raw_logs``: outages of at least three failures, with one window per service.
SERVICE_OUTAGES_SQL = """
WITH o AS (
  SELECT *, row_number() OVER w AS n, lead(timestamp) OVER w AS next_at,
         sum(CASE WHEN http_status >= 500 THEN 0 ELSE 1 END) OVER (w ROWS UNBOUNDED PRECEDING) AS run
  FROM raw_logs WHERE timestamp IS NOT NULL
  WINDOW w AS (
    PARTITION BY service_name
    ORDER BY timestamp, estimated_cost_usd ASC NULLS LAST, response_ms ASC NULLS LAST,
             http_status ASC NULLS LAST, log_level ASC NULLS LAST)
), r AS (
  SELECT service_name, run, min(timestamp) AS started_at, max(timestamp) AS last_failure_at,
         max(n) AS last_n, count(*) AS failed_requests,
         sum(CAST(round(CAST(estimated_cost_usd AS DECIMAL(38, 9)), 6) AS DOUBLE)) AS wasted
  FROM o WHERE http_status >= 500 GROUP BY service_name, run HAVING count(*) >= 3
)
SELECT r.service_name, row_number() OVER (PARTITION BY r.service_name ORDER BY run) AS outage_number,
       started_at, last_failure_at, o.next_at AS recovered_at, failed_requests,
       CAST(round(CAST(wasted AS DECIMAL(38, 9)), 6) AS DOUBLE) AS wasted_cost_usd
FROM r JOIN (SELECT service_name, n, next_at FROM o) o
  ON r.service_name IS NOT DISTINCT FROM o.service_name AND r.last_n = o.n
"""
