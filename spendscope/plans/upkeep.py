"""Upkeep of the log table: repeats, rejected deliveries, retention and final records.

Each job rewrites tables in one step (:mod:`spendscope.sources.changes`), so readers see a table
before or after it, never between, and a job that failed can simply run again.  ``journal`` is a
folder kept for the log table's upkeep.  Streams that write to a table must be stopped meanwhile.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.functions import rules
from spendscope.functions.codes import is_server_error
from spendscope.functions.numeric import half_away, safe_div
from spendscope.operators.sizing import materialize
from spendscope.schema import LOG_COLUMNS
from spendscope.sources.changes import change_tables, ensure_table, finish_changes
from spendscope.sources.logs import conform_logs
from spendscope.sources.tables import ensure_log_table
from spendscope.sources.wire import INVALID_TIMESTAMP, decode_log_events


def _computed(df: DataFrame) -> DataFrame:
    """``df`` with its rows computed now, before the tables it reads change."""
    known = materialize(df)
    known.count()
    return known


def remove_repeated_writes(spark: SparkSession, table: str, removed_table: str, journal: str) -> DataFrame:
    """Keep each distinct row of the log table once, and report what the others overstated.

    Returns ``removed_requests`` and ``overstated_cost_usd`` per service that had repeats.  The rows
    taken out are added to ``removed_table``, each distinct one with its number of ``copies``.
    """
    finish_changes(spark, journal)
    counted = materialize(conform_logs(spark.table(table)).groupBy(*LOG_COLUMNS).agg((F.count(F.lit(1)) - 1).alias("copies")))
    removed = counted.where(F.col("copies") > 0)
    report = _computed(
        removed.groupBy("service_name").agg(
            F.sum("copies").alias("removed_requests"), half_away(F.sum(F.col("estimated_cost_usd") * F.col("copies")), 6).alias("overstated_cost_usd")
        )
    )
    ensure_table(spark, removed_table, removed)
    if not report.isEmpty():
        change_tables(spark, journal, {table: counted.drop("copies")}, {removed_table: removed})
    return report


def recover_rejected_events(spark: SparkSession, quarantine: str, table: str, journal: str) -> DataFrame:
    """Move quarantined deliveries whose only fault is their timestamp to the log table, at the time they arrived.

    Returns the recovered deliveries: ``delivery_id`` and the eight log columns.  Those with
    another fault, or without a time of arrival, stay in the quarantine.
    """
    finish_changes(spark, journal)
    ensure_log_table(spark, table)
    rejected = spark.table(quarantine)
    decoded = materialize(decode_log_events(rejected.drop("reason"), "value", ("delivery_id", "arrived_at")))
    usable = (F.col("reason") == INVALID_TIMESTAMP) & F.col("arrived_at").isNotNull()
    recovered = _computed(decoded.where(usable).select("delivery_id", F.col("arrived_at").alias("timestamp"), *LOG_COLUMNS[1:]))
    if not recovered.isEmpty():
        rest = decoded.where(~F.coalesce(usable, F.lit(False))).select(rejected.columns)
        change_tables(spark, journal, {quarantine: rest}, {table: conform_logs(recovered)})
    return recovered


DAY = ["service_name", "day"]


def _daily_sums(expired: DataFrame) -> DataFrame:
    """Per service and day, sums that later ones can be added to."""
    return expired.groupBy("service_name", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(is_server_error()).alias("errors"),
        F.count("response_ms").alias("latency_count"),
        F.sum("response_ms").alias("latency_sum"),
        F.sum("estimated_cost_usd").alias("cost_sum"),
        F.sum(rules.wasted_cost()).alias("wasted_sum"),
        F.max("response_ms").alias("latency_max"),
    )


def expire_old_logs(spark: SparkSession, table: str, archive: str, rollup: str, keep_from: datetime, journal: str) -> DataFrame:
    """Move requests from before ``keep_from`` to ``archive`` and add them to the daily ``rollup``; returns all of it.

    Requests without a timestamp never expire.  Late requests of a day that has expired before are
    added to that day, so the roll-up doesn't depend on how many runs there were.
    """
    finish_changes(spark, journal)
    logs = conform_logs(spark.table(table))
    old = F.coalesce(F.col("timestamp") < F.lit(keep_from).cast("timestamp_ntz"), F.lit(False))
    expired = logs.where(old)
    ensure_log_table(spark, archive)
    ensure_table(spark, rollup, _daily_sums(expired))
    if not expired.isEmpty():
        both = spark.table(rollup).unionByName(_daily_sums(expired))
        sums = [F.sum(c).alias(c) for c in ("requests", "errors", "latency_count", "latency_sum", "cost_sum", "wasted_sum")]
        merged = both.groupBy(*DAY).agg(*sums, F.max("latency_max").alias("latency_max"))
        change_tables(spark, journal, {table: logs.where(~old), rollup: merged}, {archive: expired})
    return spark.table(rollup).select(
        *DAY,
        F.col("requests").alias("total_requests"),
        F.col("errors").alias("server_errors"),
        half_away(safe_div(F.col("latency_sum"), F.col("latency_count").cast("double")), 2).alias("avg_latency_ms"),
        half_away("latency_max", 2).alias("max_latency_ms"),
        half_away("cost_sum", 6).alias("total_cost_usd"),
        half_away("wasted_sum", 6).alias("wasted_cost_usd"),
    )


def replace_log_period(batch: DataFrame, table: str, set_aside: str, start: datetime, end: datetime, journal: str) -> DataFrame:
    """Put the requests of ``batch`` from ``start`` until before ``end`` in place of the log table's.

    All other rows of the table stay.  Those of the batch are not loaded but replace the contents of
    ``set_aside``.  Returns the requests and spend of the period before and after, per service.
    """
    spark = batch.sparkSession
    finish_changes(spark, journal)
    ensure_log_table(spark, table)
    ensure_log_table(spark, set_aside)
    limits = [F.lit(t).cast("timestamp_ntz") for t in (start, end)]
    within = F.coalesce((F.col("timestamp") >= limits[0]) & (F.col("timestamp") < limits[1]), F.lit(False))
    logs, records = conform_logs(spark.table(table)), conform_logs(batch)
    former = F.col("former")
    cost = lambda which: half_away(F.sum(F.when(which, F.col("estimated_cost_usd"))), 6)
    both = logs.where(within).withColumn("former", F.lit(True)).unionByName(records.where(within).withColumn("former", F.lit(False)))
    report = _computed(
        both.groupBy("service_name").agg(
            F.count_if(former).alias("previous_requests"), F.count_if(~former).alias("current_requests"), cost(former).alias("previous_cost_usd"), cost(~former).alias("current_cost_usd")
        )
    )
    change_tables(spark, journal, {table: logs.where(~within).unionByName(records.where(within)), set_aside: records.where(~within)}, {})
    return report
