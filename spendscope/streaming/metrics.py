"""Per-service request count, mean latency and total cost, kept current on a stream.

A native streaming aggregation: each micro-batch is partially aggregated per
service before the shuffle and merged into the state store, which lives in the
checkpoint, so a restart continues without double counting.  The sink receives
the complete (small, per-service) state after every batch and publishes it as a
new snapshot, which makes re-running a batch harmless and never leaves a reader
without one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendscope.functions.codes import is_client_error, is_server_error
from spendscope.functions.numeric import half_away, safe_div
from spendscope.streaming.snapshots import SnapshotWriter, read_snapshot

STATE_COLUMNS = ["service_name", "total_requests", "latency_sum", "latency_count", "cost_sum", "cost_count"]


def service_metric_state(events: DataFrame) -> DataFrame:
    """Running per-service sums of a stream of valid events (mergeable, unrounded)."""
    return events.groupBy("service_name").agg(
        F.count(F.lit(1)).alias("total_requests"),
        F.sum("response_ms").alias("latency_sum"),
        F.count("response_ms").alias("latency_count"),
        F.sum("estimated_cost_usd").alias("cost_sum"),
        F.count("estimated_cost_usd").alias("cost_count"),
    )


def metrics_from_state(state: DataFrame) -> DataFrame:
    """Published metrics from the running sums, most expensive service first."""
    return state.select(
        "service_name",
        F.col("total_requests").cast("bigint").alias("total_requests"),
        half_away(safe_div(F.col("latency_sum"), F.col("latency_count").cast("double")), 2).alias("avg_latency_ms"),
        half_away(F.when(F.col("cost_count") > 0, F.col("cost_sum")), 6).alias("total_cost_usd"),
    ).orderBy(F.col("total_cost_usd").desc_nulls_last(), F.col("service_name").asc_nulls_last())


def record_batch_metrics(events: DataFrame, batch_id: int, metrics_path: str) -> None:
    """Write one micro-batch's per-service sums to a folder of its own, so that repeating the batch changes nothing."""
    service_metric_state(events).select(*STATE_COLUMNS).write.mode("overwrite").parquet(
        f"{metrics_path.rstrip('/')}/batch_id={batch_id}"
    )


def read_ingest_metrics(spark: SparkSession, metrics_path: str) -> DataFrame:
    """Live per-service metrics of everything that an ingest has appended, from its recorded batches."""
    batches = spark.read.parquet(metrics_path)
    return metrics_from_state(batches.groupBy("service_name").agg(*[F.sum(c).alias(c) for c in STATE_COLUMNS[1:]]))


def stream_service_metrics(events: DataFrame, snapshot_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the live metrics query; after each batch ``snapshot_path`` holds the current sums."""

    snapshots = SnapshotWriter(snapshot_path)

    def publish(batch: DataFrame, batch_id: int) -> None:
        snapshots.publish(batch.select(*STATE_COLUMNS))

    writer = (
        service_metric_state(events)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_service_metrics(spark: SparkSession, snapshot_path: str) -> DataFrame:
    """The current live metrics from a snapshot written by :func:`stream_service_metrics`."""
    return metrics_from_state(read_snapshot(spark, snapshot_path))


TRIAGE_COLUMNS = ["service_name", "total_requests", "client_errors", "server_errors"]


def error_triage_state(events: DataFrame) -> DataFrame:
    """Running per-service request, 4xx and 5xx counts of a stream of valid events."""
    return events.groupBy("service_name").agg(
        F.count(F.lit(1)).alias("total_requests"),
        F.count_if(is_client_error()).alias("client_errors"),
        F.count_if(is_server_error()).alias("server_errors"),
    )


def triage_from_state(state: DataFrame) -> DataFrame:
    """Published error triage from the running counts."""
    total = F.col("total_requests").cast("double")
    return state.select(
        "service_name",
        F.col("total_requests").cast("bigint").alias("total_requests"),
        F.col("client_errors").cast("bigint").alias("client_errors"),
        F.col("server_errors").cast("bigint").alias("server_errors"),
        half_away(safe_div(F.lit(100.0) * F.col("client_errors"), total), 2).alias("client_error_rate_pct"),
        half_away(safe_div(F.lit(100.0) * F.col("server_errors"), total), 2).alias("server_error_rate_pct"),
    )


def stream_error_triage(events: DataFrame, snapshot_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the live error triage; after each batch ``snapshot_path`` holds the current counts."""

    snapshots = SnapshotWriter(snapshot_path)

    def publish(batch: DataFrame, batch_id: int) -> None:
        snapshots.publish(batch.select(*TRIAGE_COLUMNS))

    writer = (
        error_triage_state(events)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_error_triage(spark: SparkSession, snapshot_path: str) -> DataFrame:
    """The current live error triage from a snapshot written by :func:`stream_error_triage`."""
    return triage_from_state(read_snapshot(spark, snapshot_path))
