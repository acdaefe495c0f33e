"""Streaming ingest of wire messages into the log table.

Each micro-batch is decoded and validated once; valid events are appended to the
log table, rejected deliveries go to a quarantine folder with their text and a
reason.  The log table is shared with batch loads, so the stream writes it with
``foreachBatch`` rather than the file sink, whose metadata log would hide files
added by other writers.

``foreachBatch`` is at-least-once: after a driver restart Spark re-runs the last
batch whose commit was not logged.  Each batch is therefore published in steps
that can all be repeated:

1. the batch's valid rows are written to a staging folder under the checkpoint,
   named by batch id (skipped when that write already completed); before that,
   its rejected deliveries and its per-service metrics overwrite the batch's own
   folders;
2. the staged Parquet files are renamed into the table's folder under names
   derived from the batch id, skipping files already moved;
3. a marker for the batch is written, and a batch with a marker is skipped.

A restart after a failure at any step completes the batch without duplicating
or losing rows.  Task and executor failures are retried inside each write job.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendscope.sources.changes import ensure_table
from spendscope.sources.files import exists, move_files, table_location, touch
from spendscope.sources.logs import conform_logs
from spendscope.sources.tables import ensure_log_table
from spendscope.sources.wire import decode_log_events, valid_log_events
from spendscope.streaming.metrics import record_batch_metrics


REJECTED_SCHEMA = "delivery_id bigint, value string, reason string, arrived_at timestamp_ntz"


def ingest_batch(
    batch: DataFrame,
    batch_id: int,
    table: str,
    checkpoint: str,
    rejected_path: str | None = None,
    metrics_path: str | None = None,
    rejected_table: str | None = None,
) -> None:
    """Publish one micro-batch of wire messages into ``table``; safe to repeat for the same batch."""
    spark = batch.sparkSession
    root = checkpoint.rstrip("/")
    marker = f"{root}/sink-commits/{batch_id}"
    if exists(spark, marker):
        return
    staged, staged_rejected = f"{root}/sink-staging/{batch_id}", f"{root}/sink-staging/{batch_id}-rejected"
    if not exists(spark, f"{staged}/_SUCCESS"):
        decoded = decode_log_events(batch, "value", ("delivery_id", "arrived_at")).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rejected = decoded.where(~F.col("is_valid")).select("delivery_id", "value", "reason", "arrived_at")
            if rejected_path:
                rejected.drop("arrived_at").write.mode("overwrite").parquet(f"{rejected_path.rstrip('/')}/batch_id={batch_id}")
            if rejected_table:
                rejected.write.mode("overwrite").parquet(staged_rejected)
            valid = conform_logs(valid_log_events(decoded))
            if metrics_path:
                record_batch_metrics(valid, batch_id, metrics_path)
            valid.write.mode("overwrite").parquet(staged)
        finally:
            decoded.unpersist()
    name = f"ingest-{batch_id:012d}"
    move_files(spark, staged, table_location(spark, table), name)
    if rejected_table:
        move_files(spark, staged_rejected, table_location(spark, rejected_table), name)
        spark.catalog.refreshTable(rejected_table)
    touch(spark, marker)
    spark.catalog.refreshTable(table)


def ingest_log_stream(
    stream: DataFrame,
    table: str,
    checkpoint: str,
    rejected_path: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    query_name: str | None = None,
    metrics_path: str | None = None,
    rejected_table: str | None = None,
) -> StreamingQuery:
    """Start the ingest of a message stream into ``table``; returns the running query.

    The table is created when absent, keeping existing rows.  With
    ``available_now`` the query consumes everything available, commits the last
    partial batch and stops; otherwise it runs on ``processing_time`` triggers
    until stopped.  With ``metrics_path`` it keeps live per-service metrics of what it
    appended, which :func:`spendscope.streaming.metrics.read_ingest_metrics` reports.
    Rejected deliveries go to the folder ``rejected_path``, and to ``rejected_table`` with their
    time of arrival, from where :func:`spendscope.plans.upkeep.recover_rejected_events` can
    recover some.
    """
    spark = stream.sparkSession
    ensure_log_table(spark, table)
    if rejected_table:
        ensure_table(spark, rejected_table, spark.createDataFrame([], REJECTED_SCHEMA))

    def run(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, batch_id, table, checkpoint, rejected_path, metrics_path, rejected_table)

    writer = stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def drain(query: StreamingQuery) -> None:
    """Let a running ingest finish what is available, commit it, and stop."""
    query.processAllAvailable()
    query.stop()
