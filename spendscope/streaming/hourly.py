"""The hourly cost and latency series, kept current while log events stream in.

Open hours are state of a native streaming aggregation; each micro-batch writes the hours that it
changed.  A watermark closes an hour, and drops its state, once only late events can still reach
it.  An event is late when it arrived more than ``max_delay`` after its own time.  Late events are
counted apart, by the time they arrived, so none of them meets a closed hour or gets lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendscope.functions.clock import time_bucket, wall_microseconds
from spendscope.functions.numeric import half_away, safe_div
from spendscope.sources.wire import decode_log_events

KEYS = ["service_name", "hour_start", "late", "clock"]
SUMS = ["requests", "latency_count", "latency_sum", "cost_count", "cost_sum"]


def hourly_state(stream: DataFrame, max_delay: str = "6 hours", disorder: str = "1 hour") -> DataFrame:
    """Running sums of valid events per service, hour, and whether they were late.

    ``disorder`` is how much later than others an event may be read although it arrived before them.
    """
    valid = decode_log_events(stream, "value", ("delivery_id", "arrived_at")).where("is_valid")
    at = F.when(F.col("timestamp_absent"), F.col("arrived_at")).otherwise(F.col("timestamp"))
    late = F.coalesce(F.col("arrived_at") > at + F.expr(f"INTERVAL {max_delay}"), F.lit(False))
    # An event that is not late counts in its own hour, one that is in the hour it arrived in.
    own = F.when(late, F.col("arrived_at")).otherwise(F.least(at, F.col("arrived_at")))
    timed = valid.select(
        "service_name", "response_ms", "estimated_cost_usd", time_bucket(at, "hour").alias("hour_start"), late.alias("late"), F.timestamp_micros(wall_microseconds(own)).alias("own")
    )
    patience = f"{max_delay} {disorder}"
    return timed.withWatermark("own", patience).groupBy("service_name", "hour_start", "late", F.window("own", "1 hour").alias("clock")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count("response_ms").alias("latency_count"),
        F.sum("response_ms").alias("latency_sum"),
        F.count("estimated_cost_usd").alias("cost_count"),
        F.sum("estimated_cost_usd").alias("cost_sum"),
    )


def stream_hourly_series(stream: DataFrame, path: str, checkpoint: str, max_delay: str = "6 hours", disorder: str = "1 hour", available_now: bool = True) -> StreamingQuery:
    """Start the series over a stream of messages; ``path`` holds what each micro-batch changed.

    A repeated batch overwrites its own folder, so stops and restarts don't count anything twice.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        changed = batch.withColumn("clock", F.unix_seconds(F.col("clock")["start"]))
        changed.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")

    writer = hourly_state(stream, max_delay, disorder).writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_hourly_series(spark: SparkSession, path: str) -> DataFrame:
    """The series as of the last micro-batch: per service and hour, what came in time and what came late."""
    latest = spark.read.parquet(path).groupBy(*KEYS).agg(F.max_by(F.struct(*SUMS), "batch_id").alias("last")).select(*KEYS, "last.*")
    late = F.col("late")
    total = lambda which, c: F.sum(F.when(which, F.col(c)))
    counted = latest.groupBy("service_name", "hour_start").agg(
        F.coalesce(total(~late, "requests"), F.lit(0)).alias("total_requests"),
        half_away(total(~late, "cost_sum"), 6).alias("total_cost_usd"),
        half_away(safe_div(total(~late, "latency_sum"), total(~late, "latency_count").cast("double")), 2).alias("avg_latency_ms"),
        F.coalesce(total(late, "requests"), F.lit(0)).alias("late_requests"),
        half_away(total(late, "cost_sum"), 6).alias("late_cost_usd"),
    )
    return counted
