"""Streaming sources of wire messages and their decoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.functions.clock import utc_now
from spendscope.schema import WIRE_SCHEMA
from spendscope.sources.wire import decode_log_events


def read_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """An unbounded stream of wire messages landing as files under ``path``.

    ``fmt="parquet"`` reads files in the wire schema (``delivery_id, arrived_at,
    value``); ``fmt="text"`` reads one message per line, with no delivery id.
    ``max_files_per_trigger`` bounds each micro-batch.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if fmt == "text":
        return reader.text(path).select(
            F.lit(None).cast("bigint").alias("delivery_id"),
            F.lit(None).cast("timestamp_ntz").alias("arrived_at"),
            F.col("value"),
        )
    return reader.schema(WIRE_SCHEMA).parquet(path)


def valid_stream_events(stream: DataFrame) -> DataFrame:
    """Valid events of a message stream, keeping ``delivery_id``; an absent timestamp takes processing time."""
    decoded = decode_log_events(stream, "value", ("delivery_id",))
    now = utc_now(stream.sparkSession)
    ts = F.when(F.col("timestamp_absent"), now).otherwise(F.col("timestamp"))
    return decoded.where(F.col("is_valid")).select(
        "delivery_id",
        ts.alias("timestamp"),
        "service_name",
        "log_level",
        "http_status",
        "response_ms",
        "cpu_utilization",
        "memory_utilization",
        "estimated_cost_usd",
    )
