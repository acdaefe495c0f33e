"""Declared schemas of the log relations and the order of their columns."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight-column log table, in storage order.
LOG_COLUMNS = [
    "timestamp",
    "service_name",
    "log_level",
    "http_status",
    "response_ms",
    "cpu_utilization",
    "memory_utilization",
    "estimated_cost_usd",
]

LOG_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampNTZType(), True),
        T.StructField("service_name", T.StringType(), True),
        T.StructField("log_level", T.StringType(), True),
        T.StructField("http_status", T.IntegerType(), True),
        T.StructField("response_ms", T.DoubleType(), True),
        T.StructField("cpu_utilization", T.DoubleType(), True),
        T.StructField("memory_utilization", T.DoubleType(), True),
        T.StructField("estimated_cost_usd", T.DoubleType(), True),
    ]
)

# The six columns every analytics model reads (the narrow, historical width).
STAGED_COLUMNS = [
    "timestamp",
    "service_name",
    "log_level",
    "http_status",
    "response_ms",
    "estimated_cost_usd",
]

STAGED_SCHEMA = T.StructType([f for f in LOG_SCHEMA.fields if f.name in STAGED_COLUMNS])

# One delivery of one JSON message, as the transport hands it over.
WIRE_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType(), True),
        T.StructField("arrived_at", T.TimestampNTZType(), True),
        T.StructField("value", T.StringType(), True),
    ]
)

# Columns of the 16-column enriched relation, in published order.
ENRICHED_COLUMNS = [
    "timestamp",
    "service_name",
    "log_level",
    "http_status",
    "response_ms",
    "service_p95_ms",
    "estimated_cost_usd",
    "wasted_cost_usd",
    "cost_per_1k_req_usd",
    "rolling_unit_cost_per_1k_req_usd",
    "is_error",
    "is_server_error",
    "is_latency_tail",
    "cost_z_score",
    "is_cost_anomaly",
    "service_health_status",
]

# The ten-column enriched view that saved analytics queries read.
ENRICHED_BASIC_COLUMNS = [
    "timestamp",
    "service_name",
    "log_level",
    "http_status",
    "response_ms",
    "service_p95_ms",
    "estimated_cost_usd",
    "is_latency_tail",
    "cost_z_score",
    "is_cost_anomaly",
]

ANOMALY_COLUMNS = [
    "timestamp",
    "service_name",
    "http_status",
    "estimated_cost_usd",
    "cost_z_score",
    "severity",
]

SUMMARY_COLUMNS = [
    "service_name",
    "total_requests",
    "avg_latency_ms",
    "p95_latency_ms",
    "max_latency_ms",
    "total_cost_usd",
    "wasted_cost_usd",
    "unit_cost_per_1k_req_usd",
    "server_error_rate_pct",
    "cost_anomaly_count",
    "critical_count",
]

# Allowed labels.
HEALTH_LABELS = ("HEALTHY", "WARNING", "CRITICAL")
SEVERITY_LABELS = ("WARNING", "CRITICAL")
