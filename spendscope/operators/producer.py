"""Rules of the live event producer, applied to log rows.

The stored level and cost of a log row are never recomputed by the analytics;
these operators show what a live producer would have assigned, for comparing
collectors with the producer's rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from spendscope.functions.codes import CPU_RATE, LATENCY_RATE, MEMORY_RATE, derived_log_level, estimated_cost


def derive_log_level(logs: DataFrame) -> DataFrame:
    """Each row's status and the level a live producer derives from it."""
    return logs.select("http_status", derived_log_level().alias("log_level"))


def estimate_request_cost(
    logs: DataFrame,
    cpu_rate: float = CPU_RATE,
    memory_rate: float = MEMORY_RATE,
    latency_rate: float = LATENCY_RATE,
) -> DataFrame:
    """Each row's CPU, memory and latency with the producer's cost estimate (6 places)."""
    return logs.select(
        "cpu_utilization",
        "memory_utilization",
        "response_ms",
        estimated_cost(cpu_rate=cpu_rate, memory_rate=memory_rate, latency_rate=latency_rate).alias(
            "estimated_cost_usd"
        ),
    )
