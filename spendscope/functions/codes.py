"""Status-code rules and the producer's cost model, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendscope.functions.numeric import half_away

# Level a live producer logs for a status; any other status, NULL included, is INFO.
STATUS_LEVELS = {400: "WARN", 404: "WARN", 500: "ERROR", 503: "CRITICAL"}

# Producer cost rates in USD per unit of CPU percent, memory percent and millisecond.
CPU_RATE = 0.000005
MEMORY_RATE = 0.000002
LATENCY_RATE = 0.000001


def derived_log_level(status: Column | str = "http_status") -> Column:
    """The level a live producer assigns to an HTTP status."""
    s = F.col(status) if isinstance(status, str) else status
    expr = None
    for code, level in STATUS_LEVELS.items():
        expr = F.when(s == code, F.lit(level)) if expr is None else expr.when(s == code, F.lit(level))
    return expr.otherwise(F.lit("INFO"))


def estimated_cost(
    cpu: Column | str = "cpu_utilization",
    memory: Column | str = "memory_utilization",
    latency: Column | str = "response_ms",
    cpu_rate: float = CPU_RATE,
    memory_rate: float = MEMORY_RATE,
    latency_rate: float = LATENCY_RATE,
) -> Column:
    """Producer cost estimate, rounded half away from zero to 6 places; NULL if any input is NULL."""
    c = F.col(cpu) if isinstance(cpu, str) else cpu
    m = F.col(memory) if isinstance(memory, str) else memory
    ms = F.col(latency) if isinstance(latency, str) else latency
    return half_away(c * F.lit(cpu_rate) + m * F.lit(memory_rate) + ms * F.lit(latency_rate), 6)


def is_error(status: Column | str = "http_status") -> Column:
    """Status 400 or higher (server errors included); NULL for a NULL status."""
    s = F.col(status) if isinstance(status, str) else status
    return s >= 400


def is_server_error(status: Column | str = "http_status") -> Column:
    """Status 500 or higher; NULL for a NULL status."""
    s = F.col(status) if isinstance(status, str) else status
    return s >= 500


def is_client_error(status: Column | str = "http_status") -> Column:
    """Status from 400 to 499; NULL for a NULL status."""
    s = F.col(status) if isinstance(status, str) else status
    return (s >= 400) & (s < 500)
