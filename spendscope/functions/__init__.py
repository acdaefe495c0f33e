"""Column-level building blocks: each function returns a Spark Column."""

from spendscope.functions.numeric import half_away, safe_div
from spendscope.functions.codes import (
    derived_log_level,
    estimated_cost,
    is_error,
    is_server_error,
    is_client_error,
)

__all__ = [
    "half_away",
    "safe_div",
    "derived_log_level",
    "estimated_cost",
    "is_error",
    "is_server_error",
    "is_client_error",
]
