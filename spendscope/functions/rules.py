"""Per-request enrichment rules as Column expressions over named inputs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendscope.functions.codes import is_server_error
from spendscope.functions.numeric import half_away, safe_div


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def wasted_cost(status: Column | str = "http_status", cost: Column | str = "estimated_cost_usd") -> Column:
    """Cost of a request that failed on the server side, 6 places; 0.0 otherwise (NULL status too)."""
    return F.when(is_server_error(status), half_away(_c(cost), 6)).otherwise(F.lit(0.0))


def cost_per_1k(cost: Column | str = "estimated_cost_usd") -> Column:
    """The request's cost as a price per 1,000 requests, 4 places."""
    return half_away(_c(cost) * F.lit(1000.0), 4)


def rolling_unit_cost(frame_sum: Column | str, n: int) -> Column:
    """Frame cost sum over a fixed divisor ``n`` (even for shorter frames), per 1,000 requests, 4 places."""
    return half_away(_c(frame_sum) / F.lit(float(n)) * F.lit(1000.0), 4)


def z_score(cost: Column | str, mean: Column | str, std: Column | str) -> Column:
    """(cost - mean) / std to 2 places; NULL when std is NULL or 0, or cost is NULL."""
    return half_away(safe_div(_c(cost) - _c(mean), _c(std)), 2)


def cost_anomaly(cost: Column | str, mean: Column | str, std: Column | str, sigma: float = 3.0) -> Column:
    """cost > mean + sigma * std on unrounded values, upper tail only.

    False when std is NULL or 0, so a first row and a run of equal costs never
    fire; NULL when the cost is NULL.
    """
    c, m, s = _c(cost), _c(mean), _c(std)
    fired = (s > F.lit(0.0)) & (c > m + F.lit(float(sigma)) * s)
    return F.when(c.isNull(), F.lit(None).cast("boolean")).otherwise(F.coalesce(fired, F.lit(False)))


def latency_tail(latency: Column | str, percentile: Column | str) -> Column:
    """Strictly slower than the service's unrounded percentile; NULL if either is NULL."""
    return _c(latency) > _c(percentile)


def health(anomaly: Column | str, server_error: Column | str, tail: Column | str) -> Column:
    """CRITICAL for an anomalous server error, WARNING for an anomaly or tail latency, else HEALTHY.

    A NULL flag counts as not true, so the label is never NULL.
    """
    a, e, t = _c(anomaly), _c(server_error), _c(tail)
    return (
        F.when(a & e, F.lit("CRITICAL"))
        .when(a | t, F.lit("WARNING"))
        .otherwise(F.lit("HEALTHY"))
    )


def severity(z: Column | str, warn: float = 2.0, critical: float = 3.0) -> Column:
    """CRITICAL from ``critical`` up, WARNING from ``warn`` up, NULL below, on the rounded z."""
    zc = _c(z)
    return F.when(zc >= F.lit(critical), F.lit("CRITICAL")).when(zc >= F.lit(warn), F.lit("WARNING"))
