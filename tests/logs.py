"""Small log tables built by the tests; every row is made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta

from spendscope.schema import LOG_SCHEMA, STAGED_SCHEMA

T0 = datetime(2026, 9, 14, 0, 0, 0)


def series(service, costs, start=T0, status=200, latency=100.0):
    """One service's requests a minute apart with the given costs."""
    return [(start + timedelta(minutes=i), service, "INFO", status, latency, c) for i, c in enumerate(costs)]


def outage_rows():
    """61 requests: ``catalog`` slows down at one price, ``checkout`` has two prices and ends in a dear 502.

    Worked by hand, in units of 0.0001 USD: the 41 costs of ``checkout`` (20 of 1, 20 of 3, one of
    101) have mean 4.4146 and sample deviation 15.4935, so the last has z-score 6.23.  The
    latencies of ``catalog`` run from 10 to 200 ms in steps of 10, which puts the 95th
    percentile at 190.5.
    """
    slowing = [(*row[:4], 10.0 * (n + 1), row[5]) for n, row in enumerate(series("catalog", [0.0002] * 20))]
    failed = (T0 + timedelta(hours=1), "checkout", "ERROR", 502, 2500.0, 0.0101)
    return [*slowing, *series("checkout", [0.0001, 0.0003] * 20, latency=300.0), failed]


def narrow(spark, rows):
    return spark.createDataFrame(rows, STAGED_SCHEMA)


def wide(spark, rows):
    return spark.createDataFrame(rows, LOG_SCHEMA)
