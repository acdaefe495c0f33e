"""Percentiles from stored sketches against exact ranks, and slower services against SQL and all pairs."""

from __future__ import annotations

import random
import uuid
from datetime import date, datetime, timedelta

import duckdb
import pytest

from spendscope.operators.degradation import SLOWER_SERVICES_SQL, slower_services
from spendscope.plans.latency_history import add_latency, latency_over_periods
from spendscope.sources.logs import scan_logs
from tests.frames import diff
from tests.logs import T0, narrow


def test_periods_are_answered_from_summaries_that_grow(spark, tmp_path):
    rnd = random.Random(1)
    rows = [(T0 + timedelta(minutes=rnd.randrange(5000)), rnd.choice(["hot", "hot", None]), "INFO", 200, round(rnd.lognormvariate(4, 1), 2), 0.1) for _ in range(20_000)]
    rows += [(T0, "silent", "INFO", 200, None, 0.1), (None, "hot", "INFO", 200, 1e9, 0.1)]
    db = f"l_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{tmp_path / db}'")
    table = f"{db}.latency"
    for batch in (rows[:9000], rows[9000:], []):  # the second batch is late for hours of the first
        add_latency(narrow(spark, batch), table)
    assert spark.table(table).count() == spark.table(table).select("service_name", "hour").distinct().count()
    periods = [(T0, T0 + timedelta(hours=1)), (T0, T0 + timedelta(days=2)), (T0 + timedelta(days=1), T0 + timedelta(days=9)), (T0 - timedelta(days=9), T0)]
    found = latency_over_periods(spark.table(table), periods).collect()
    assert len(found) == 2 * 3 + 2
    for start, end, service, requests, mean, tail, most in found:
        own = [r for r in rows if r[1] == service and r[0] and start <= r[0] < end]
        known = [r[4] for r in own if r[4] is not None]
        assert requests == len(own)
        if known:
            assert (mean, most) == (pytest.approx(sum(known) / len(known), abs=0.006), max(known))
            assert sum(v < tail for v in known) <= 0.96 * len(known) and sum(v <= tail for v in known) >= 0.94 * len(known)
        else:
            assert (mean, tail, most) == (None, None, None)


def test_slower_chance_is_the_share_of_pairs(spark):
    rnd = random.Random(2)
    at = {10: datetime(2026, 10, 31, 23), 11: datetime(2026, 11, 30, 23), 12: datetime(2026, 12, 1)}
    rows = [(at[rnd.choice([10, 10, 11, 12])], rnd.choice(["a", "b", None]), "INFO", 200, float(rnd.randrange(9)), 0.1) for _ in range(300)]
    rows += [(at[11], "new", "INFO", 200, 5.0, 0.1), (at[10], "a", "INFO", 200, None, 0.1), (None, "a", "INFO", 200, 5.0, 0.1)]
    found = {r["service_name"]: r for r in slower_services(narrow(spark, rows), date(2026, 11, 15)).collect()}
    assert set(found) == {"a", "b", None, "new"} and tuple(found["new"]) == ("new", 0, 1, None, 5.0, None, None)
    for service in ("a", "b", None):
        old, new = ([r[4] for r in rows if r[1] == service and r[0] == at[m] and r[4] is not None] for m in (10, 11))
        wins = sum((b > a) + (a == b) / 2 for a in old for b in new) / len(old) / len(new)
        assert found[service]["slower_chance_pct"] == pytest.approx(100 * wins, abs=0.0051)
        assert found[service]["z_score"] == pytest.approx((wins - 0.5) / ((len(old) + len(new) + 1) / 12 / len(old) / len(new)) ** 0.5, abs=0.0051)


def test_slower_services_of_whole_tables_equal_sql(spark, sf001):
    con, paths = duckdb.connect(), [f"{sf001}/{t}.parquet" for t in ("raw_logs", "narrow_logs")]
    for name, path in zip(("raw_logs", "narrow_logs"), paths, strict=True):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    only_here, only_there = diff(slower_services(scan_logs(spark, paths), date(2026, 11, 1)).toPandas(), con.execute(SLOWER_SERVICES_SQL).df())
    assert not only_here and not only_there
