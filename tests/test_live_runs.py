"""The live hourly series against plain counts, and a dashboard refresh that fails at each step."""

from __future__ import annotations

import json
import random
import uuid
from collections import defaultdict
from datetime import timedelta

import pytest

from spendscope.operators.enrich import enrich_logs
from spendscope.operators.quality import diff_tables
from spendscope.operators.reports import service_health_summary
from spendscope.plans import refresh as R
from spendscope.schema import SUMMARY_COLUMNS
from spendscope.sources.tables import replace_logs
from spendscope.streaming.hourly import read_hourly_series, stream_hourly_series
from spendscope.streaming.source import read_log_stream
from tests.logs import T0, narrow, outage_rows

WIRE = "delivery_id long, arrived_at timestamp_ntz, value string"


def _deliveries(seed, count, start=0):
    """Made-up deliveries in order of arrival; some of their events are old, some lie ahead of the clock."""
    rnd, found = random.Random(seed), []
    for n in range(start, start + count):
        arrived = T0 + timedelta(minutes=7 * n)
        event = {"service_name": rnd.choice(["api", "mail"]), "log_level": "INFO", "http_status": 200, "response_ms": rnd.choice([10, 20]), "cpu_utilization": 1, "memory_utilization": 1, "estimated_cost_usd": 0.25}
        if rnd.random() < 0.9:
            event["timestamp"] = (arrived - timedelta(hours=rnd.choice([0, 0, 0, 1, 5, 6, 7, 30, -3]))).isoformat() + "Z"
        found.append((n, arrived, json.dumps(event) if rnd.random() < 0.95 else "{}"))
    return found


def _land(spark, rows, folder):
    for at in range(0, len(rows), 60):
        spark.createDataFrame(rows[at : at + 60], WIRE).coalesce(1).write.mode("append").parquet(folder)


def _plain_series(rows):
    found = defaultdict(lambda: [0, 0.0, 0.0, 0, 0.0])
    for _, arrived, value in rows:
        event = json.loads(value)
        if event:
            at = arrived.fromisoformat(event["timestamp"][:-1]) if "timestamp" in event else arrived
            sums = found[event["service_name"], at.replace(minute=0, second=0, microsecond=0)]
            late = arrived - at > timedelta(hours=6)
            for place, value in ((3, 1), (4, 0.25)) if late else ((0, 1), (1, 0.25), (2, event["response_ms"])):
                sums[place] += value
    return {k: (n, cost if n else None, round(latency / n, 2) if n else None, late, wasted if late else None) for k, (n, cost, latency, late, wasted) in found.items()}


def test_hourly_series_counts_every_event_once_over_restarts(spark, tmp_path):
    rows, landing, path = _deliveries(1, 600), str(tmp_path / "landing"), str(tmp_path / "series")
    for part in (rows[:240], rows[240:]):
        _land(spark, part, landing)
        query = stream_hourly_series(read_log_stream(spark, landing, 1), path, str(tmp_path / "checkpoint"))
        query.awaitTermination()
    found = {tuple(r)[:2]: tuple(r)[2:] for r in read_hourly_series(spark, path).collect()}
    assert found == _plain_series(rows)
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] < len(found)  # old hours have left the state


@pytest.mark.parametrize("step", ["build_marts", "sync_warehouse", "store_log_views"])
def test_a_failed_refresh_goes_on_where_it_stopped(spark, tmp_path, monkeypatch, step):
    name, landing, folder = f"r_{uuid.uuid4().hex[:8]}", str(tmp_path / "landing"), str(tmp_path / "runs")
    marts, warehouse = f"{name}_marts", f"{name}_warehouse"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path / name}'")
    table, rows = f"{name}.raw_logs", _deliveries(2, 50)
    replace_logs(narrow(spark, outage_rows()), table)
    _land(spark, rows, landing)
    valid = sum(json.loads(r[2]) != {} for r in rows)

    def refresh():
        return R.refresh_dashboards(spark, read_log_stream(spark, landing), table, marts, warehouse, folder)

    def crash(*args, **kwargs):
        raise RuntimeError("made to fail")

    with monkeypatch.context() as m, pytest.raises(RuntimeError, match="made to fail"):
        m.setattr(R, step, crash)
        refresh()
    for _ in range(2):  # the second run has no new deliveries
        written, live = refresh()
        assert spark.table(table).count() == spark.table(f"{warehouse}.raw_logs").count() == 61 + valid
        assert spark.table(f"{marts}.rejected_events").count() == len(rows) - valid
        assert sum(r["total_requests"] for r in live.collect()) == valid
    expected = service_health_summary(enrich_logs(spark.table(table)))
    assert diff_tables(spark.table(written.summary), expected, SUMMARY_COLUMNS).count() == 0
    assert spark.table(f"{warehouse}.log_observability_enriched").count() == 61 + valid
