"""Roll-ups and feeds against their DuckDB SQL, plus order and edge cases."""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta

import duckdb
import pytest

from spendscope.operators import enrich as E
from spendscope.operators import reports as R
from spendscope.operators.enrich import ENRICHED_REQUESTS_SQL
from spendscope.operators.rolling import plain_rolling_cost_frame, rolling_cost_frame
from spendscope.sources.logs import read_log_table
from tests.frames import diff
from tests.logs import T0, narrow, outage_rows, series

RAW_REPORTS = {
    "live_service_metrics": (R.live_service_metrics, R.LIVE_SERVICE_METRICS_SQL),
    "latency_profile": (R.latency_profile, R.LATENCY_PROFILE_SQL),
    "log_totals": (R.log_totals, R.LOG_TOTALS_SQL),
    "cost_latency_series": (R.cost_latency_series, R.COST_LATENCY_SERIES_SQL),
    "error_triage": (R.error_triage, R.ERROR_TRIAGE_SQL),
    "service_cost_trend": (R.service_cost_trend, R.SERVICE_COST_TREND_SQL),
}
ENRICHED_REPORTS = {
    "service_health_summary": (R.service_health_summary, R.SERVICE_HEALTH_SUMMARY_SQL),
    "spend_overview": (R.spend_overview, R.SPEND_OVERVIEW_SQL),
    "health_breakdown": (R.health_breakdown, R.HEALTH_BREAKDOWN_SQL),
    "latency_tail_share": (R.latency_tail_share, R.LATENCY_TAIL_SHARE_SQL),
    "z_score_floor": (R.z_score_floor, R.Z_SCORE_FLOOR_SQL),
    "cost_anomalies": (R.cost_anomalies, R.COST_ANOMALIES_SQL),
    "top_anomalies": (R.top_anomalies, R.TOP_ANOMALIES_SQL),
}


@pytest.fixture(scope="module")
def odd_frames(spark, odd_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW raw_logs AS SELECT * FROM '{odd_dir}/raw_logs.parquet'")
    con.execute(f"CREATE TABLE enriched AS {ENRICHED_REQUESTS_SQL}")
    logs = read_log_table(spark, os.path.join(odd_dir, "raw_logs.parquet"))
    enriched = E.enrich_logs(logs).persist()
    return con, logs, enriched


@pytest.mark.parametrize("name", sorted(RAW_REPORTS))
def test_raw_reports_match_sql(odd_frames, name):
    con, logs, _ = odd_frames
    fn, sql = RAW_REPORTS[name]
    want = con.execute(sql).df()
    extra, missing = diff(fn(logs).toPandas(), want, list(want.columns))
    assert not extra and not missing, (list(extra)[:3], list(missing)[:3])


@pytest.mark.parametrize("name", sorted(ENRICHED_REPORTS))
def test_enriched_reports_match_sql(odd_frames, name):
    con, _, enriched = odd_frames
    fn, sql = ENRICHED_REPORTS[name]
    want = con.execute(sql).df()
    extra, missing = diff(fn(enriched).toPandas(), want, list(want.columns))
    assert not extra and not missing, (list(extra)[:3], list(missing)[:3])


def test_report_orders(odd_frames):
    _, logs, enriched = odd_frames
    live = R.live_service_metrics(logs).toPandas()
    costs = live.total_cost_usd.dropna().tolist()
    assert costs == sorted(costs, reverse=True)
    assert live.total_cost_usd.isna().sum() == 0 or live.total_cost_usd.iloc[-1] != live.total_cost_usd.iloc[-1]
    prof = R.latency_profile(logs).toPandas()
    p95 = prof.p95_latency_ms.dropna().tolist()
    assert p95 == sorted(p95, reverse=True)
    assert (prof.p95_latency_ms <= prof.max_latency_ms).all()
    feed = R.anomaly_feed(enriched).toPandas()
    ts = feed.timestamp.dropna().tolist()
    assert ts == sorted(ts, reverse=True)


def test_top_anomalies_k(spark):
    enriched = E.enrich_logs(narrow(spark, outage_rows()))
    top = R.top_anomalies(enriched, 3).collect()
    assert len(top) == 3
    assert top[0].cost_z_score == 6.23 and top[0].severity == "CRITICAL"
    assert top[1].cost_z_score <= 6.23
    assert "TakeOrderedAndProject" in R.top_anomalies(enriched, 3)._jdf.queryExecution().executedPlan().toString()


def test_severity_uses_rounded_z(spark):
    # The last cost has a raw z-score of 2.9987, which rounds to 3: severe, but no anomaly by the raw rule.
    costs = [0.0004] * 10 + [0.000739, 0.0014]
    rows = series("near", costs)
    enriched = E.enrich_logs(narrow(spark, rows))
    feed = R.cost_anomalies(enriched).collect()
    last = enriched.where("estimated_cost_usd = 0.0014").first()
    assert last.cost_z_score == 3.0 and not last.is_cost_anomaly
    assert "CRITICAL" in {r.severity for r in feed}
    assert all(r.severity in ("WARNING", "CRITICAL") for r in feed)
    for r in feed:
        assert (r.severity == "CRITICAL") == (r.cost_z_score >= 3.0)


def test_empty_totals(spark):
    empty = narrow(spark, [])
    row = R.log_totals(empty).collect()[0]
    assert row.total_requests == 0 and row.total_cost_usd is None


def test_approx_profile_is_an_observed_value(spark, odd_frames):
    _, logs, _ = odd_frames
    approx = {r.service_name: r for r in R.approx_latency_profile(logs).collect()}
    exact = {r.service_name: r for r in R.latency_profile(logs).collect()}
    assert approx.keys() == exact.keys()
    for k, r in approx.items():
        assert r.total_requests == exact[k].total_requests
        assert r.max_latency_ms == exact[k].max_latency_ms
        if r.total_requests >= 200 and exact[k].p95_latency_ms:
            assert abs(r.p95_latency_ms - exact[k].p95_latency_ms) <= 0.2 * exact[k].p95_latency_ms


def test_error_triage_counts(spark):
    rows = [(T0, "a", "INFO", s, 1.0, 0.1) for s in (200, 404, 499, 500, 503, None)]
    r = R.error_triage(narrow(spark, rows)).collect()[0]
    assert (r.total_requests, r.client_errors, r.server_errors) == (6, 2, 2)
    assert r.client_error_rate_pct == 33.33


def test_cost_trend_of_credits_and_untimed_rows(spark):
    day = timedelta(days=1)
    rows = [(T0, "a", "INFO", 200, 1.0, -0.2), (T0 + day, "a", "INFO", 200, 1.0, 0.1), (None, "a", "INFO", 200, 1.0, 5.0)]
    trend = sorted(R.service_cost_trend(narrow(spark, rows)).collect(), key=lambda r: (r.day is None, r.day))
    assert [r.cost_change_pct for r in trend] == [None, 150.0, None]
    assert [r.previous_day_cost_usd for r in trend] == [None, -0.2, None]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Australia/Sydney"])
def test_times_do_not_depend_on_the_session_zone(spark, zone):
    """Around 2026-03-08 02:00 New York skips an hour; Sydney repeats one on 2026-04-05."""
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = [r for day in (datetime(2026, 3, 8), datetime(2026, 4, 5)) for r in series("a", [0.0001 * (n % 7) for n in range(300)], start=day)]
        logs = narrow(spark, rows)
        hours = {r.hour_start: r.total_requests for r in R.cost_latency_series(logs).collect()}
        assert hours == {datetime(2026, m, d, h): 60 for m, d in ((3, 8), (4, 5)) for h in range(5)}
        plain = {tuple(r) for r in plain_rolling_cost_frame(logs).collect()}
        assert {tuple(r) for r in rolling_cost_frame(logs, chunk_rows=40, block_rows=60, split=True).collect()} == plain
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_cost_latency_correlation_by_hand(spark):
    hour = timedelta(hours=1)
    rows = [(T0 + n * hour, "up", "INFO", 200, 10.0 * n, 0.1 * n) for n in range(1, 4)]
    rows += [(T0 + n * hour, "down", "INFO", 200, -10.0 * n, 0.1 * n) for n in range(1, 4)]
    rows += [(T0 + n * hour, "flat", "INFO", 200, 10.0 * n, 0.1) for n in range(1, 4)] + [(None, "untimed", "INFO", 200, 1.0, 0.1)]
    found = {r.service_name: (r.hours, r.correlation) for r in R.cost_latency_correlation(narrow(spark, rows)).collect()}
    assert found == {"up": (3, 1.0), "down": (3, -1.0), "flat": (3, None), "untimed": (0, None)}


def test_spend_change_by_volume_and_unit_cost(spark):
    october, november = datetime(2026, 10, 31, 23), datetime(2026, 11, 1)
    rows = series("a", [0.1, 0.3], start=october) + series("a", [0.3] * 3, start=november) + series("new", [0.5], start=november)
    rows += [(None, "a", "INFO", 200, 1.0, 9.0), (datetime(2026, 12, 1), "a", "INFO", 200, 1.0, 9.0)]
    found = {r.service_name: tuple(r)[1:] for r in R.spend_change_drivers(narrow(spark, rows), date(2026, 11, 15)).collect()}
    assert found == {"a": (2, 3, 0.4, 0.9, 0.2, 0.3), "new": (0, 1, 0.0, 0.5, 0.5, 0.0)}
