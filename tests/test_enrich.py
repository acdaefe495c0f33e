"""Per-request enrichment: hand-computed values, edge cases and the distributed frame."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from spendscope.operators import enrich as E
from spendscope.operators import rolling as RL
from spendscope.operators import reports as R
from spendscope.operators.enrich import ENRICHED_REQUESTS_SQL, EnrichOptions
from spendscope.operators.profile import ServiceProfile
from spendscope.operators.quality import diff_tables
from spendscope.operators.staging import stage_logs
from spendscope.schema import ENRICHED_BASIC_COLUMNS, ENRICHED_COLUMNS, STAGED_SCHEMA
from spendscope.sources.logs import read_log_table
from tests.frames import diff
from tests.logs import T0, narrow, outage_rows, series

SMALL = EnrichOptions(chunk_rows=7, block_rows=13, split=True)


@pytest.fixture(scope="module")
def spike(spark):
    return E.enrich_logs(narrow(spark, outage_rows()), SMALL).toPandas()


def test_schema_and_row_count(spark, spike):
    assert list(spike.columns) == ENRICHED_COLUMNS
    assert len(spike) == 61
    df = E.enrich_logs(narrow(spark, outage_rows()))
    types = dict(df.dtypes)
    assert types["timestamp"] == "timestamp_ntz"
    assert types["is_cost_anomaly"] == "boolean"
    assert types["service_health_status"] == "string"


def test_planted_spike_values(spike):
    hit = spike[spike.http_status == 502].iloc[0]
    assert hit.cost_z_score == 6.23
    assert bool(hit.is_cost_anomaly)
    assert hit.service_health_status == "CRITICAL"
    assert hit.cost_per_1k_req_usd == 10.1
    assert hit.rolling_unit_cost_per_1k_req_usd == 0.362
    assert hit.wasted_cost_usd == 0.0101
    assert int(spike.is_cost_anomaly.fillna(False).sum()) == 1


def test_tail_rows_and_health_counts(spike):
    tails = spike[spike.is_latency_tail.astype(bool)]
    got = sorted(zip(tails.service_name, tails.response_ms))
    assert got == [("catalog", 200.0), ("checkout", 2500.0)]
    assert spike.service_health_status.value_counts().to_dict() == {"HEALTHY": 59, "WARNING": 1, "CRITICAL": 1}
    assert set(spike[spike.service_name == "catalog"].service_p95_ms) == {190.5}


def test_first_and_second_rows(spike):
    for svc, unit_cost, second_z in (("catalog", 0.004, None), ("checkout", 0.002, 0.71)):
        rows = spike[spike.service_name == svc].sort_values("timestamp")
        first, second = rows.iloc[0], rows.iloc[1]
        assert first.cost_z_score is None or first.cost_z_score != first.cost_z_score
        assert not bool(first.is_cost_anomaly)
        assert first.rolling_unit_cost_per_1k_req_usd == unit_cost
        assert second.cost_z_score == second_z or (second_z is None and second.cost_z_score != second.cost_z_score)


def test_summary_of_planted_spike(spark):
    enriched = E.enrich_logs(narrow(spark, outage_rows()), SMALL)
    got = {r.service_name: r.asDict() for r in R.service_health_summary(enriched).collect()}
    catalog, checkout = got["catalog"], got["checkout"]
    assert (catalog["total_requests"], checkout["total_requests"]) == (20, 41)
    assert (catalog["avg_latency_ms"], checkout["avg_latency_ms"]) == (105.0, 353.66)
    assert (catalog["p95_latency_ms"], checkout["p95_latency_ms"]) == (190.5, 300.0)
    assert (catalog["max_latency_ms"], checkout["max_latency_ms"]) == (200.0, 2500.0)
    assert (catalog["total_cost_usd"], checkout["total_cost_usd"]) == (0.004, 0.0181)
    assert (catalog["wasted_cost_usd"], checkout["wasted_cost_usd"]) == (0.0, 0.0101)
    assert (catalog["unit_cost_per_1k_req_usd"], checkout["unit_cost_per_1k_req_usd"]) == (0.2, 0.4415)
    assert (catalog["server_error_rate_pct"], checkout["server_error_rate_pct"]) == (0.0, 2.44)
    assert (catalog["cost_anomaly_count"], checkout["cost_anomaly_count"]) == (0, 1)
    assert (catalog["critical_count"], checkout["critical_count"]) == (0, 1)


def test_empty_input_keeps_schema(spark):
    empty = spark.createDataFrame([], STAGED_SCHEMA)
    out = E.enrich_logs(empty)
    assert out.columns == ENRICHED_COLUMNS
    assert out.count() == 0


def test_one_row_service(spark):
    out = E.enrich_logs(narrow(spark, series("solo", [0.0005], latency=42.5))).collect()[0]
    assert out.service_p95_ms == 42.5
    assert out.cost_z_score is None
    assert out.is_cost_anomaly is False
    assert out.is_latency_tail is False
    assert out.service_health_status == "HEALTHY"


def test_constant_costs_have_zero_deviation(spark):
    logs = narrow(spark, series("flat", [0.0004] * 200))
    std = E.rolling_cost_std(logs, SMALL).select("rolling_cost_std").toPandas().rolling_cost_std
    assert std.isna().sum() == 1
    assert (std.dropna() == 0.0).all()
    out = E.enrich_logs(logs, SMALL).toPandas()
    assert out.cost_z_score.isna().all()
    assert not out.is_cost_anomaly.astype(bool).any()


@pytest.mark.parametrize("position,z,flagged", [(10, 2.85, False), (11, 3.02, True)])
def test_spike_after_constant_costs(spark, position, z, flagged):
    costs = [0.0004] * (position - 1) + [0.009]
    out = E.enrich_logs(narrow(spark, series("flat", costs)), SMALL).toPandas().sort_values("timestamp")
    last = out.iloc[-1]
    assert last.cost_z_score == z
    assert bool(last.is_cost_anomaly) is flagged


def test_status_boundaries(spark):
    statuses = [399, 400, 499, 500, 502]
    rows = [(T0, f"s{s}", "INFO", s, 10.0, 0.0002) for s in statuses]
    out = {r.http_status: r for r in E.enrich_logs(narrow(spark, rows)).collect()}
    assert [out[s].is_error for s in statuses] == [False, True, True, True, True]
    assert [out[s].is_server_error for s in statuses] == [False, False, False, True, True]
    assert [out[s].wasted_cost_usd for s in statuses] == [0.0, 0.0, 0.0, 0.0002, 0.0002]


def test_fast_cheap_server_error_is_healthy(spark):
    rows = series("svc", [0.0004, 0.0005] * 10, latency=100.0) + [(T0.replace(hour=5), "svc", "CRITICAL", 503, 1.0, 0.0001)]
    out = E.enrich_logs(narrow(spark, rows)).where("http_status = 503").collect()[0]
    assert out.service_health_status == "HEALTHY"
    assert out.wasted_cost_usd == 0.0001


def test_nulls_fall_through(spark):
    rows = series(None, [0.0004, 0.0005, 0.0006]) + [
        (T0, "svc", "INFO", None, 10.0, 0.0004),
        (None, "svc", "INFO", 200, None, None),
        (T0, "svc", None, 500, 20.0, None),
    ]
    out = E.enrich_logs(narrow(spark, rows)).toPandas()
    assert out.service_health_status.notna().all()
    nulls = out[out.service_name.isna()]
    assert len(nulls) == 3 and nulls.service_p95_ms.notna().all()
    no_status = out[out.http_status.isna()].iloc[0]
    assert no_status.wasted_cost_usd == 0.0 and no_status.is_error is None
    no_cost_5xx = out[(out.http_status == 500)].iloc[0]
    assert no_cost_5xx.wasted_cost_usd is None or no_cost_5xx.wasted_cost_usd != no_cost_5xx.wasted_cost_usd
    assert no_cost_5xx.is_cost_anomaly is None


def test_tied_timestamps_are_ordered_by_cost(spark):
    rows = [(T0, "tie", "INFO", 200, 10.0, c) for c in (0.0009, 0.0001, 0.0005)]
    out = E.rolling_cost_mean(narrow(spark, rows), SMALL).toPandas().sort_values("rolling_cost_mean")
    # Frames grow in cost order: 0.0001, then 0.0001 and 0.0005, then all three.
    assert [round(v, 10) for v in out.rolling_cost_mean] == [0.0001, 0.0003, 0.0005]


def test_basic_view_is_projection(spark):
    logs = narrow(spark, outage_rows())
    basic = E.enrich_logs_basic(logs, SMALL)
    assert basic.columns == ENRICHED_BASIC_COLUMNS
    assert diff_tables(basic, E.enrich_logs(logs).select(*ENRICHED_BASIC_COLUMNS), ENRICHED_BASIC_COLUMNS).count() == 0


def _rolled(df):
    base = [c for c in df.columns if not c.startswith("_roll")]
    return df.select(
        *base,
        F.round("_roll_mean", 12).alias("m"),
        F.round("_roll_std", 12).alias("s"),
        F.round("_roll_sum", 12).alias("t"),
        "_roll_count",
    )


def test_distributed_frame_equals_plain_window(spark, odd_dir):
    staged = stage_logs(read_log_table(spark, os.path.join(odd_dir, "raw_logs.parquet")))
    plain = _rolled(RL.plain_rolling_cost_frame(staged))
    for chunk, block in [(5, 49), (97, 64), (1_000_000, 1_000_000)]:
        fast = _rolled(RL.rolling_cost_frame(staged.repartition(7), chunk_rows=chunk, block_rows=block, split=True))
        assert diff_tables(fast, plain, fast.columns).count() == 0


@pytest.mark.parametrize("folder,split", [("sf0.01", True), ("sf0.01", None), ("odd", True)])
def test_matches_duckdb_sql(spark, data_dir, odd_dir, folder, split):
    path = odd_dir if folder == "odd" else os.path.join(data_dir, folder)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW raw_logs AS SELECT * FROM '{path}/raw_logs.parquet'")
    want = con.execute(ENRICHED_REQUESTS_SQL).df()
    got = E.enrich_logs(read_log_table(spark, os.path.join(path, "raw_logs.parquet")), EnrichOptions(chunk_rows=500, block_rows=700, split=split)).toPandas()
    extra, missing = diff(got, want, ENRICHED_COLUMNS)
    assert not extra and not missing, (list(extra)[:3], list(missing)[:3])


def test_no_python_in_enrichment_plan(spark):
    df = E.enrich_logs(narrow(spark, outage_rows()))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_untimed_rows_split_by_cost(spark):
    # Many rows without a timestamp: they are ordered by cost after the timed rows.
    timed = series("svc", [0.0004, 0.0005, 0.0006] * 20)
    untimed = [(None, "svc", "INFO", 200, 10.0, 0.0001 * (i % 37)) for i in range(300)]
    untimed += [(None, "svc", "INFO", 200, 10.0, None)] * 5
    staged = narrow(spark, timed + untimed)
    plain = _rolled(RL.plain_rolling_cost_frame(staged))
    fast = _rolled(RL.rolling_cost_frame(staged, chunk_rows=11, block_rows=60, split=True))
    assert diff_tables(fast, plain, fast.columns).count() == 0


def test_rows_of_unprofiled_services_are_kept(spark):

    first = narrow(spark, series("known", [0.0004, 0.0005] * 30))
    profile = ServiceProfile(first)
    grown = narrow(spark, series("known", [0.0004, 0.0005] * 30) + series("new", [0.0001, 0.0003] * 10))
    plain = _rolled(RL.plain_rolling_cost_frame(grown))
    fast = _rolled(RL.rolling_cost_frame(grown, profile=profile, chunk_rows=7, block_rows=13, split=True))
    assert diff_tables(fast, plain, fast.columns).count() == 0


def test_bursts_are_split_and_stay_exact(spark):
    from datetime import timedelta

    steady = series("svc", [0.0004, 0.0005, 0.0009] * 40)
    burst_start = T0 + timedelta(minutes=30)
    burst = [(burst_start + timedelta(milliseconds=i), "svc", "INFO", 200, 5.0, 0.0001 * (i % 11)) for i in range(400)]
    staged = narrow(spark, steady + burst)
    plain = _rolled(RL.plain_rolling_cost_frame(staged))
    fast = _rolled(RL.rolling_cost_frame(staged, chunk_rows=25, block_rows=60, split=True))
    assert diff_tables(fast, plain, fast.columns).count() == 0


def test_percentiles_read_near_their_rank_equal_one_pass(spark):
    # Made-up latencies: ties, halves between buckets, negatives, and services with one or no latency.
    latencies = {"a": [0.5, 0.5, 1.5, 1.49, 2.5, -0.4, 0.0, 900.25], "b": [7.0], "c": [None, None], None: [3.2, 3.3, None]}
    rows = [(s, float(v) if v is not None else None) for s, values in latencies.items() for v in values]
    logs = spark.createDataFrame(rows, "service_name string, response_ms double").selectExpr(
        "*", "TIMESTAMP_NTZ'2026-01-01 00:00:00' AS timestamp", "1.0D AS estimated_cost_usd"
    )
    quantiles = {"low": 0.0, "middle": 0.5, "tail": 0.95, "high": 1.0}
    found = {r["_svc"]: r for r in ServiceProfile(logs, quantiles).table.collect()}
    assert set(found) == set(latencies)
    for service, values in latencies.items():
        known = [v for v in values if v is not None]
        assert (found[service]["_rows"], found[service]["_latency_rows"]) == (len(values), len(known))
        for name, q in quantiles.items():
            assert found[service][name] == (pytest.approx(np.quantile(known, q)) if known else None)
