"""Each data check passes on clean input and reports exactly the planted violation."""

from __future__ import annotations

from pyspark.sql import functions as F

from spendscope.operators import enrich as E
from spendscope.operators import quality as Q
from spendscope.operators import reports as R
from spendscope.schema import LOG_COLUMNS
from tests.logs import T0, narrow, outage_rows, wide


def _clean(spark):
    return narrow(spark, outage_rows())


def test_not_null_one_row_per_missing_column(spark):
    rows = [
        (T0, "a", None, 200, 1.0, 10.0, 20.0, 0.1),
        (None, None, "INFO", 200, 1.0, None, None, 0.1),
        (T0, "", "INFO", 200, 1.0, 10.0, 20.0, 0.1),
    ]
    out = Q.check_not_null(wide(spark, rows)).collect()
    assert sorted(r.column_name for r in out) == ["service_name", "timestamp"]
    assert Q.check_not_null(wide(spark, rows)).columns == ["column_name"] + LOG_COLUMNS


def test_unique_and_accepted_values(spark):
    summary = R.service_health_summary(E.enrich_logs(_clean(spark)))
    assert Q.check_unique(summary).count() == 0
    doubled = summary.unionByName(summary.where("service_name = 'catalog'"))
    dup = Q.check_unique(doubled).collect()
    assert [(r.service_name, r.occurrences) for r in dup] == [("catalog", 2)]
    enriched = E.enrich_logs(_clean(spark))
    bad = enriched.withColumn("service_health_status", F.when(F.col("http_status") == 502, "critical").otherwise(F.col("service_health_status")))
    out = Q.check_accepted_values([("log_observability_enriched", bad, "service_health_status", ["HEALTHY", "WARNING", "CRITICAL"])]).collect()
    assert [(r.value, r.row_count) for r in out] == [("critical", 1)]


def test_non_negative(spark):
    rows = [(T0, "a", "INFO", 200, -1.0, 0.1), (T0, "a", "INFO", 200, 0.0, 0.0), (T0, "a", "INFO", 200, None, -0.01)]
    assert Q.check_non_negative(narrow(spark, rows)).count() == 2


def test_critical_and_waste_checks(spark):
    enriched = E.enrich_logs(_clean(spark))
    assert Q.check_critical_is_5xx(enriched).count() == 0
    assert Q.check_wasted_cost(enriched).count() == 0
    broken = enriched.withColumn("is_server_error", F.lit(False))
    assert Q.check_critical_is_5xx(broken).count() == 1
    wasted = enriched.withColumn("wasted_cost_usd", F.when(F.col("http_status") == 200, 0.5).otherwise(0.0))
    assert Q.check_wasted_cost(wasted).count() == 61


def test_p95_within_max(spark):
    summary = R.service_health_summary(E.enrich_logs(_clean(spark)))
    assert Q.check_p95_within_max(summary).count() == 0
    bad = summary.withColumn("p95_latency_ms", F.col("max_latency_ms") + 1)
    assert Q.check_p95_within_max(bad).count() == 2


def test_reconcile_totals(spark):
    logs = _clean(spark)
    summary = R.service_health_summary(E.enrich_logs(logs))
    row = Q.reconcile_totals(logs, summary).collect()[0]
    assert row.passed and row.raw_requests == row.summary_requests == 61
    short = Q.reconcile_totals(logs, summary.where("service_name = 'catalog'")).collect()[0]
    assert not short.passed


def test_diff_tables_multiset(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x")], "k int, v string")
    b = spark.createDataFrame([(1, None), (3, "y")], "k int, v string")
    out = sorted((r.side, r.k, r.v) for r in Q.diff_tables(a, b, ["k", "v"], "narrow_only", "wide_only").collect())
    assert out == [("narrow_only", 1, None), ("narrow_only", 2, "x"), ("wide_only", 3, "y")]


def test_quality_report_twenty_checks(spark):
    logs = _clean(spark)
    enriched = E.enrich_logs(logs)
    summary = R.service_health_summary(enriched)
    report = Q.quality_report(logs, enriched, summary, R.cost_anomalies(enriched)).toPandas()
    assert len(report) == 20
    assert report.passed.all()
    assert set(report.relation) == {"raw_logs", "stg_raw_logs", "log_observability_enriched", "service_health_summary", "cost_anomalies"}
    dirty = narrow(spark, outage_rows() + [(None, "x", "INFO", 200, -1.0, 0.1)])
    enriched = E.enrich_logs(dirty)
    report = Q.quality_report(dirty, enriched, R.service_health_summary(enriched), R.cost_anomalies(enriched)).toPandas()
    failed = {(r.check_name, r.relation): r.failures for r in report.itertuples() if not r.passed}
    assert failed == {
        ("not_null:timestamp", "raw_logs"): 1,
        ("not_null:timestamp", "log_observability_enriched"): 1,
        ("no_negative_latency_or_cost", "stg_raw_logs"): 1,
    }
