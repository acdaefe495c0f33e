"""Catalog tables, Parquet exports, folder trees, views and saved queries."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from spendscope.operators.quality import diff_tables
from spendscope.schema import LOG_COLUMNS, LOG_SCHEMA
from spendscope.sources import tables as TB
from spendscope.sources.logs import read_parquet_tree, scan_logs
from tests.logs import narrow, outage_rows, series, wide


@pytest.fixture()
def db(spark, tmp_path):
    name = f"t_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path / name}'")
    return name


def _same(a, b):
    return diff_tables(a.select(*LOG_COLUMNS), b.select(*LOG_COLUMNS), LOG_COLUMNS).count() == 0


def test_ensure_is_idempotent(spark, db):
    t = f"{db}.logs"
    TB.ensure_log_table(spark, t)
    TB.ensure_log_table(spark, t)
    df = spark.table(t)
    assert df.count() == 0
    assert [(f.name, f.dataType) for f in df.schema.fields] == [(f.name, f.dataType) for f in LOG_SCHEMA.fields]
    TB.append_logs(narrow(spark, outage_rows()), t)
    TB.ensure_log_table(spark, t)
    assert spark.table(t).count() == 61


def test_append_keeps_known_fields_and_repeats(spark, db):
    t = f"{db}.logs"
    first = narrow(spark, outage_rows())
    TB.replace_logs(first, t)
    batch = first.withColumn("trace_id", F.lit("x")).withColumn("retries", F.lit(2))
    TB.append_logs(batch, t)
    out = spark.table(t)
    assert out.columns == LOG_COLUMNS
    assert out.count() == 122
    assert out.where("cpu_utilization IS NOT NULL").count() == 0


def test_replace_reports_count_and_replaces(spark, db):
    t = f"{db}.logs"
    rows = narrow(spark, outage_rows())
    assert TB.replace_logs(rows, t) == 61
    assert TB.replace_logs(rows.limit(5), t) == 5
    assert spark.table(t).count() == 5


def test_export_round_trip(spark, tmp_path):
    logs = wide(spark, [(r[0], r[1], r[2], r[3], r[4], 10.0, 20.0, r[5]) for r in outage_rows()])
    path = str(tmp_path / "a" / "b" / "exports")
    TB.export_parquet(logs, path)
    TB.export_parquet(logs, path)
    back = spark.read.parquet(path)
    assert back.count() == 61 and _same(back, logs)


def _tree(spark, root, logs, narrow_logs):
    logs.where("http_status = 200").write.parquet(f"{root}/a/b/c/raw")
    logs.where("http_status <> 200").write.parquet(f"{root}/raw")
    narrow_logs.write.parquet(f"{root}/a/hist")
    with open(os.path.join(root, "notes.txt"), "w") as fh:
        fh.write("not parquet\n")


def test_parquet_tree_and_sync(spark, tmp_path, db):
    raw = wide(spark, [(r[0], r[1], r[2], r[3], r[4], 10.0, 20.0, r[5]) for r in outage_rows()])
    hist = narrow(spark, outage_rows()[:7])
    root = str(tmp_path / "tree")
    _tree(spark, root, raw, hist)
    tree = read_parquet_tree(spark, root)
    assert tree.count() == 68
    assert tree.where("cpu_utilization IS NULL").count() == 7

    t = f"{db}.warehouse"
    TB.replace_logs(hist, t)
    empty = tmp_path / "empty"
    empty.mkdir()
    (empty / "readme.txt").write_text("nothing\n")
    assert TB.sync_warehouse(spark, str(empty), t) is False
    assert spark.table(t).count() == 7
    assert TB.sync_warehouse(spark, root, t, enriched_view="wide_enriched") is True
    assert spark.table(t).count() == 68
    assert spark.table("wide_enriched").count() == 68


def test_scan_logs_mixes_widths(spark, tmp_path):
    raw = wide(spark, [(r[0], r[1], r[2], r[3], r[4], 10.0, 20.0, r[5]) for r in outage_rows()])
    raw.write.parquet(str(tmp_path / "raw"))
    narrow(spark, outage_rows()).write.parquet(str(tmp_path / "narrow"))
    out = scan_logs(spark, paths=[str(tmp_path / "raw"), str(tmp_path / "narrow")])
    assert out.columns == LOG_COLUMNS and out.count() == 122


def test_register_views_twice(spark):
    logs = narrow(spark, outage_rows())
    TB.register_views(logs)
    counts = {r.view_name: r.row_count for r in TB.register_views(logs).collect()}
    assert counts == {"raw_logs": 61, "stg_raw_logs": 61, "log_observability_enriched": 61}
    (failed,) = TB.run_saved_query(spark, "failed_spend").collect()
    assert (failed.service_name, failed.status_class, failed.failed_requests, failed.failed_cost_usd) == ("checkout", 5, 1, 0.0101)
    assert round(failed.part_of_spend_pct, 6) == round(100 * 0.0101 / 0.0181, 6)


def test_views_follow_the_table(spark, db):
    t = f"{db}.growing"
    TB.replace_logs(narrow(spark, series("steady", [0.0004] * 20, latency=50.0)), t)
    TB.register_views(spark.table(t))
    TB.append_logs(narrow(spark, series("steady", [0.0004] * 20, latency=90.0) + series("new", [0.0004], latency=7.0)), t)
    found = {(r.service_name, r.service_p95_ms) for r in spark.table("log_observability_enriched").collect()}
    assert found == {("steady", 90.0), ("new", 7.0)}


def test_view_files_build_on_each_other(spark, tmp_path):
    (tmp_path / "1_numbers.sql").write_text("CREATE OR REPLACE TEMPORARY VIEW numbers AS SELECT id FROM range(5)")
    (tmp_path / "2_total.sql").write_text("CREATE OR REPLACE TEMPORARY VIEW number_total AS SELECT sum(id) AS total FROM numbers")
    (tmp_path / "notes.txt").write_text("no view")
    for _ in range(2):
        TB.register_view_files(spark, str(tmp_path))
    assert spark.sql("SELECT total FROM number_total").first().total == 10
