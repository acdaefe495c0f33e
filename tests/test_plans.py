"""Physical plans: JVM-only expressions, pruned scans, pushed filters, shared shuffles."""

from __future__ import annotations

import os

from spendscope.operators import enrich as E
from spendscope.operators import quality as Q
from spendscope.operators import reports as R
from spendscope.operators.enrich import EnrichOptions
from spendscope.sources.logs import read_log_table


def _executed(df) -> str:
    df._jdf.queryExecution().toRdd().count()
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


def _logs(spark, odd_dir):
    return read_log_table(spark, os.path.join(odd_dir, "raw_logs.parquet"))


def test_enrichment_stays_in_the_jvm(spark, odd_dir):
    for opts in (EnrichOptions(), EnrichOptions(chunk_rows=2_000, split=True)):
        plan = _executed(E.enrich_logs(_logs(spark, odd_dir), opts))
        for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert banned not in plan


def test_scans_read_only_needed_columns(spark, odd_dir):
    plan = _formatted(R.service_health_summary(E.enrich_logs(_logs(spark, odd_dir))))
    schemas = [line for line in plan.split("\n") if line.startswith("ReadSchema")]
    assert schemas
    assert all("cpu_utilization" not in s and "memory_utilization" not in s for s in schemas)


def test_check_filters_reach_the_scan(spark, odd_dir):
    plan = _formatted(Q.check_non_negative(_logs(spark, odd_dir)))
    pushed = [line for line in plan.split("\n") if line.startswith("PushedFilters")]
    assert any("LessThan(response_ms,0.0)" in p and "LessThan(estimated_cost_usd,0.0)" in p for p in pushed)


def test_split_frame_shares_its_shuffle(spark, odd_dir):
    plan = _executed(E.enrich_logs(_logs(spark, odd_dir), EnrichOptions(chunk_rows=2_000, split=True)))
    assert "Reused" in plan.split("== Initial Plan ==")[0]


def test_top_k_is_bounded(spark, odd_dir):
    plan = _executed(R.top_anomalies(E.enrich_logs(_logs(spark, odd_dir)), 5))
    assert "TakeOrderedAndProject" in plan


def test_split_frame_sorts_every_row_once(spark, odd_dir):
    plan = _executed(E.rolling_cost_mean(_logs(spark, odd_dir), EnrichOptions(chunk_rows=200, split=True)))
    final = plan.split("== Initial Plan ==")[0]
    assert sum(line.lstrip(" +-:*(0123456789)").startswith("Window") for line in final.split("\n")) == 1
    assert final.count("Exchange hashpartitioning") == 1
