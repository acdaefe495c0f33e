"""Data-quality checks.  A check returns its offending rows and passes when there are none.

:func:`quality_report` runs all twenty declared checks with one aggregate pass per
relation instead of one job per check, and reports ``failures`` and ``passed`` per
check.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.operators.staging import stage_logs
from spendscope.schema import HEALTH_LABELS, LOG_COLUMNS, SEVERITY_LABELS, STAGED_COLUMNS

# Required (never NULL) columns of each relation.
RAW_REQUIRED = ["timestamp", "service_name", "http_status", "response_ms", "estimated_cost_usd"]
ENRICHED_REQUIRED = ["timestamp", "service_name", "service_health_status", "is_server_error", "wasted_cost_usd"]
SUMMARY_REQUIRED = ["service_name", "total_requests"]
ANOMALY_REQUIRED = ["severity"]

# Smallest 5xx cost that must show up as waste.
WASTE_FLOOR_USD = 0.000001


def check_not_null(df: DataFrame, cols: Sequence[str] = RAW_REQUIRED, keep: Sequence[str] | None = None) -> DataFrame:
    """One row per (row, required column that is NULL in it): ``column_name`` plus the row.

    A single pass: the names of the NULL columns of each row are gathered into an
    array and exploded, so a row with two NULL columns yields two rows.
    """
    keep = list(keep) if keep is not None else [c for c in LOG_COLUMNS if c in df.columns]
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]))
    return df.select(F.explode(missing).alias("column_name"), *keep)


def check_unique(df: DataFrame, cols: Sequence[str] = ("service_name",)) -> DataFrame:
    """Non-null key values that occur on more than one row, with their number of rows."""
    cols = list(cols)
    nonnull = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    return (
        df.where(nonnull)
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_accepted_values(relations: Sequence[tuple[str, DataFrame, str, Sequence[str]]]) -> DataFrame:
    """Per (relation, column, non-null value outside its allowed set): the number of rows holding it.

    ``relations`` lists (relation name, frame, column, allowed values).
    """
    parts = [
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(*allowed))
        .groupBy(F.col(col).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("relation"), F.lit(col).alias("column_name"), "value", "row_count")
        for name, df, col, allowed in relations
    ]
    return reduce(DataFrame.unionByName, parts)


def check_non_negative(logs: DataFrame) -> DataFrame:
    """Staged rows with negative latency or negative cost; NULL and zero pass."""
    staged = stage_logs(logs)
    return staged.where((F.col("response_ms") < 0) | (F.col("estimated_cost_usd") < 0)).select(*STAGED_COLUMNS)


def _critical_not_5xx():
    return (F.col("service_health_status") == F.lit("CRITICAL")) & (F.col("is_server_error") == F.lit(False))


def _waste_mismatch():
    status, waste, cost = F.col("http_status"), F.col("wasted_cost_usd"), F.col("estimated_cost_usd")
    below = (status < 500) & (waste != 0)
    missed = (status >= 500) & (waste == 0) & (cost > F.lit(WASTE_FLOOR_USD))
    return F.coalesce(below, F.lit(False)) | F.coalesce(missed, F.lit(False))


def check_critical_is_5xx(enriched: DataFrame) -> DataFrame:
    """Enriched rows labelled CRITICAL whose ``is_server_error`` is false."""
    return enriched.where(_critical_not_5xx()).select(
        "timestamp", "service_name", "http_status", "estimated_cost_usd", "is_server_error", "service_health_status"
    )


def check_p95_within_max(summary: DataFrame) -> DataFrame:
    """Summary rows whose reported p95 exceeds their maximum latency."""
    return summary.where(F.col("p95_latency_ms") > F.col("max_latency_ms")).select(
        "service_name", "p95_latency_ms", "max_latency_ms"
    )


def check_wasted_cost(enriched: DataFrame) -> DataFrame:
    """Rows with waste below status 500, or no waste on a 5xx costing more than a micro-dollar."""
    return enriched.where(_waste_mismatch()).select(
        "timestamp", "service_name", "http_status", "estimated_cost_usd", "wasted_cost_usd"
    )


def reconcile_totals(logs: DataFrame, summary: DataFrame, rel_tol: float = 1e-4) -> DataFrame:
    """One row comparing raw request and cost totals with the summary's; ``passed`` within tolerance.

    Raw rows and summary rows are tagged and summed in a single global aggregate.
    """
    null_double = F.lit(None).cast("double")
    tagged = logs.select(
        F.lit(1).cast("bigint").alias("_raw_row"),
        F.col("estimated_cost_usd").cast("double").alias("_raw_cost"),
        F.lit(0).cast("bigint").alias("_summary_rows"),
        null_double.alias("_summary_cost"),
    ).unionByName(
        summary.select(
            F.lit(0).cast("bigint").alias("_raw_row"),
            null_double.alias("_raw_cost"),
            F.col("total_requests").cast("bigint").alias("_summary_rows"),
            F.col("total_cost_usd").cast("double").alias("_summary_cost"),
        )
    )
    totals = tagged.agg(
        F.coalesce(F.sum("_raw_row"), F.lit(0)).cast("bigint").alias("raw_requests"),
        F.coalesce(F.sum("_summary_rows"), F.lit(0)).cast("bigint").alias("summary_requests"),
        F.sum("_raw_cost").alias("raw_cost_usd"),
        F.sum("_summary_cost").alias("summary_cost_usd"),
    )
    same_count = F.col("raw_requests") == F.col("summary_requests")
    close = F.abs(F.col("raw_cost_usd") - F.col("summary_cost_usd")) <= F.lit(rel_tol) * F.abs(F.col("raw_cost_usd"))
    # Both cost sums NULL (no costs at all) reconcile trivially.
    costs_absent = F.col("raw_cost_usd").isNull() & F.col("summary_cost_usd").isNull()
    passed = same_count & F.coalesce(close, costs_absent)
    return totals.select(
        "raw_requests", "raw_cost_usd", "summary_requests", "summary_cost_usd", F.coalesce(passed, F.lit(False)).alias("passed")
    ).select("raw_requests", "summary_requests", "raw_cost_usd", "summary_cost_usd", "passed")


def diff_tables(left: DataFrame, right: DataFrame, cols: Sequence[str], left_name: str = "left", right_name: str = "right") -> DataFrame:
    """Multiset difference of two relations on ``cols`` in both directions, labelled by ``side``.

    NULLs compare equal; a row present a times on the left and b times on the right
    appears |a - b| times on the side that has more.  Both directions come from one
    aggregate of signed counts, so the comparison is a single shuffle.
    """
    cols = list(cols)
    signed = left.select(*cols, F.lit(1).alias("_side_weight")).unionByName(
        right.select(*cols, F.lit(-1).alias("_side_weight"))
    )
    balance = signed.groupBy(*cols).agg(F.sum("_side_weight").alias("_balance")).where(F.col("_balance") != 0)
    side = F.when(F.col("_balance") > 0, F.lit(left_name)).otherwise(F.lit(right_name))
    return balance.select(
        side.alias("side"), *cols, F.explode(F.sequence(F.lit(1), F.abs(F.col("_balance")))).alias("_copy")
    ).drop("_copy")


def _report_rows(agg: DataFrame, relation: str, checks: Sequence[str]) -> DataFrame:
    return agg.unpivot([], list(checks), "check_name", "failures").select(
        "check_name", F.lit(relation).alias("relation"), F.col("failures").cast("bigint").alias("failures")
    )


def quality_report(raw: DataFrame, enriched: DataFrame, summary: DataFrame, anomalies: DataFrame) -> DataFrame:
    """All twenty declared checks: ``check_name, relation, failures, passed``.

    ``failures`` counts offending rows, except that the unique and accepted-values
    checks count offending distinct values.  The staging check reads the same rows
    as the raw table, so both share one pass.
    """
    raw_aggs = [F.count_if(F.col(c).isNull()).alias(f"not_null:{c}") for c in RAW_REQUIRED]
    raw_aggs.append(
        F.count_if((F.col("response_ms") < 0) | (F.col("estimated_cost_usd") < 0)).alias("no_negative_latency_or_cost")
    )
    raw_pass = raw.agg(*raw_aggs)
    raw_rows = _report_rows(raw_pass.drop("no_negative_latency_or_cost"), "raw_logs", [f"not_null:{c}" for c in RAW_REQUIRED])
    stg_rows = _report_rows(raw_pass.select("no_negative_latency_or_cost"), "stg_raw_logs", ["no_negative_latency_or_cost"])

    status = F.col("service_health_status")
    enr_checks = [f"not_null:{c}" for c in ENRICHED_REQUIRED] + [
        "accepted_values:service_health_status",
        "critical_rows_are_5xx",
        "wasted_cost_only_on_5xx",
    ]
    enr_pass = enriched.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"not_null:{c}") for c in ENRICHED_REQUIRED],
        F.count_distinct(F.when(status.isNotNull() & ~status.isin(*HEALTH_LABELS), status)).alias(
            "accepted_values:service_health_status"
        ),
        F.count_if(_critical_not_5xx()).alias("critical_rows_are_5xx"),
        F.count_if(_waste_mismatch()).alias("wasted_cost_only_on_5xx"),
    )
    enr_rows = _report_rows(enr_pass, "log_observability_enriched", enr_checks)

    per_name = summary.groupBy("service_name").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("total_requests").isNull()).alias("_null_totals"),
        F.count_if(F.col("p95_latency_ms") > F.col("max_latency_ms")).alias("_p95_above_max"),
    )
    sum_pass = per_name.agg(
        F.coalesce(F.sum(F.when(F.col("service_name").isNull(), F.col("_rows"))), F.lit(0)).alias("not_null:service_name"),
        F.coalesce(F.sum("_null_totals"), F.lit(0)).alias("not_null:total_requests"),
        F.count_if(F.col("service_name").isNotNull() & (F.col("_rows") > 1)).alias("unique:service_name"),
        F.coalesce(F.sum("_p95_above_max"), F.lit(0)).alias("p95_not_above_max"),
    )
    sum_rows = _report_rows(
        sum_pass,
        "service_health_summary",
        [f"not_null:{c}" for c in SUMMARY_REQUIRED] + ["unique:service_name", "p95_not_above_max"],
    )

    sev = F.col("severity")
    ano_pass = anomalies.agg(
        F.count_if(sev.isNull()).alias("not_null:severity"),
        F.count_distinct(F.when(sev.isNotNull() & ~sev.isin(*SEVERITY_LABELS), sev)).alias("accepted_values:severity"),
    )
    ano_rows = _report_rows(ano_pass, "cost_anomalies", ["not_null:severity", "accepted_values:severity"])

    rows = reduce(DataFrame.unionByName, [raw_rows, enr_rows, sum_rows, ano_rows, stg_rows])
    return rows.withColumn("passed", F.col("failures") == F.lit(0))
