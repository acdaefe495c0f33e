"""End-to-end runs over a log table in the catalog: the mart build and the analytics report."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from spendscope.operators.enrich import DEFAULTS, EnrichOptions, enrich_logs
from spendscope.operators.quality import quality_report
from spendscope.operators.reports import anomaly_feed, cost_anomalies, latency_profile, service_health_summary
from spendscope.schema import LOG_SCHEMA, STAGED_COLUMNS
from spendscope.operators.sizing import materialize
from spendscope.sources.logs import conform_logs
from spendscope.sources.tables import export_parquet, register_views

MART_TABLES = ("log_observability_enriched", "cost_anomalies", "service_health_summary", "quality_report")


@dataclass
class Marts:
    """Names of what a mart build wrote."""

    staging_view: str
    enriched: str
    anomalies: str
    summary: str
    quality: str


def staging_view_sql(view: str, source_table: str) -> str:
    """The statement that stores the staging view of a log table."""
    types = {f.name: f.dataType.simpleString().upper() for f in LOG_SCHEMA.fields}
    cols = ", ".join(f"CAST(`{c}` AS {types[c]}) AS `{c}`" for c in STAGED_COLUMNS)
    return f"CREATE OR REPLACE VIEW {view} AS SELECT {cols} FROM {source_table}"


def mart_names(database: str) -> Marts:
    """Where a mart build writes in ``database``."""
    return Marts(
        staging_view=f"{database}.stg_raw_logs",
        enriched=f"{database}.log_observability_enriched",
        anomalies=f"{database}.cost_anomalies",
        summary=f"{database}.service_health_summary",
        quality=f"{database}.quality_report",
    )


def build_marts(spark: SparkSession, log_table: str, database: str, opts: EnrichOptions = DEFAULTS) -> Marts:
    """Rebuild the staging view and the mart tables of ``database`` from ``log_table``, then run the checks.

    The enriched table is written once and read back, so the anomaly table, the
    summary and the checks reuse it instead of recomputing the windows.  Every
    table is overwritten: percentiles and rolling frames of old rows change when
    rows are appended, so marts are never maintained by appending.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    names = mart_names(database)
    spark.sql(staging_view_sql(names.staging_view, log_table))
    logs = conform_logs(spark.table(log_table))
    enrich_logs(logs, opts).write.mode("overwrite").format("parquet").saveAsTable(names.enriched)
    enriched = spark.table(names.enriched)
    cost_anomalies(enriched).write.mode("overwrite").format("parquet").saveAsTable(names.anomalies)
    service_health_summary(enriched).write.mode("overwrite").format("parquet").saveAsTable(names.summary)
    quality_report(logs, enriched, spark.table(names.summary), spark.table(names.anomalies)).write.mode(
        "overwrite"
    ).format("parquet").saveAsTable(names.quality)
    return names


@dataclass
class Report:
    """Outputs of an analytics run."""

    views: DataFrame
    latency_profile: DataFrame
    anomaly_feed: DataFrame
    export_path: str


def observability_report(logs: DataFrame, export_path: str) -> Report:
    """Register the log views, profile latency, export the raw rows and return the anomaly feed.

    The feed reads the registered ten-column enriched view, newest first; the
    export holds raw rows, not enriched ones.
    """
    spark = logs.sparkSession
    views = register_views(logs)
    # One row per service, computed now: a run reports it whether or not the feed is read.
    profile = materialize(latency_profile(spark.table("raw_logs")))
    profile.count()
    export_parquet(spark.table("raw_logs"), export_path)
    feed = anomaly_feed(spark.table("log_observability_enriched"))
    return Report(views=views, latency_profile=profile, anomaly_feed=feed, export_path=export_path)
