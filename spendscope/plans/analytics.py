"""Analytics jobs over the log tables of a data folder.

Each job takes a session and the folder that holds ``raw_logs.parquet`` (and, for
the history jobs, ``narrow_logs.parquet``) and returns a DataFrame; nothing is
collected.  They are the entry points a scheduler or notebook calls.
"""

from __future__ import annotations

import os
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendscope.operators import enrich as E
from spendscope.operators import outages as O
from spendscope.operators import producer as P
from spendscope.operators import quality as Q
from spendscope.operators import reports as R
from spendscope.operators.degradation import slower_services
from spendscope.operators.feed_changes import anomaly_feed_changes
from spendscope.operators.names import misspelled_services
from spendscope.operators.sizing import materialize
from spendscope.operators.staging import stage_logs
from spendscope.sources import tables as TB
from spendscope.sources import wire as W
from spendscope.sources.logs import read_log_table, scan_logs


def raw_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight-column log table of a data folder."""
    return read_log_table(spark, os.path.join(data_dir, "raw_logs.parquet"))


def narrow_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six-column historical log table of a data folder, in the log shape."""
    return read_log_table(spark, os.path.join(data_dir, "narrow_logs.parquet"))


def history_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Historical and current logs as one log table."""
    return scan_logs(
        spark,
        paths=[os.path.join(data_dir, "raw_logs.parquet"), os.path.join(data_dir, "narrow_logs.parquet")],
    )


# Per-request enrichment.
def enrich_logs_job(spark, data_dir):
    return E.enrich_logs(raw_logs(spark, data_dir))


def enrich_logs_basic_job(spark, data_dir):
    return E.enrich_logs_basic(raw_logs(spark, data_dir))


def error_flags_job(spark, data_dir):
    return E.error_flags(raw_logs(spark, data_dir))


def wasted_cost_job(spark, data_dir):
    return E.wasted_cost(raw_logs(spark, data_dir))


def cost_per_1k_job(spark, data_dir):
    return E.cost_per_1k(raw_logs(spark, data_dir))


def latency_tail_job(spark, data_dir):
    return E.latency_tail(raw_logs(spark, data_dir))


def cost_z_score_job(spark, data_dir):
    return E.cost_z_score(raw_logs(spark, data_dir))


def cost_anomaly_flag_job(spark, data_dir):
    return E.cost_anomaly_flag(raw_logs(spark, data_dir))


def health_status_job(spark, data_dir):
    return E.health_status(raw_logs(spark, data_dir))


def rolling_cost_mean_job(spark, data_dir):
    return E.rolling_cost_mean(raw_logs(spark, data_dir))


def rolling_cost_std_job(spark, data_dir):
    return E.rolling_cost_std(raw_logs(spark, data_dir))


def rolling_unit_cost_job(spark, data_dir):
    return E.rolling_unit_cost(raw_logs(spark, data_dir))


def service_p95_job(spark, data_dir):
    return E.service_p95(raw_logs(spark, data_dir))


def service_p99_job(spark, data_dir):
    return E.service_p99(raw_logs(spark, data_dir))


def stage_logs_job(spark, data_dir):
    return stage_logs(raw_logs(spark, data_dir))


def scan_logs_job(spark, data_dir):
    return history_logs(spark, data_dir)


# Feeds.
def cost_anomalies_job(spark, data_dir):
    return R.cost_anomalies(E.enrich_logs(raw_logs(spark, data_dir)))


def anomaly_feed_job(spark, data_dir):
    return R.anomaly_feed(E.enrich_logs(raw_logs(spark, data_dir)))


def top_anomalies_job(spark, data_dir, k: int = 1):
    return R.top_anomalies(E.enrich_logs(raw_logs(spark, data_dir)), k)


# Reports.
def live_service_metrics_job(spark, data_dir):
    return R.live_service_metrics(raw_logs(spark, data_dir))


def latency_profile_job(spark, data_dir):
    return R.latency_profile(raw_logs(spark, data_dir))


def approx_latency_profile_job(spark, data_dir):
    return R.approx_latency_profile(raw_logs(spark, data_dir))


def service_health_summary_job(spark, data_dir):
    return R.service_health_summary(E.enrich_logs(raw_logs(spark, data_dir)))


def history_health_summary_job(spark, data_dir):
    return R.service_health_summary(E.enrich_logs(history_logs(spark, data_dir)))


def log_totals_job(spark, data_dir):
    return R.log_totals(raw_logs(spark, data_dir))


def spend_overview_job(spark, data_dir):
    return R.spend_overview(E.enrich_logs(raw_logs(spark, data_dir)))


def health_breakdown_job(spark, data_dir):
    return R.health_breakdown(E.enrich_logs(raw_logs(spark, data_dir)))


def cost_latency_series_job(spark, data_dir):
    return R.cost_latency_series(raw_logs(spark, data_dir))


def service_cost_trend_job(spark, data_dir):
    return R.service_cost_trend(raw_logs(spark, data_dir))


def error_triage_job(spark, data_dir):
    return R.error_triage(raw_logs(spark, data_dir))


def latency_tail_share_job(spark, data_dir):
    return R.latency_tail_share(E.enrich_logs(raw_logs(spark, data_dir)))


def z_score_floor_job(spark, data_dir):
    return R.z_score_floor(E.enrich_logs(raw_logs(spark, data_dir)))


# Triage of failures and of names.
def service_outages_job(spark, data_dir, min_failures: int = 3):
    return O.service_outages(raw_logs(spark, data_dir), min_failures)


def incident_timeline_job(spark, data_dir, min_failures: int = 3):
    return O.incident_timeline(service_outages_job(spark, data_dir, min_failures))


def misspelled_services_job(spark, data_dir):
    return misspelled_services(raw_logs(spark, data_dir))


# Quality checks.
def check_not_null_job(spark, data_dir):
    return Q.check_not_null(raw_logs(spark, data_dir))


def check_unique_job(spark, data_dir):
    return Q.check_unique(R.service_health_summary(E.enrich_logs(raw_logs(spark, data_dir))))


def check_accepted_values_job(spark, data_dir):
    enriched = E.enrich_logs(raw_logs(spark, data_dir))
    anomalies = R.cost_anomalies(enriched)
    return Q.check_accepted_values(
        [
            ("log_observability_enriched", enriched, "service_health_status", ["HEALTHY", "WARNING", "CRITICAL"]),
            ("cost_anomalies", anomalies, "severity", ["WARNING", "CRITICAL"]),
        ]
    )


def check_non_negative_job(spark, data_dir):
    return Q.check_non_negative(raw_logs(spark, data_dir))


def check_critical_is_5xx_job(spark, data_dir):
    return Q.check_critical_is_5xx(E.enrich_logs(raw_logs(spark, data_dir)))


def check_p95_within_max_job(spark, data_dir):
    return Q.check_p95_within_max(R.service_health_summary(E.enrich_logs(raw_logs(spark, data_dir))))


def check_wasted_cost_job(spark, data_dir):
    return Q.check_wasted_cost(E.enrich_logs(raw_logs(spark, data_dir)))


def reconcile_totals_job(spark, data_dir):
    logs = raw_logs(spark, data_dir)
    return Q.reconcile_totals(logs, R.service_health_summary(E.enrich_logs(logs)))


def quality_report_job(spark, data_dir):
    """All twenty checks over the log table and its marts, computed from one enrichment."""
    logs = raw_logs(spark, data_dir)
    enriched = materialize(E.enrich_logs(logs))
    summary = R.service_health_summary(enriched)
    return Q.quality_report(logs, enriched, summary, R.cost_anomalies(enriched))


def diff_tables_job(spark, data_dir):
    """What the narrow view and the wide table disagree on, with the rolling frames of each computed in another way."""
    logs = raw_logs(spark, data_dir)
    cols = ["timestamp", "service_name", "response_ms", "service_p95_ms", "is_latency_tail", "cost_z_score", "is_cost_anomaly"]
    narrow = E.enrich_logs_basic(logs)
    wide = E.enrich_logs(logs, E.EnrichOptions(split=True, chunk_rows=E.DEFAULTS.chunk_rows // 2))
    return Q.diff_tables(narrow, wide, cols, "narrow_only", "wide_only")


# Wire messages and producer rules.
def log_wire(spark, data_dir):
    """The delivered wire messages of a data folder."""
    return spark.read.parquet(os.path.join(data_dir, "log_wire.parquet"))


def parse_log_events_job(spark, data_dir):
    return W.parse_log_events(log_wire(spark, data_dir))


def rejected_log_events_job(spark, data_dir):
    return W.rejected_log_events(log_wire(spark, data_dir))


def encode_log_events_job(spark, data_dir):
    return W.encode_log_events(raw_logs(spark, data_dir))


def derive_log_level_job(spark, data_dir):
    return P.derive_log_level(raw_logs(spark, data_dir))


def estimate_request_cost_job(spark, data_dir):
    return P.estimate_request_cost(raw_logs(spark, data_dir))


# Views and saved SQL.
def register_views_job(spark, data_dir):
    return TB.register_views(raw_logs(spark, data_dir))


def run_saved_query_job(spark, data_dir, name: str = "failed_spend"):
    TB.register_views(raw_logs(spark, data_dir))
    return TB.run_saved_query(spark, name)


# Where spend moves, and with what.
def cost_latency_correlation_job(spark, data_dir):
    return R.cost_latency_correlation(raw_logs(spark, data_dir))


def spend_change_drivers_job(spark, data_dir, month: date = date(2026, 11, 1)):
    return R.spend_change_drivers(scan_logs_job(spark, data_dir), month)


# What later or earlier records change.
def anomaly_feed_changes_job(spark, data_dir):
    """What the history, loaded after the current logs were published, changes in their anomaly feed."""
    return anomaly_feed_changes(raw_logs(spark, data_dir), narrow_logs(spark, data_dir))


def slower_services_job(spark, data_dir, month: date = date(2026, 11, 1)):
    return slower_services(history_logs(spark, data_dir), month)
