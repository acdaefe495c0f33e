"""One run from new events to dashboards, which goes on where it stopped.

Every finished step leaves a marker in the run's folder.  A run that failed is taken up at its
first unfinished step; the steps before it aren't repeated.  Each step replaces what an earlier
attempt of its own left behind.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spendscope.operators.enrich import DEFAULTS, EnrichOptions
from spendscope.plans.pipelines import Marts, build_marts, mart_names
from spendscope.plans.stored_views import store_log_views
from spendscope.sources.files import exists, fs_path, touch
from spendscope.sources.tables import export_parquet, sync_warehouse
from spendscope.streaming.ingest import ingest_log_stream
from spendscope.streaming.metrics import read_ingest_metrics


def _current_run(spark: SparkSession, runs: str) -> str:
    """The folder of the run that is to go on, or of a new one."""
    fs, folder = fs_path(spark, runs)
    numbers = sorted(int(s.getPath().getName()) for s in fs.listStatus(folder)) if fs.exists(folder) else []
    last = numbers[-1] if numbers else 0
    if not numbers or exists(spark, f"{runs}/{last}/published"):
        last += 1
    fs.mkdirs(fs_path(spark, f"{runs}/{last}")[1])
    return f"{runs}/{last}"


def refresh_dashboards(
    spark: SparkSession, stream: DataFrame, log_table: str, database: str, warehouse: str, folder: str, opts: EnrichOptions = DEFAULTS
) -> tuple[Marts, DataFrame]:
    """Ingest what is new on ``stream``, rebuild and check the marts, and publish the log table to the warehouse.

    Rejected deliveries go to the table ``rejected_events`` of ``database``.  ``warehouse`` is the
    database behind the dashboards: its ``raw_logs`` is replaced by an export of the log table, and
    the enriched view over it is stored there.  ``folder`` keeps checkpoints, the export and the record
    of steps.  Returns the marts and the live metrics of all that was ever ingested.
    """
    root = folder.rstrip("/")
    run = _current_run(spark, f"{root}/runs")
    export, table = f"{root}/export", f"{warehouse}.raw_logs"
    for name in (database, warehouse):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}")

    def ingest() -> None:
        ingest_log_stream(stream, log_table, f"{root}/checkpoint", metrics_path=f"{root}/metrics", rejected_table=f"{database}.rejected_events").awaitTermination()
        spark.catalog.refreshTable(log_table)  # the stream has a session of its own

    steps: dict[str, Callable[[], object]] = {
        "ingested": ingest,
        "built": lambda: build_marts(spark, log_table, database, opts),
        "exported": lambda: export_parquet(spark.table(log_table), export),
        "synced": lambda: sync_warehouse(spark, export, table),
        "published": lambda: store_log_views(spark, table, warehouse),
    }
    for name, step in steps.items():
        if not exists(spark, f"{run}/{name}"):
            step()
            touch(spark, f"{run}/{name}")
    return mart_names(database), read_ingest_metrics(spark, f"{root}/metrics")
