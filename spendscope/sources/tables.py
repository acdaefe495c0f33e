"""The log table in a Spark catalog, Parquet exports and warehouse syncs.

Tables are plain Parquet data-source tables of the session catalog, resolved by
name.  Writes are single distributed jobs; no row passes through the driver.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spendscope.schema import LOG_SCHEMA
from spendscope.sources.changes import replace_rows
from spendscope.sources.logs import conform_logs, read_parquet_tree

LOG_TABLE_DDL = ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in LOG_SCHEMA.fields)


def ensure_log_table(spark: SparkSession, table: str) -> DataFrame:
    """Create the empty eight-column log table if it does not exist; repeating it changes nothing."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({LOG_TABLE_DDL}) USING parquet")
    return spark.table(table)


def append_logs(logs: DataFrame, table: str) -> None:
    """Append a batch of log records, keeping the eight known fields by name.

    Extra columns are dropped and missing ones written as NULL; existing rows are
    neither changed nor de-duplicated.
    """
    conform_logs(logs).write.mode("append").format("parquet").saveAsTable(table)


def replace_logs(logs: DataFrame, table: str) -> int:
    """Replace the table's contents with ``logs`` in one step and return the number of rows written.

    ``logs`` may be read from the table itself, and a failed load leaves the table as it was.  The
    count is observed while the rows are written, so the load is one job.
    """
    ensure_log_table(logs.sparkSession, table)
    seen = Observation("loaded_rows")
    replace_rows(conform_logs(logs).observe(seen, F.count(F.lit(1)).alias("rows")), table)
    return int(seen.get["rows"])


def export_parquet(logs: DataFrame, path: str) -> None:
    """Write the raw log rows as a Parquet folder, replacing an earlier export at ``path``.

    Missing parent directories are created by the file system on write.
    """
    conform_logs(logs).write.mode("overwrite").parquet(path)


def sync_warehouse(spark: SparkSession, folder: str, table: str, enriched_view: str | None = None) -> bool:
    """Replace ``table`` with the union of every ``*.parquet`` file under ``folder``.

    Returns False, leaving the table untouched, when the tree holds no Parquet
    file.  The file listing happens once on the driver; the load is one job, and
    readers see the old contents until it has ended.  With ``enriched_view`` the wide enriched relation over the
    loaded table is published under that name.
    """
    files = read_parquet_tree(spark, folder)
    if not files.inputFiles():
        return False
    ensure_log_table(spark, table)
    replace_rows(files, table)
    if enriched_view:
        from spendscope.operators.enrich import EnrichOptions, enrich_logs

        enrich_logs(spark.table(table), EnrichOptions(live=True)).createOrReplaceTempView(enriched_view)
    return True


# SQL names under which the log relations are published.
RAW_VIEW = "raw_logs"
STAGED_VIEW = "stg_raw_logs"
ENRICHED_VIEW = "log_observability_enriched"


def register_views(logs: DataFrame, raw: str = RAW_VIEW, staged: str = STAGED_VIEW, enriched: str = ENRICHED_VIEW) -> DataFrame:
    """Publish the log table, its staging view and the ten-column enriched view under SQL names.

    Registering again replaces the views; rows appended later count in every column without
    it.  Returns one row per name with the number
    of rows a query of that name returns.
    """
    from spendscope.operators.enrich import EnrichOptions, enrich_logs_basic
    from spendscope.operators.staging import stage_logs

    spark = logs.sparkSession
    logs.createOrReplaceTempView(raw)
    stage_logs(spark.table(raw)).createOrReplaceTempView(staged)
    enrich_logs_basic(spark.table(raw), EnrichOptions(live=True)).createOrReplaceTempView(enriched)
    counts = [spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("view_name"), "row_count") for name in (raw, staged, enriched)]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


SAVED_QUERY_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "sql")


def run_saved_query(spark: SparkSession, name: str, sql_dir: str = SAVED_QUERY_DIR) -> DataFrame:
    """Run the saved SQL text ``<sql_dir>/<name>.sql`` against the registered views."""
    with open(os.path.join(sql_dir, f"{name}.sql"), encoding="utf-8") as fh:
        return spark.sql(fh.read())


def register_view_files(spark: SparkSession, sql_dir: str) -> None:
    """Run every ``*.sql`` file of a folder in file-name order.

    Each file holds one ``CREATE OR REPLACE VIEW`` statement, of a temporary view or a stored
    one, and may use the views before it and the registered log views.
    """
    for name in sorted(os.listdir(sql_dir)):
        if name.endswith(".sql"):
            run_saved_query(spark, name.removesuffix(".sql"), sql_dir)
