"""Changes of whole tables that take effect in one step, and of several tables all or none.

New contents are written beside a table while readers go on with the old ones, and may be derived
from the table itself.  The table is then pointed at its new folder, which is one change in the
catalog.  Earlier folders stay as they are: queries that still read them end well, and whoever
runs the warehouse decides when to delete them.

A change of several tables is first written down in a journal.  Until then a failure leaves every
table as it was; from then on the change is finished, if need be by the next job that uses the
journal.  Each of its steps can be repeated.  No other job may write to the tables meanwhile.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from spendscope.sources.files import fs_path, move_files, table_location, touch


def write_beside(df: DataFrame, table: str) -> str:
    """Write ``df`` to a new folder beside that of ``table`` and return the folder."""
    current = table_location(df.sparkSession, table).rstrip("/")
    folder = f"{current.partition('--')[0]}--{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return folder


def point_table(spark: SparkSession, table: str, folder: str) -> None:
    """Let ``table`` read from ``folder`` from now on."""
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(table)


def replace_rows(df: DataFrame, table: str) -> None:
    """Replace the contents of an existing table, in one step; ``df`` may read the table itself."""
    point_table(df.sparkSession, table, write_beside(df, table))


def ensure_table(spark: SparkSession, table: str, like: DataFrame) -> None:
    """Create an empty Parquet table with the columns of ``like`` if it does not exist."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in like.schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet")


def change_tables(spark: SparkSession, journal: str, replaced: Mapping[str, DataFrame], added: Mapping[str, DataFrame]) -> None:
    """Replace the contents of some tables and add rows to others, all or none.

    ``journal`` is a folder that belongs to these tables.  Tables must exist; the frames may read them.
    """
    change = {
        "replaced": {table: write_beside(df, table) for table, df in replaced.items()},
        "added": {table: write_beside(df, table) for table, df in added.items()},
    }
    name = f"{journal.rstrip('/')}/{time.time_ns():020d}-{uuid.uuid4().hex}"
    fs, draft = fs_path(spark, f"{name}.draft")
    out = fs.create(draft, True)
    out.write(bytearray(json.dumps(change).encode("utf-8")))
    out.close()
    fs.rename(draft, fs_path(spark, f"{name}.json")[1])
    finish_changes(spark, journal)


def finish_changes(spark: SparkSession, journal: str) -> None:
    """Finish the changes that are written down in ``journal`` but were interrupted, oldest first."""
    fs, folder = fs_path(spark, journal)
    if not fs.exists(folder):
        return
    names = sorted(s.getPath().getName() for s in fs.listStatus(folder))
    for name in (n.removesuffix(".json") for n in names if n.endswith(".json") and n.replace(".json", ".done") not in names):
        path = f"{journal.rstrip('/')}/{name}"
        file = fs.open(fs_path(spark, f"{path}.json")[1])
        change = json.loads(bytes(file.readAllBytes()).decode("utf-8"))
        file.close()
        for table, new in change["replaced"].items():
            point_table(spark, table, new)
        for table, new in change["added"].items():
            move_files(spark, new, table_location(spark, table), name)
            spark.catalog.refreshTable(table)
        touch(spark, f"{path}.done")


