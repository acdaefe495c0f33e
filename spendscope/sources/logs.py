"""Readers that return any log table in the eight-column log shape."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.schema import LOG_COLUMNS, LOG_SCHEMA


def conform_logs(df: DataFrame) -> DataFrame:
    """Resolve columns by name into the eight-column log shape.

    Missing columns (CPU and memory of a six-column table) become NULL; extra
    columns are dropped; every column is cast to its declared type.
    """
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in LOG_SCHEMA.fields
        ]
    )


def read_log_table(spark: SparkSession, path: str) -> DataFrame:
    """Read one Parquet log table of either width into the log shape."""
    return conform_logs(spark.read.parquet(path))


def scan_logs(spark: SparkSession, paths: Iterable[str] = (), tables: Iterable[str] = ()) -> DataFrame:
    """Union of log tables given as Parquet paths and catalog table names, in the log shape.

    Every stored row is kept, repeats and NULLs included.  Each input is read with
    its own schema and conformed by name, so six- and eight-column tables mix.
    """
    parts = [read_log_table(spark, p) for p in paths] + [conform_logs(spark.table(t)) for t in tables]
    if not parts:
        return spark.createDataFrame([], LOG_SCHEMA)
    return reduce(DataFrame.unionByName, parts)


def read_parquet_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Every ``*.parquet`` file under ``folder``, at any depth, as one log relation.

    The declared eight-column schema is given to the reader, so files without CPU
    and memory read those columns as NULL, and no schema inference pass is needed.
    Files with other names are ignored.
    """
    return (
        spark.read.schema(LOG_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .parquet(folder)
        .select(*LOG_COLUMNS)
    )
