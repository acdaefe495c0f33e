"""Files of tables and small marker files, through Hadoop's file systems."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def fs_path(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it knows it."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = fs_path(spark, path)
    return bool(fs.exists(p))


def touch(spark: SparkSession, path: str) -> None:
    fs, p = fs_path(spark, path)
    fs.create(p, True).close()


def table_location(spark: SparkSession, table: str) -> str:
    """The storage folder of a catalog table."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where(F.col("col_name") == "Location").collect()
    if not rows:
        raise ValueError(f"table {table} has no storage location")
    return rows[0]["data_type"]


def move_files(spark: SparkSession, staged: str, target_dir: str, prefix: str) -> None:
    """Move staged Parquet files into ``target_dir`` under names that begin with ``prefix``; safe to repeat."""
    fs, src = fs_path(spark, staged)
    for status in fs.listStatus(src):
        name = status.getPath().getName()
        if not name.endswith(".parquet"):
            continue
        _, target = fs_path(spark, f"{target_dir.rstrip('/')}/{prefix}-{name}")
        if not fs.exists(target) and not fs.rename(status.getPath(), target):
            raise OSError(f"could not move {status.getPath()} to {target}; repeat the step")
