"""Reading the source tables: one Parquet dataset per table under a root folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, location: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a Parquet table (a path or a catalog name) and keep only ``columns``.

    Selecting early lets the scan read just those columns.
    """
    df = spark.read.parquet(location) if "/" in location else spark.table(location)
    return df.select(*columns) if columns else df


def read_table(spark: SparkSession, root: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    return read_source(spark, table_path(root, name), columns)


def stream_path(spark: SparkSession, root: str, name: str) -> str:
    """A path a file-stream source can read for one table: its folder, or a glob matching only its file."""
    path = table_path(root, name)
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory():
        return path
    return f"{root.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"
