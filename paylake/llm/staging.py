"""Results that several later steps read are written once, to the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylake.session import work_dir


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    The files outlive lost executors, and the optimizer then knows their size.  The folder is new, and it is
    removed when the application ends.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")
