"""Small-file compaction of partitioned datasets.

Only small files are read and rewritten.  Within a partition, they are put together until they reach the target size, and
large files, or a small one that is alone in its partition, stay where they are.  A manifest names the live files of both
kinds.  Readers take their files from it, so that the merged files are swapped in by one pointer, written at the end.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylake.sources import files

MB = 1024 * 1024


def _read(spark: SparkSession, base: str, paths: list[str], fmt: str, schema: T.StructType, partition_by: list[str],
          options: dict | None) -> DataFrame:
    typed = T.StructType(schema.fields + [T.StructField(c, T.StringType()) for c in partition_by])
    return spark.read.schema(typed).options(**options or {}, basePath=base).format(fmt).load(paths)


def _name(file_path: str) -> Column:
    """The name that a reader takes; ``_metadata.file_path`` has it with escapes, as a URI."""
    return F.url_decode(F.replace(F.col(file_path), F.lit("+"), F.lit("%2B")))


def file_sizes(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """(partition values..., file_path, file_size) of every file behind ``df``."""
    return df.select(*partition_by, F.col("_metadata.file_path").alias("file_path"),
                     F.col("_metadata.file_size").alias("file_size")).distinct()


def _merge_plan(sizes: DataFrame, partition_by: list[str], target_bytes: int, small_bytes: int) -> DataFrame:
    """``sizes`` with ``bin``: files with one number are merged within their partition, and those without stay."""
    small = F.col("file_size") < small_bytes
    earlier = Window.partitionBy(*partition_by).orderBy("file_path").rowsBetween(Window.unboundedPreceding, -1)
    total = F.coalesce(F.sum(F.when(small, F.col("file_size"))).over(earlier), F.lit(0))
    binned = sizes.withColumn("bin", F.when(small, F.floor(total / target_bytes)))
    together = F.count("bin").over(Window.partitionBy(*partition_by, "bin"))
    return binned.withColumn("_together", together).withColumn("bin", F.when(F.col("_together") > 1, F.col("bin"))).drop("_together")


def read_live(spark: SparkSession, manifest: str, fmt: str, schema: T.StructType, partition_by: list[str],
              options: dict | None = None) -> DataFrame:
    """The rows of the files that ``manifest`` names.  Their names pass through the driver, as in any listing by Spark."""
    bases = spark.read.parquet(manifest).groupBy("base").agg(F.collect_list(_name("file_path")).alias("paths")).collect()
    parts = [_read(spark, b.base, b.paths, fmt, schema, partition_by, options) for b in bases]
    if not parts:
        return spark.createDataFrame([], T.StructType(schema.fields + [T.StructField(c, T.StringType()) for c in partition_by]))
    return reduce(DataFrame.unionByName, parts)


def compact(spark: SparkSession, path: str, out: str, fmt: str, schema: T.StructType, partition_by: list[str],
            target_bytes: int = 256 * MB, small_bytes: int = 64 * MB, options: dict | None = None) -> dict:
    """Merge the small files of ``path`` into ``out``, a new folder, and return the numbers of files.

    ``<out>/manifest`` then names the live files, for ``read_live``.  Files of ``path`` are left in place, and the merged
    ones among them can go once no reader uses an older manifest.
    """
    def sizes(base: str) -> DataFrame:
        return file_sizes(_read(spark, base, [base], fmt, schema, partition_by, options), partition_by)

    _merge_plan(sizes(path), partition_by, target_bytes, small_bytes).write.parquet(f"{out}/plan")
    plan = spark.read.schema(", ".join([*(f"`{c}` string" for c in partition_by), "file_path string, file_size long, bin long"])
                             ).parquet(f"{out}/plan")
    moved = plan.where("bin IS NOT NULL").select("file_path", "bin")
    live = plan.where("bin IS NULL").select(F.lit(path).alias("base"), "file_path", "file_size")
    paths = [r.name for r in moved.select(_name("file_path").alias("name")).collect()]
    if paths:
        rows = _read(spark, path, paths, fmt, schema, partition_by, options).withColumn("_file", F.col("_metadata.file_path"))
        bins = plan.where("bin IS NOT NULL").select(*partition_by, "bin").distinct().count()
        merged = f"{out}/merged"
        (rows.join(moved, F.col("_file") == F.col("file_path")).repartition(bins, *partition_by, "bin")
         .drop("_file", "file_path", "bin").write.options(**options or {}).format(fmt).partitionBy(*partition_by).save(merged))
        live = live.union(sizes(merged).select(F.lit(merged), "file_path", "file_size"))
    live.write.parquet(f"{out}/manifest")
    return {"files_before": plan.count(), "merged": len(paths), "files_after": spark.read.parquet(f"{out}/manifest").count()}


def publish_pointer(spark: SparkSession, pointer: str, target: str) -> None:
    """Make ``target`` the current manifest; written last, after the files that it names."""
    files.touch(spark, pointer, target)


def current(spark: SparkSession, pointer: str) -> str:
    return files.read_text(spark, pointer).strip()
