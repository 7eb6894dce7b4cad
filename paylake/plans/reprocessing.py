"""Bronze, silver and quarantine of a landing source, which any range of file days can go through again.

Each source has three stores below one folder.  Bronze and quarantine have a partition for each file day.  Silver has one row per
transaction with the line that it came from, so that a rerun knows which rows to replace.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylake.functions.dates import date_key
from paylake.plans import bronze as B
from paylake.plans import silver as S
from paylake.schemas import MONEY
from paylake.session import work_dir
from paylake.sources import landing as L
from paylake.sources.fact_store import PartitionedSnapshots
from paylake.sources.keyed_store import KeyedStore

FILE_DAY = T.StructField("file_day", T.IntegerType())
BRONZE = T.StructType([
    *[T.StructField(c, T.StringType()) for c in B.BRONZE_COLUMNS], T.StructField("ingestion_timestamp", T.TimestampNTZType()),
    T.StructField("source_file_name", T.StringType()), T.StructField("source_system", T.StringType()),
    T.StructField("line_number", T.IntegerType()), FILE_DAY])
QUARANTINE = T.StructType([
    T.StructField("source_file_name", T.StringType()), T.StructField("line_number", T.IntegerType()),
    T.StructField("record", T.StringType()), T.StructField("failed_rules", T.ArrayType(T.StringType())), FILE_DAY])
SILVER = T.StructType([
    *[T.StructField(c, {"Amount": MONEY, "TransactionDate": T.TimestampNTZType(), "UpdateDate": T.TimestampNTZType()}.get(c, T.StringType()))
      for c in S.SILVER_COLUMNS],
    T.StructField("source_file_name", T.StringType()), T.StructField("line_number", T.IntegerType()), FILE_DAY,
    T.StructField("build", T.StringType())])


def bronze_store(spark: SparkSession, path: str) -> PartitionedSnapshots:
    return PartitionedSnapshots(spark, f"{path}/bronze", BRONZE, "file_day", "rows")


def quarantine_store(spark: SparkSession, path: str) -> PartitionedSnapshots:
    return PartitionedSnapshots(spark, f"{path}/quarantine", QUARANTINE, "file_day", "rows")


def silver_store(spark: SparkSession, path: str) -> KeyedStore:
    return KeyedStore(spark, f"{path}/silver", SILVER, "TransactionID")


def _replace_days(store: PartitionedSnapshots, rows: DataFrame, first: int, last: int) -> None:
    """Days of the range that no longer have rows go, too."""
    state = store.current()
    run_dir = store.begin(state)
    days = [day for day in (state.written_by if state else {}) if first <= day <= last]
    store.commit(run_dir, store.write_partitions(run_dir, state, rows.select(*store.schema.names), days))


def process_range(
    landed: DataFrame, companies: DataFrame, path: str, source: str, start: dt.date = dt.date(1900, 1, 1), end: dt.date = dt.date(9999, 12, 31),
    now: dt.datetime | str = B.NOW, clean: Callable[[DataFrame, DataFrame], DataFrame] = S.checked_rows,
) -> None:
    """Take the files of ``source`` from day ``start`` to ``end`` through all layers below ``path``, for the first time or again.

    Only these days' bronze and quarantine are written, and only silver rows that came from these files, or are older than what they now
    hold, can change.  A rerun without other files or code changes nothing.  ``clean`` types and checks bronze rows.
    """
    spark = landed.sparkSession
    first, last = (int(f"{day:%Y%m%d}") for day in (start, end))
    file_day = date_key(L.file_day(F.col("source_file_name")))
    files = landed.where((F.col("source_system") == source) & L.file_day(F.col("file_name")).between(F.lit(start), F.lit(end)))
    bronze = bronze_store(spark, path)
    _replace_days(bronze, B.bronze_split(files, now)[0].withColumn("file_day", file_day), first, last)

    state = bronze.current()
    inside = [day for day in state.written_by if first <= day <= last]
    stage = work_dir(spark, "checked-range")
    clean(bronze.read(state, inside), companies).write.parquet(stage)
    checked = spark.read.parquet(stage)
    _replace_days(quarantine_store(spark, path), checked.where(F.size("failed_rules") > 0), first, last)

    build = uuid.uuid4().hex
    silver = silver_store(spark, path)
    fresh = S.latest_lines(checked.where(F.size("failed_rules") == 0))
    place = [F.col(c) for c in ("UpdateDate", "source_file_name", "line_number")]
    replaced = silver.rows().where(F.col("file_day").between(first, last)).select("TransactionID", F.struct(*place).alias("was"))
    # a transaction whose row failed this time, or became older, may fall back to a version from another file
    fallen = replaced.join(fresh.select("TransactionID", F.struct(*place).alias("now")), "TransactionID", "left").where(
        "now IS NULL OR now < was").select("TransactionID")
    if not fallen.isEmpty():
        outside = bronze.read(state, [day for day in state.written_by if not first <= day <= last])
        others = clean(outside.withColumn("_id", F.trim("TransactionID")).join(fallen.withColumnRenamed("TransactionID", "_id"), "_id", "left_semi").drop("_id"), companies)
        fresh = S.latest_lines(fresh.unionByName(others.where(F.size("failed_rules") == 0).select(*fresh.columns)))

    def settle(rows: DataFrame) -> DataFrame:
        return S.latest_lines(rows.where((F.col("build") == build) | ~F.col("file_day").between(first, last)))

    silver.merge(fresh.withColumn("build", F.lit(build)), settle, also=replaced.select("TransactionID"))


def silver_rows(spark: SparkSession, path: str) -> DataFrame:
    return silver_store(spark, path).rows().select(*S.SILVER_COLUMNS)
