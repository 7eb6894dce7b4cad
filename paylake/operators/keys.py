"""Surrogate keys 1, 2, ... in the order of a column, without a single-task window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.session import freeze

_LOW_BITS = (1 << 33) - 1  # monotonically_increasing_id keeps the in-partition row number here


#: So many rows sort quickly in one task.
ONE_TASK_ROWS = 500_000


def partitions_for(spark: SparkSession, rows: int) -> int:
    """As many partitions as the session sets, or more, so that none of ``rows`` has too many for one task."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // ONE_TASK_ROWS))


def assign_keys(df: DataFrame, order_by: str, key: str, after: int = 0, rows: int | None = None,
                at_most: int = 0) -> DataFrame:
    """Number rows by ``order_by`` (unique) from ``after + 1`` upwards.

    Rows are range-partitioned and sorted on ``order_by``; the documented layout of
    ``monotonically_increasing_id`` gives each row its partition and position.  The
    numbered frame is frozen so the range boundaries cannot change between the count
    of each partition and the final numbering; only one small count per partition
    reaches the driver.  If ``rows`` says that ``df`` is small, one task numbers it and
    nothing is frozen.  Where the number isn't known, ``at_most`` keeps the tasks of a large ``df`` small.
    """
    if rows is not None and rows <= ONE_TASK_ROWS:
        return df.repartition(1).sortWithinPartitions(order_by).withColumn(key, F.monotonically_increasing_id() + 1 + after)
    spark = df.sparkSession
    parts = partitions_for(spark, rows or at_most)
    ranged = (
        df.repartitionByRange(parts, order_by)
        .sortWithinPartitions(order_by)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    ranged = freeze(ranged)
    sizes = {
        r["_pid"]: r["n"]
        for r in ranged.groupBy(F.shiftright("_mid", 33).alias("_pid")).agg(F.count("*").alias("n")).collect()
    }
    offsets, total = [], after
    for pid in range(max(sizes, default=-1) + 1):
        offsets.append(total)
        total += sizes.get(pid, 0)
    if not offsets:
        return ranged.drop("_mid").withColumn(key, F.lit(None).cast("bigint"))
    base = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]),
                        (F.shiftright("_mid", 33) + 1).cast("int"))
    return ranged.withColumn(key, base + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)) + 1).drop("_mid")


def number_sorted(rows: DataFrame, order_by: str, key: str, after: int = 0) -> DataFrame:
    """As :func:`assign_keys`, for rows just read from Parquet files that each hold one range of ``order_by`` in its order.

    A row's place in its file is its number but for what the files before hold, so that no row is sorted or moved again.
    """
    placed = rows.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    offsets, total = [], after
    for file, _, n in sorted(placed.groupBy("_file").agg(F.min(order_by), F.count("*")).collect(), key=lambda r: r[1]):
        offsets.append((file, total))
        total += n
    before = rows.sparkSession.createDataFrame(offsets, "_file string, _before long")
    return placed.join(F.broadcast(before), "_file").withColumn(key, F.col("_before") + F.col("_row") + 1).drop("_file", "_row", "_before")
