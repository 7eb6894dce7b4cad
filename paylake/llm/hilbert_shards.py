"""Training shards laid along a Hilbert curve over several metadata columns.

Each column is cut into 2^bits ranges of about equal row count.  A cell of that grid has an index on the Hilbert
curve, and neighbours on the curve are neighbours in every column.  Rows are sorted by that index, and the order is
cut into runs of equal length.  A shard therefore spans a small range of each column, so that Parquet's min and max
statistics let a reader skip most shards whichever of the columns it filters on.
"""

from __future__ import annotations

import itertools
import os

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from paylake.llm.staging import documents, stage

#: monotonically_increasing_id() holds the partition's number above this bit and the row's below it.
PARTITION_BIT = 33


def hilbert_index(cell: tuple[int, ...], bits: int) -> int:
    """Position of a grid cell on the Hilbert curve through a cube with 2^bits cells a side (Skilling, 2004)."""
    x, top = list(cell), 1 << (bits - 1)
    bit = top
    while bit > 1:
        low = bit - 1
        for i, value in enumerate(x):
            if value & bit:
                x[0] ^= low
            else:
                swap = (x[0] ^ value) & low
                x[0] ^= swap
                x[i] ^= swap
        bit >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip, bit = 0, top
    while bit > 1:
        if x[-1] & bit:
            flip ^= bit - 1
        bit >>= 1
    index = 0
    for b in reversed(range(bits)):
        for value in x:
            index = index << 1 | ((value ^ flip) >> b & 1)
    return index


def _as_numbers(docs: DataFrame, columns: list[str]) -> dict[str, Column]:
    """An order-preserving number for each column; text counts by the six bytes after what all its values share."""
    texts = [c for c in columns if isinstance(docs.schema[c].dataType, StringType)]
    ends = docs.agg(*[f(c).alias(f"{f.__name__}_{c}") for c in texts for f in (F.min, F.max)]).first() if texts else None
    numbers = {}
    for c in columns:
        if c in texts:
            shared = len(os.path.commonprefix([(ends[f"{f}_{c}"] or "").encode() for f in ("min", "max")]))
            bytes_after = F.substring(F.col(c).cast("binary"), shared + 1, 6)
            numbers[c] = F.conv(F.rpad(F.hex(bytes_after), 12, "0"), 16, 10).cast("double")
        elif isinstance(docs.schema[c].dataType, NumericType):
            numbers[c] = F.col(c).cast("double")
        else:
            numbers[c] = F.unix_micros(F.col(c).cast("timestamp")).cast("double")
    return numbers


def shard_by_hilbert_curve(docs: DataFrame, columns: list[str], shards: int = 24, bits: int = 4) -> DataFrame:
    """``docs`` with ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each shard), sorted along the curve.

    Shard sizes differ by one row at most.  NULL sorts before all values of a column.  Rows of one cell keep the
    order of the input, so equal rows and a value that most rows share are split between shards like any others.
    An empty table gives an empty result.  Columns of ``docs`` named shard or slot are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("shard", "slot")
    numbers = _as_numbers(docs, columns)
    cuts = [i / 2**bits for i in range(1, 2**bits)]
    bounds = docs.agg(*[F.percentile_approx(v, cuts).alias(f"b{i}") for i, v in enumerate(numbers.values())]).first()
    # one row for each grid cell: 2^(bits * columns), a size that the parameters fix
    grid = list(itertools.product(range(2**bits), repeat=len(columns)))
    curve = spark.createDataFrame(pd.DataFrame({
        "_cell": range(len(grid)), "_index": [hilbert_index(cell, bits) for cell in grid],
    }))
    cell = F.lit(0)
    for i, value in enumerate(numbers.values()):
        passed = sum((F.when(value > b, 1).otherwise(0) for b in bounds[i] or []), F.lit(0))
        cell = cell * 2**bits + passed
    ordered = (
        docs.withColumns({"_cell": cell.cast("long"), "_row": F.monotonically_increasing_id()})
        .join(F.broadcast(curve), "_cell")
        .repartitionByRange("_index", "_row").sortWithinPartitions("_index", "_row")
        .drop("_cell", "_index", "_row").withColumn("_position", F.monotonically_increasing_id())
    )
    staged = stage(ordered, "hilbert-order")
    part = F.shiftright("_position", PARTITION_BIT)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # one row for each partition of the sorted table
    starts = staged.groupBy(part.alias("_part")).count().select(
        "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"),
        F.sum("count").over(Window.partitionBy()).alias("_rows"))
    rank = F.col("_start") + F.col("_position").bitwiseAND((1 << PARTITION_BIT) - 1)
    return (
        staged.withColumn("_part", part).join(F.broadcast(starts), "_part").withColumn("_rank", rank)
        .withColumn("shard", F.expr(f"int(_rank * {shards} div _rows)"))
        .withColumn("slot", F.expr(f"_rank - (shard * _rows + {shards - 1}) div {shards}"))
        .drop("_part", "_start", "_rows", "_rank", "_position")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder for each shard, its rows in slot order; the work spreads over slots when shards are few."""
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 24 shards by source, language and length, with their size, checksum and place."""
    sharded = shard_by_hilbert_curve(documents(spark, root), ["source", "lang", "n_chars"])
    text = F.coalesce("text", F.lit(""))
    return sharded.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
        "source", "lang", "n_chars")
