"""Newest version per key: a top-1 window that Spark plans as a group limit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest(df: DataFrame, key: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key under ``order`` (put the version column first, descending).

    The window shuffles once on the key; the filter on ``row_number() == 1`` lets
    Spark cut each key's rows early (WindowGroupLimit) before the full window.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def high_water(df: DataFrame, column: str, by: str | None = None) -> DataFrame:
    """Greatest ``column`` overall or per ``by``; NULL for an empty input."""
    if by is None:
        return df.agg(F.max(column).alias("high_water"))
    return df.groupBy(by).agg(F.max(column).alias("high_water"))
