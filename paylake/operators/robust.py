"""Robust outlier scores: distance from the group median in units of scaled MAD."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.operators.quantiles import exact_quantile

MAD_SCALE = 1.4826  # makes the MAD a consistent estimate of a normal standard deviation


def robust_scores(df: DataFrame, by: Sequence[str], value: str, min_rows: int = 20) -> DataFrame:
    """Add median, mad and score per group of ``by``; groups under ``min_rows`` non-NULL values are dropped.

    Median and MAD are exact, computed by :func:`exact_quantile`, so a dominant
    group is never gathered into one task.  ``df`` is read several times; pass a
    narrow, frozen frame when it is expensive to compute.
    """
    by = list(by)
    v = F.col(value).cast("double")
    stats = exact_quantile(df, by, value, 0.5, "median", count_as="_n") \
        .where(F.col("_n") >= min_rows).drop("_n")
    dev = df.join(stats, by).withColumn("_dev", F.abs(v - F.col("median")))
    mad = exact_quantile(dev, by, "_dev", 0.5, "mad")
    scored = dev.join(mad, by).withColumn(
        "score", F.when(F.col("mad") != 0, F.col("_dev") / (F.lit(MAD_SCALE) * F.col("mad"))))
    return scored.drop("_dev")
