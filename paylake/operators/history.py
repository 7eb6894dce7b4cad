"""Versioned master rows as validity intervals, so that an event finds the version in force on its day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_validity(versions: DataFrame, key: str, version: str = "UpdateDate") -> DataFrame:
    """``versions`` with ``Valid_From``, ``Valid_To`` and ``Is_Current``.

    A version holds from its own day until the day of the same key's next version, which is NULL for the last one.  A version
    that is replaced on its own day never holds.  The intervals of a key don't overlap, as :func:`asof_join` needs them.
    """
    following = F.lead(F.to_date(version)).over(Window.partitionBy(key).orderBy(version))
    return versions.withColumns({"Valid_From": F.to_date(version), "Valid_To": following}).withColumn("Is_Current", F.col("Valid_To").isNull())
