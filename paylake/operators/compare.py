"""What differs between two states of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changed_rows(before: DataFrame, after: DataFrame, key: str, ignore: Sequence[str] = ()) -> DataFrame:
    """One row per ``key`` that was INSERTED, UPDATED or DELETED, with the names of the columns that differ, in their order.

    NULL equals NULL.  ``key`` is unique in both tables.  Columns in ``ignore`` may differ.
    """
    columns = [c for c in after.columns if c != key and c not in ignore]
    old = before.select(key, F.struct(*columns).alias("old"))
    new = after.select(key, F.struct(*columns).alias("new"))
    differing = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns]))
    updated = F.col("old").isNotNull() & F.col("new").isNotNull()
    change = F.when(F.col("old").isNull(), "INSERTED").when(F.col("new").isNull(), "DELETED").otherwise("UPDATED")
    return (
        old.join(new, key, "full").where(~F.col("old").eqNullSafe(F.col("new")))
        .select(key, change.alias("change"), F.when(updated, differing).otherwise(F.array().cast("array<string>")).alias("changed_columns")))
