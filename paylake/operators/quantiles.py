"""Exact per-group quantiles that never gather a whole group into one task.

Spark's exact ``percentile`` aggregate merges every distinct value of a group
into a single buffer, so one dominant group (a merchant with a tenth of all
rows) ends up in one task's memory.  Here the exact answer is found in three
distributed passes:

1. a fixed-size quantile sketch per group gives two values that bracket the
   wanted ranks (its rank error is at most ``n / accuracy``);
2. a counting pass checks the bracket: how many values lie below it and up to
   its top.  A group whose bracket misses is given an unbounded bracket, so
   the answer stays exact for every group;
3. only values inside the bracket are kept, collapsed to (value, count), and
   ranked by a running sum.  A group then contributes about
   ``6 * n / accuracy`` distinct values at most, however skewed it is.

Interpolation follows Spark's ``percentile``: position ``p * (n - 1)``, a
weighted mean of the values at the floor and ceiling ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_groups(left: DataFrame, right: DataFrame, by: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on group columns treating NULL as a value, as ``groupBy`` does; keys kept once."""
    keys = {c: f"_key_{i}" for i, c in enumerate(by)}
    renamed = right.select(*[F.col(c).alias(keys.get(c, c)) for c in right.columns])
    cond = [F.col(c).eqNullSafe(F.col(k)) for c, k in keys.items()]
    return left.join(renamed, cond, how).drop(*keys.values())


def exact_quantile(df: DataFrame, by: Sequence[str], value: str, p: float, name: str,
                   count_as: str | None = None, accuracy: int = 10000) -> DataFrame:
    """One row per group of ``by`` with the exact ``p``-quantile of non-NULL ``value`` as ``name``.

    ``count_as`` also returns the group's count of non-NULL values under that name.
    Groups with no non-NULL value are absent; a NULL group key is a group of its own.
    """
    if not 0.0 <= p <= 1.0:
        raise ValueError("p must lie in [0, 1]")
    by = list(by)
    rows = df.select(*by, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    spread = 2.0 / accuracy
    sketch = rows.groupBy(*by).agg(
        F.count("*").alias("_n"),
        F.percentile_approx("_v", [max(0.0, p - spread), min(1.0, p + spread)], accuracy).alias("_b"),
    ).select(*by, "_n", F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi"))

    counted = join_groups(rows, sketch, by).groupBy(*by).agg(
        F.count_if(F.col("_v") < F.col("_lo")).alias("_below"),
        F.count_if(F.col("_v") <= F.col("_hi")).alias("_upto"),
    )
    pos = F.lit(p) * (F.col("_n") - 1)
    plan = join_groups(sketch, counted, by).select(
        *by, "_n", pos.alias("_pos"), F.floor(pos).alias("_klo"), F.ceil(pos).alias("_khi"),
        "_lo", "_hi", "_below", "_upto")
    hit = (F.col("_below") <= F.col("_klo")) & (F.col("_khi") < F.col("_upto"))
    plan = plan.select(
        *by, "_n", "_pos", "_klo", "_khi",
        F.when(hit, F.col("_lo")).alias("_lo"),
        F.when(hit, F.col("_hi")).alias("_hi"),
        F.when(hit, F.col("_below")).otherwise(F.lit(0)).alias("_below"),
    )

    inside = (F.col("_lo").isNull() | (F.col("_v") >= F.col("_lo"))) & \
             (F.col("_hi").isNull() | (F.col("_v") <= F.col("_hi")))
    band = join_groups(rows, plan.select(*by, "_lo", "_hi"), by).where(inside) \
        .groupBy(*by, "_v").agg(F.count("*").alias("_c"))
    running = Window.partitionBy(*by).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = band.withColumn("_end", F.sum("_c").over(running))
    ranked = join_groups(ranked, plan.select(*by, "_below", "_klo", "_khi"), by)
    end = F.col("_below") + F.col("_end")
    start = end - F.col("_c")
    picked = ranked.groupBy(*by).agg(
        F.max(F.when((start <= F.col("_klo")) & (F.col("_klo") < end), F.col("_v"))).alias("_vlo"),
        F.max(F.when((start <= F.col("_khi")) & (F.col("_khi") < end), F.col("_v"))).alias("_vhi"),
    )
    out = join_groups(picked, plan.select(*by, "_n", "_pos", "_klo", "_khi"), by)
    q = F.when(F.col("_klo") == F.col("_khi"), F.col("_vlo")).otherwise(
        (F.col("_khi") - F.col("_pos")) * F.col("_vlo") + (F.col("_pos") - F.col("_klo")) * F.col("_vhi"))
    cols = [*by, q.alias(name)]
    if count_as:
        cols.append(F.col("_n").alias(count_as))
    return out.select(*cols)
