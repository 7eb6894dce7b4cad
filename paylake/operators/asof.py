"""As-of join of transactions to a daily rate series.

Spark has no as-of join, and a range condition on a handful of currency keys
would put each currency's rows in one task.  The join is therefore split in
two: the distinct (currency, day) pairs of the left side are resolved against
the validity intervals of the rates (both sides are small: currencies x days),
and the left side then equi-joins that resolved table on (currency, day),
which adaptive execution broadcasts once it has measured its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylake.operators.dedup import latest


def daily_rates(rates: DataFrame, to: str = "USD") -> DataFrame:
    """One rate per currency and calendar day with its validity end.

    Rows quoted to ``to`` only; per day the latest publication wins, then the
    highest rate (NULL lowest).  ``Valid_To`` is the next rate day, NULL for the last.
    """
    return with_valid_to(rate_per_day(rates, to))


def rate_per_day(rates: DataFrame, to: str) -> DataFrame:
    quoted = rates.where(F.col("CurrencyTo") == F.lit(to)).select(
        "CurrencyFrom", F.to_date("Date").alias("Rate_Date"), "Date", "Rate"
    )
    return latest(quoted, ["CurrencyFrom", "Rate_Date"], [F.col("Date").desc(), F.col("Rate").desc_nulls_last()]).drop("Date")


def with_valid_to(per_day: DataFrame) -> DataFrame:
    following = F.lead("Rate_Date").over(Window.partitionBy("CurrencyFrom").orderBy("Rate_Date"))
    return per_day.select("CurrencyFrom", "Rate_Date", "Rate", following.alias("Valid_To"))


def corrected_rates(rates: DataFrame, corrections: DataFrame, to: str = "USD") -> DataFrame:
    """As :func:`daily_rates`, with the rates as they are known after ``corrections``.

    A correction replaces the rate of its day, even by NULL, or adds a day that had none.  The latest correction of a day
    counts, then the highest rate (NULL lowest).
    """
    newest = latest(corrections.where(F.col("CurrencyTo") == F.lit(to)), ["CurrencyFrom", "RateDay"],
                    [F.col("CorrectedAt").desc(), F.col("Rate").desc_nulls_last()])
    changes = newest.select("CurrencyFrom", F.col("RateDay").alias("Rate_Date"), F.struct("Rate").alias("correction"))
    both = rate_per_day(rates, to).join(changes, ["CurrencyFrom", "Rate_Date"], "full")
    rate = F.when(F.col("correction").isNotNull(), F.col("correction.Rate")).otherwise(F.col("Rate"))
    return with_valid_to(both.withColumn("Rate", rate))


def asof_join(left: DataFrame, intervals: DataFrame, by: str, on: str,
              right_by: str = "CurrencyFrom", valid_from: str = "Rate_Date",
              valid_to: str = "Valid_To", take: tuple[str, ...] = ("Rate_Date", "Rate"),
              pairs: DataFrame | None = None, few_pairs: bool = False) -> DataFrame:
    """Left as-of join: for each left row, the interval of the same ``by`` key holding ``on``.

    ``intervals`` must carry non-overlapping [valid_from, valid_to) ranges per key.
    Keys compare exactly; a left row with no interval gets NULLs.  ``pairs`` has all (``by``, ``on``) of ``left`` and maybe more,
    where they can be read without working out ``left`` twice.  With ``few_pairs``, as for currencies and days, ``left`` isn't shuffled.
    """
    pairs = (left if pairs is None else pairs).select(F.col(by).alias("_by"), F.col(on).alias("_on")).where(
        F.col("_by").isNotNull() & F.col("_on").isNotNull()).distinct()
    cond = (
        (pairs["_by"] == intervals[right_by])
        & (pairs["_on"] >= intervals[valid_from])
        & (intervals[valid_to].isNull() | (pairs["_on"] < intervals[valid_to]))
    )
    resolved = pairs.join(intervals, cond, "inner").select("_by", "_on", *[intervals[c] for c in take])
    if few_pairs:
        resolved = F.broadcast(resolved)
    joined = left.join(resolved, (left[by] == resolved["_by"]) & (left[on] == resolved["_on"]), "left")
    return joined.drop("_by", "_on")
