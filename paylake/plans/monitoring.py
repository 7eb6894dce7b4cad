"""Pipeline health as queries over the run log and the landing records.

Each report carries an ``alert`` flag; delivering alerts is left to the caller.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylake.functions.dates import hour_start, month_start, seconds_between
from paylake.operators.quantiles import exact_quantile, join_groups
from paylake.sources.tables import read_table


def lag_report(runs: DataFrame, limit_seconds: float = 300) -> DataFrame:
    """Per hour of stream micro-batches: batches and worst consumer lag."""
    s = runs.where((F.col("kind") == "STREAM") & F.col("oldest_arrival_at").isNotNull())
    s = s.withColumn("lag", seconds_between("started_at", "oldest_arrival_at"))
    agg = s.groupBy(hour_start("started_at").alias("hour")).agg(
        F.count("*").alias("batches"), F.max("lag").alias("max_lag_seconds"))
    return agg.withColumn("alert", F.col("max_lag_seconds") > F.lit(limit_seconds))


def volume_report(landed: DataFrame, days: int = 7, tolerance: float = 0.5) -> DataFrame:
    """Daily file counts per source on a full calendar against the trailing average."""
    files = landed.select("source_system", "file_name", F.to_date("landed_at").alias("day")).distinct()
    counts = files.groupBy("source_system", "day").agg(F.count("*").alias("files"))
    bounds = counts.groupBy("source_system").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = bounds.select("source_system", F.explode(F.sequence("lo", "hi")).alias("day"))
    daily = calendar.join(counts, ["source_system", "day"], "left").withColumn("files", F.coalesce("files", F.lit(0)))
    w = Window.partitionBy("source_system").orderBy("day")
    prev = Window.partitionBy("source_system").orderBy("day").rowsBetween(-days, -1)
    daily = daily.withColumn("_n", F.row_number().over(w)).withColumn("_avg", F.avg("files").over(prev))
    avg = F.when(F.col("_n") > days, F.col("_avg").cast("double"))
    out = daily.withColumn("avg_7d", avg)
    alert = F.coalesce(F.abs(F.col("files") - F.col("avg_7d")) > F.lit(tolerance) * F.col("avg_7d"), F.lit(False))
    return out.select("source_system", "day", F.col("files").cast("bigint"), "avg_7d", alert.alias("alert"))


def _queries(runs: DataFrame) -> DataFrame:
    q = runs.where((F.col("kind") == "QUERY") & F.col("ended_at").isNotNull())
    return q.withColumn("duration", seconds_between("ended_at", "started_at"))


def latency_report(runs: DataFrame, sla_seconds: float = 30) -> DataFrame:
    """Exact interpolated p95 of query duration per workgroup and day."""
    q = _queries(runs).withColumn("day", F.to_date("started_at"))
    queries = q.groupBy("workgroup", "day").agg(F.count("*").alias("queries"))
    p95 = exact_quantile(q, ["workgroup", "day"], "duration", 0.95, "p95")
    agg = join_groups(queries, p95, ["workgroup", "day"], "left")
    return agg.withColumn("alert", F.col("p95") > F.lit(sla_seconds))


def latency_report_approx(runs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p95 per workgroup and month from a fixed-size sketch per group."""
    q = _queries(runs)
    return q.groupBy("workgroup", month_start("started_at").alias("month")).agg(
        F.count("*").alias("queries"), F.percentile_approx("duration", 0.95, accuracy).alias("p95"))


def failure_report(runs: DataFrame) -> DataFrame:
    b = runs.where(F.col("kind") == "BATCH")
    return b.groupBy("job_name", F.to_date("started_at").alias("day")).agg(
        F.count("*").alias("runs"), F.count_if(F.col("status").isin("FAILED", "TIMED_OUT")).alias("failures"),
        F.count_if(F.col("attempt") > 1).alias("retries"), F.count_if(F.col("status") == "RUNNING").alias("running"),
        F.coalesce(F.sum("rows_rejected"), F.lit(0)).cast("bigint").alias("rejected"),
    ).withColumn("alert", F.col("failures") > 0)


def health(runs: DataFrame, landed: DataFrame, start: str, end: str, reject_ratio: float = 0.05) -> DataFrame:
    """One row per calendar day joining job, rejection, lag and volume alarms, with a composite."""
    spark = runs.sparkSession
    lo, hi = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    days = spark.range((hi - lo).days + 1).select(F.date_add(F.lit(lo), F.col("id").cast("int")).alias("day"))
    day = F.to_date("started_at").alias("day")
    jobs = runs.where(F.col("kind") == "BATCH").groupBy(day).agg(
        F.bool_or(F.col("status").isin("FAILED", "TIMED_OUT")).alias("job_failed"))
    rej = runs.where(F.col("kind").isin("BATCH", "STREAM")).groupBy(day).agg(F.bool_or(
        (F.col("rows_read") > 0) & (F.col("rows_rejected") / F.col("rows_read") > F.lit(reject_ratio))
    ).alias("high_rejects"))
    lag = lag_report(runs).groupBy(F.to_date("hour").alias("day")).agg(F.bool_or("alert").alias("lag_alert"))
    vol = volume_report(landed).groupBy("day").agg(F.bool_or("alert").alias("volume_alert"))
    out = days
    for part in (jobs, rej, lag, vol):
        out = out.join(part, "day", "left")
    flags = ["job_failed", "high_rejects", "lag_alert", "volume_alert"]
    out = out.withColumns({c: F.coalesce(F.col(c), F.lit(False)) for c in flags})
    return out.withColumn("composite_alert", F.col("job_failed") & F.col("high_rejects")).select("day", *flags,
                                                                                                 "composite_alert")


def _runs(spark, root):
    return read_table(spark, root, "run_log")


def stream_lag_alert(spark: SparkSession, root: str) -> DataFrame:
    return lag_report(_runs(spark, root))


def volume_anomaly_alert(spark: SparkSession, root: str) -> DataFrame:
    return volume_report(read_table(spark, root, "landed_records"))


def latency_p95_alert(spark: SparkSession, root: str) -> DataFrame:
    return latency_report(_runs(spark, root))


def latency_p95_approx(spark: SparkSession, root: str) -> DataFrame:
    return latency_report_approx(_runs(spark, root))


def job_failure_summary(spark: SparkSession, root: str) -> DataFrame:
    return failure_report(_runs(spark, root))


def platform_health_daily(spark: SparkSession, root: str) -> DataFrame:
    return health(_runs(spark, root), read_table(spark, root, "landed_records"), "2024-01-01", "2024-06-30")
