"""Stream jobs run over the stream_records table as their source, and the reports built on their output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.functions.dates import seconds_between
from paylake.plans import gold as G
from paylake.plans import money_in as M
from paylake.session import work_dir
from paylake.sources.tables import read_table, stream_path


def lag_windows(valid: DataFrame, minutes: int = 5, late_seconds: float = 300) -> DataFrame:
    lag = seconds_between("arrived_at", "event_time")
    w = F.window("arrived_at", f"{minutes} minutes")
    agg = valid.withColumn("lag", lag).groupBy(w.alias("w")).agg(
        F.count("*").alias("records"), F.max("lag").alias("max_lag"), F.avg("lag").alias("avg_lag"),
        F.count_if(F.col("lag") > F.lit(late_seconds)).alias("late_records"))
    return agg.select(F.col("w.start").cast("timestamp_ntz").alias("window_start"), "records", "max_lag", "avg_lag",
                      "late_records")
