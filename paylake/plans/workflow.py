"""The daily batch: discover, bronze, silver, gold, warehouse copy, summary.

Each stage writes its output under the run folder and a ``_DONE`` marker when it
finishes.  A stage is retried with exponential backoff; a rerun of the workflow
skips stages that already finished, so a failed night resumes where it stopped.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.plans import bronze as B
from paylake.plans import gold as G
from paylake.plans import money_in as M
from paylake.plans import silver as S
from paylake.session import work_dir
from paylake.sources import files
from paylake.sources import landing as L
from paylake.sources.tables import read_table

STAGES = ["discover", "bronze", "silver", "gold", "warehouse", "summary"]


def run_stage(spark: SparkSession, run_dir: str, name: str, fn: Callable[[str], None], attempts: int = 3,
              delay: float = 30.0, backoff: float = 2.0, sleep: Callable[[float], None] = time.sleep) -> dict:
    """Run ``fn(stage_dir)`` unless its marker exists; retry failures with backoff."""
    stage_dir = f"{run_dir}/{name}"
    if files.exists(spark, f"{stage_dir}/_DONE"):
        return {"stage": name, "status": "SKIPPED", "attempts": 0}
    wait = delay
    for attempt in range(1, attempts + 1):
        try:
            fn(f"{stage_dir}/attempt={attempt}")
            files.touch(spark, f"{stage_dir}/_DONE", f"attempt={attempt}")
            return {"stage": name, "status": "SUCCEEDED", "attempts": attempt}
        except Exception:
            if attempt == attempts:
                raise
            sleep(wait)
            wait *= backoff
    raise AssertionError("unreachable")


def done_dir(spark: SparkSession, run_dir: str, name: str) -> str:
    return f"{run_dir}/{name}/{files.read_text(spark, f'{run_dir}/{name}/_DONE').strip()}"


def gold_from_silver(spark: SparkSession, silver_money_in: DataFrame, silver_details: DataFrame, root: str,
                     batch_id: str, now: dt.datetime | str) -> dict[str, DataFrame]:
    """The star schema: fact plus customer, company, date and currency dimensions."""
    base = silver_money_in.select(*M.BASE_COLUMNS, "source_system")
    src = M.Sources(base.where(F.col("source_system") == "card").drop("source_system"),
                    base.where(F.col("source_system") == "account").drop("source_system"),
                    silver_details, read_table(spark, root, "currency_rates"))
    fact = M.build_fact(src, batch_id, now).fact
    days = base.agg(F.min("TransactionDate").cast("date"), F.max("TransactionDate").cast("date")).first()
    first, last = days if days[0] else ("1970-01-02", "1970-01-01")  # no rows, no days
    return {
        "fact_money_in": fact,
        "dim_customer": G.dim_customer(read_table(spark, root, "customer_profiles")),
        "dim_company": G.dim_company(read_table(spark, root, "companies"), read_table(spark, root, "company_categories")),
        "dim_currency": G.dim_currency(src.card, src.account, read_table(spark, root, "currency_codes")),
        "dim_date": G.dim_date(spark, first, last),
    }


def daily_batch(spark: SparkSession, root: str, run_dir: str, batch_id: str, now: dt.datetime | str,
                attempts: int = 3, delay: float = 30.0) -> DataFrame:
    """Run (or resume) the whole batch for one night; returns one summary row per gold table."""
    landed = B.read_landed(spark, root)
    results = []

    def discover(out: str) -> None:
        B.discover(spark, landed).write.parquet(out)

    def bronze(out: str) -> None:
        rows, rejects = B.bronze_split(landed, now)
        B.write_bronze(rows, f"{out}/data")
        rejects.write.parquet(f"{out}/rejects")

    def silver(out: str) -> None:
        bronze_rows = B.read_bronze(spark, f"{done_dir(spark, run_dir, 'bronze')}/data")
        ok, bad = S.to_silver(bronze_rows, read_table(spark, root, "companies", ["CompanyID"]))
        B.write_layer(ok, f"{out}/money_in", "silver", ["source_system"])
        bad.write.parquet(f"{out}/quarantine")
        det_ok, det_bad = S.details_to_silver(L.json_rows(L.clean_lines(landed)))
        det_ok.write.option("compression", "zstd").parquet(f"{out}/details")
        det_bad.write.parquet(f"{out}/details_quarantine")

    def gold(out: str) -> None:
        sdir = done_dir(spark, run_dir, "silver")
        tables = gold_from_silver(spark, spark.read.parquet(f"{sdir}/money_in"), spark.read.parquet(f"{sdir}/details"),
                                  root, batch_id, now)
        for name, df in tables.items():
            df.write.option("compression", "zstd").parquet(f"{out}/{name}")

    def warehouse(out: str) -> None:
        gdir = done_dir(spark, run_dir, "gold")
        rows = []
        for name in ["fact_money_in", "dim_customer", "dim_company", "dim_currency", "dim_date"]:
            table = f"{name}_{batch_id}".replace("-", "_")
            spark.read.parquet(f"{gdir}/{name}").write.mode("overwrite").option("path", f"{out}/{name}") \
                .saveAsTable(table)
            rows.append((name, table))
        spark.createDataFrame(rows, "gold_table string, serving_table string").write.parquet(f"{out}/tables")

    def summary(out: str) -> None:
        gdir = done_dir(spark, run_dir, "gold")
        frames = [spark.read.parquet(f"{gdir}/{n}").agg(F.count("*").alias("rows")).select(F.lit(n).alias("table_name"),
                                                                                            "rows")
                  for n in ["fact_money_in", "dim_customer", "dim_company", "dim_currency", "dim_date"]]
        out_df = frames[0]
        for f in frames[1:]:
            out_df = out_df.unionByName(f)
        out_df.write.parquet(out)

    for name, fn in zip(STAGES, [discover, bronze, silver, gold, warehouse, summary]):
        results.append(run_stage(spark, run_dir, name, fn, attempts=attempts, delay=delay))
    stages = spark.createDataFrame([(r["stage"], r["status"], r["attempts"]) for r in results],
                                   "stage string, status string, attempts int")
    spark.read.parquet(done_dir(spark, run_dir, "summary")).createOrReplaceTempView("daily_batch_summary")
    return stages


def daily_batch_workflow(spark: SparkSession, root: str) -> DataFrame:
    """One night's run, then a rerun that skips every finished stage; returns the stage log of both."""
    run_dir = work_dir(spark, "daily-batch")
    first = daily_batch(spark, root, run_dir, "b1", "2025-01-01 00:00:00", delay=1.0)
    again = daily_batch(spark, root, run_dir, "b1", "2025-01-01 00:00:00", delay=1.0)
    return first.withColumn("run", F.lit(1)).unionByName(again.withColumn("run", F.lit(2)))


def gold_batch_job(spark: SparkSession, root: str) -> DataFrame:
    """Bronze, silver and gold from the landed files; returns rows per gold table as served."""
    out = work_dir(spark, "gold-job")
    landed = B.read_landed(spark, root)
    rows, _ = B.bronze_split(landed, B.NOW)
    ok, _ = S.to_silver(rows, read_table(spark, root, "companies", ["CompanyID"]))
    det, _ = S.details_to_silver(L.json_rows(L.clean_lines(landed)))
    B.write_layer(ok, f"{out}/silver/money_in", "silver", ["source_system"])
    det.write.option("compression", "zstd").parquet(f"{out}/silver/details")
    tables = gold_from_silver(spark, spark.read.parquet(f"{out}/silver/money_in"),
                              spark.read.parquet(f"{out}/silver/details"), root, "b1", B.NOW)
    result = None
    for name, df in tables.items():
        df.write.option("compression", "zstd").parquet(f"{out}/gold/{name}")
        n = spark.read.parquet(f"{out}/gold/{name}").agg(F.count("*").alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", F.lit(f"{out}/gold/{name}").alias("location"))
        result = n if result is None else result.unionByName(n)
    return result
