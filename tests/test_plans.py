"""Physical plans: pushed filters, no nested-loop joins, no Python in the hot path."""

import datetime as dt

from pyspark.sql import functions as F
from paylake.plans import money_in as M


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_has_no_cartesian_or_python(spark, small):
    src = M.read_sources(spark, small)
    base = M.latest_base(M.union_sources({"CARD": src.card, "ACCOUNT": src.account}))
    text = plan_text(M.transform(base, M.latest_details(src.details), src.rates))
    for bad in ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]:
        assert bad not in text
    assert "ReadSchema" in text


def test_scan_reads_only_needed_columns(spark, small):
    src = M.read_sources(spark, small)
    text = plan_text(src.card.where(F.col("UpdateDate") > F.lit(dt.datetime(2024, 1, 1))).select("TransactionID"))
    assert "ReadSchema: struct<TransactionID:string,UpdateDate:timestamp_ntz>" in text


def test_dim_date_spans_the_transaction_days(spark, small):
    import pandas as pd

    from paylake.plans import gold
    stamps = pd.concat([pd.read_parquet(f"{small}/{t}.parquet", columns=["TransactionDate"])
                        for t in ["card_money_in", "account_money_in"]])["TransactionDate"].dt.date
    first, last = stamps.min(), stamps.max()
    got = {r.Full_Date: r for r in gold.dim_date_query(spark, small).collect()}
    assert len(got) == (last - first).days + 1
    day = first
    while day <= last:
        r = got[day]
        assert r.Date_SK == day.year * 10000 + day.month * 100 + day.day
        assert (r.Year, r.Quarter, r.Month, r.Day_Of_Month) == (day.year, (day.month - 1) // 3 + 1, day.month, day.day)
        assert r.Week_Of_Year == day.isocalendar()[1] and r.Day_Of_Week == day.isoweekday()
        assert (r.Month_Name, r.Day_Name) == (day.strftime("%B"), day.strftime("%A"))
        assert r.Is_Weekend == (day.isoweekday() >= 6) and r.Is_Holiday is False
        day += dt.timedelta(days=1)


def test_anomaly_model_flags_planted_outliers_and_repeats(spark):
    import random

    from paylake.plans.anomaly_model import FEATURES, fit_and_score
    # made-up feature rows: two dense groups of ordinary transactions and a few planted extremes
    rng = random.Random(3)
    rows = []
    for i in range(1500):
        base = 2.0 if i % 2 else 5.0
        rows.append((f"T{i:05d}", "C1", None, *[base + rng.gauss(0, 0.1) for _ in FEATURES]))
    planted = {f"X{i}" for i in range(6)}
    for name in sorted(planted):
        rows.append((name, "C2", None, *[40.0 + rng.gauss(0, 1) for _ in FEATURES]))
    schema = "TransactionID string, CompanyID string, Amount_USD decimal(18,4), " + \
        ", ".join(f"{f} double" for f in FEATURES)
    df = spark.createDataFrame(rows, schema)
    first = {r.TransactionID: (r.cluster, r.is_anomaly) for r in fit_and_score(df, k=2).collect()}
    second = {r.TransactionID: (r.cluster, r.is_anomaly) for r in fit_and_score(df, k=2).collect()}
    assert len(first) == len(rows) and first == second
    flagged = {t for t, (_, a) in first.items() if a}
    assert planted <= flagged
    assert len(flagged - planted) <= 0.01 * len(rows)


def test_revenue_comes_straight_from_the_files(spark, small):
    from paylake.plans import gold
    text = plan_text(gold.daily_revenue_by_category(spark, small))
    assert "ExistingRDD" not in text and "FileScan parquet" in text


def test_each_bucket_is_one_file(spark, tmp_path):
    from paylake.plans.gold import clustered_write
    rows = spark.range(400).selectExpr("id % 40 AS customer", "id AS day").repartition(7)
    clustered_write(rows, "clustered_rows", str(tmp_path / "rows"), "customer", ["day"], 4)
    assert len(list((tmp_path / "rows").glob("*.parquet"))) == 4
