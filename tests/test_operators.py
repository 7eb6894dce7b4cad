"""Generic operators against brute-force versions on small frames the tests build."""

import datetime as dt
import decimal
import random

import pytest
from pyspark.sql import functions as F

from paylake.operators import keys
from paylake.operators.asof import asof_join, daily_rates
from paylake.operators.hierarchy import resolve_paths
from paylake.operators.integrity import KeyRule, check_keys
from paylake.operators.keys import assign_keys
from paylake.operators.robust import robust_scores
from paylake.plans import anomaly_model, money_in


def test_assign_keys_is_a_global_row_number(spark):
    rng = random.Random(3)
    ids = sorted({f"TX{rng.getrandbits(40):010X}" for _ in range(500)} | {" lead space", "lower", "Z"})
    rng.shuffle(ids)
    df = spark.createDataFrame([(i,) for i in ids], "TransactionID string").repartition(7)
    got = {r.TransactionID: r.k for r in assign_keys(df, "TransactionID", "k", after=41).collect()}
    assert got == {t: 42 + n for n, t in enumerate(sorted(ids))}


def test_assign_keys_empty(spark):
    df = spark.createDataFrame([], "TransactionID string")
    assert assign_keys(df, "TransactionID", "k").count() == 0


def d(s):
    return dt.date.fromisoformat(s)


def ts(s):
    return dt.datetime.fromisoformat(s)


def test_daily_rates_and_asof(spark):
    D = decimal.Decimal
    rates = spark.createDataFrame([
        ("EUR", "USD", D("1.100000"), ts("2024-01-02 09:00:00")),
        ("EUR", "USD", D("1.200000"), ts("2024-01-02 17:00:00")),   # later the same day wins
        ("EUR", "USD", None, ts("2024-01-05 09:00:00")),            # a NULL rate still dates the day
        ("EUR", "GBP", D("0.800000"), ts("2024-01-03 09:00:00")),   # not quoted to USD
        ("CHF", "USD", D("1.050000"), ts("2024-01-01 09:00:00")),
        ("CHF", "USD", D("1.060000"), ts("2024-01-01 09:00:00")),   # same time: highest rate
    ], "CurrencyFrom string, CurrencyTo string, Rate decimal(18,6), Date timestamp_ntz")
    days = {(r.CurrencyFrom, r.Rate_Date): (r.Rate, r.Valid_To) for r in daily_rates(rates).collect()}
    assert days == {("EUR", d("2024-01-02")): (D("1.200000"), d("2024-01-05")),
                    ("EUR", d("2024-01-05")): (None, None),
                    ("CHF", d("2024-01-01")): (D("1.060000"), None)}
    tx = spark.createDataFrame([
        ("t1", "EUR", d("2024-01-01")), ("t2", "EUR", d("2024-01-02")), ("t3", "EUR", d("2024-01-04")),
        ("t4", "EUR", d("2024-02-01")), ("t5", "eur", d("2024-01-04")), ("t6", None, d("2024-01-04")),
        ("t7", "CHF", d("2030-01-01")),
    ], "TransactionID string, Currency string, TransactionDate date")
    got = {r.TransactionID: (r.Rate_Date, r.Rate) for r in
           asof_join(tx, daily_rates(rates), by="Currency", on="TransactionDate").collect()}
    assert got == {"t1": (None, None), "t2": (d("2024-01-02"), D("1.200000")), "t3": (d("2024-01-02"), D("1.200000")),
                   "t4": (d("2024-01-05"), None), "t5": (None, None), "t6": (None, None),
                   "t7": (d("2024-01-01"), D("1.060000"))}


def test_hierarchy_paths_any_depth_and_broken(spark):
    rows = [("A", "Root", None), ("B", "Mid", "A"), ("C", "Leaf", "B"), ("D", "Deeper", "C"),
            ("X", "Orphan", "MISSING"), ("P", "Loop1", "Q"), ("Q", "Loop2", "P"), ("S", "Self", "S")]
    df = spark.createDataFrame(rows, "CategoryCode string, CategoryName string, ParentCode string")
    got = {r.CategoryCode: (r.path, r.depth, r.root_code, r.broken) for r in resolve_paths(df).collect()}
    assert got["D"] == ("Root > Mid > Leaf > Deeper", 4, "A", False)
    assert got["A"] == ("Root", 1, "A", False)
    for k in ["X", "P", "Q", "S"]:
        assert got[k] == (None, None, None, True)


def test_robust_scores_exact_median_and_mad(spark):
    import statistics
    vals = [1, 2, 3, 4, 100, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 15, 16, 17, 18, 19]
    df = spark.createDataFrame([("g", float(v), f"t{i}") for i, v in enumerate(vals)] + [("small", 1.0, "s1")],
                               "g string, v double, id string")
    got = {r.id: r for r in robust_scores(df, ["g"], "v").collect()}
    med = statistics.median(vals)
    mad = statistics.median([abs(v - med) for v in vals])
    assert "s1" not in got
    assert abs(got["t4"].median - med) < 1e-9 and abs(got["t4"].mad - mad) < 1e-9
    assert abs(got["t4"].score - abs(100 - med) / (1.4826 * mad)) < 1e-9


def test_exact_quantile_matches_spark_percentile(spark):
    import random

    from pyspark.sql import functions as F

    from paylake.operators.quantiles import exact_quantile
    rng = random.Random(7)
    rows = [("hot", float(rng.choice([0, 5, 5, 5, 10, rng.randint(-50, 500)]))) for _ in range(3000)]
    rows += [("wide", rng.uniform(-1e6, 1e6)) for _ in range(800)]
    rows += [("one", 3.0), ("two", 1.0), ("two", 4.0), ("nulls", None), ("mixed", None), ("mixed", 2.5),
             (None, 1.0), (None, 3.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    for p in [0.0, 0.05, 0.5, 0.95, 1.0]:
        want = {r.g: r.q for r in df.groupBy("g").agg(F.percentile("v", p).alias("q")).collect()
                if r.q is not None}
        for accuracy in [1, 20, 10000]:
            got = {r.g: (r.q, r.n) for r in exact_quantile(df, ["g"], "v", p, "q", "n", accuracy).collect()}
            assert set(got) == set(want)
            for g, q in want.items():
                assert abs(got[g][0] - q) <= 1e-9 * max(1.0, abs(q)), (p, accuracy, g)
    counts = {r.g: r.n for r in exact_quantile(df, ["g"], "v", 0.5, "q", "n").collect()}
    assert counts["hot"] == 3000 and counts["mixed"] == 1 and "nulls" not in counts


def test_large_tables_are_numbered_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(keys, "ONE_TASK_ROWS", 10)
    numbered = assign_keys(spark.range(100).withColumnRenamed("id", "TransactionID"), "TransactionID", "k", at_most=100)
    assert numbered.rdd.getNumPartitions() == 10 and numbered.where("k <> TransactionID + 1").count() == 0


def test_key_checks_sum_up_before_they_join(spark):
    tables = {"t": spark.createDataFrame([(1,), (1,), (None,), (2,)], "k int"), "d": spark.createDataFrame([(1,)], "k int")}
    checked = check_keys(tables, [KeyRule("t", "k"), KeyRule("t", "k", "d", "k"), KeyRule("d", "k")])
    assert sorted(tuple(r)[2:] for r in checked.collect()) == [("REFERENCE", 4, 2, 2), ("UNIQUE", 1, 1, 0), ("UNIQUE", 4, 2, 3)]
    assert "Aggregate" not in checked._jdf.queryExecution().optimizedPlan().toString().split("Join")[0]


def test_conversion_does_not_shuffle_the_transactions(spark):
    rows = spark.createDataFrame([("EUR", dt.date(2024, 1, 2), decimal.Decimal(1))], "Currency string, TransactionDate date, Amount decimal(18,4)")
    rates = spark.createDataFrame([("EUR", "USD", decimal.Decimal(2), dt.datetime(2024, 1, 1))], "CurrencyFrom string, CurrencyTo string, Rate decimal(18,6), Date timestamp_ntz")
    converted = money_in.convert_to_usd(rows, rates)
    joins = [x for x in converted._jdf.queryExecution().executedPlan().toString().splitlines() if "LeftOuter" in x]
    assert joins and all("BroadcastHashJoin" in x for x in joins) and converted.first().Amount_USD == 2


def test_anomaly_model_gives_each_task_a_bounded_share(spark, monkeypatch):
    shares = []

    def stop(rows):
        shares.append(rows.rdd.getNumPartitions())
        raise InterruptedError

    monkeypatch.setattr(keys, "ONE_TASK_ROWS", 10)
    monkeypatch.setattr(anomaly_model, "freeze", stop)
    rows = spark.createDataFrame([("T1", *[1.0] * len(anomaly_model.FEATURES))], ["TransactionID", *anomaly_model.FEATURES])
    with pytest.raises(InterruptedError):
        anomaly_model.fit_and_score(rows, at_most=100)
    assert shares == [10]
