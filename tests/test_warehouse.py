"""Warehouse tables, keys, validity intervals and corrected rates on rows made up for the test."""

import datetime as dt

from paylake.operators.asof import corrected_rates
from paylake.operators.history import with_validity
from paylake.operators.integrity import KeyRule, check_keys
from paylake.plans import warehouse as W
from paylake.session import work_dir


def test_setup_keeps_what_exists(spark):
    location = work_dir(spark, "test-warehouse")
    database = "w_" + location.rsplit("-", 1)[-1]
    W.set_up(spark, database, location)
    mark = (dt.datetime(2024, 5, 1), dt.datetime(2025, 1, 1))
    W.set_marks(spark, database, [("Card_MoneyIn", *mark)])
    W.insert(f"{database}.Dim_Date", W.G.dim_date(spark, "2024-02-28", "2024-03-01").drop("Is_Holiday"))
    for _ in range(2):
        W.set_up(spark, database, location)
        marks = {r[0]: tuple(r)[1:] for r in spark.table(f"{database}.ETL_Watermark").collect()}
        seed = (dt.datetime(1900, 1, 1), None)
        assert marks == {"Card_MoneyIn": mark, "Account_MoneyIn": seed, "MoneyIn_Extended_Details": seed}
        assert [r.Is_Holiday for r in spark.table(f"{database}.Dim_Date").collect()] == [False] * 3


def test_planted_key_violations_are_counted(spark):
    fact = spark.createDataFrame([(1, "a"), (2, "a"), (2, "b"), (None, None), (3, "z")], "k int, ref string")
    dim = spark.createDataFrame([("a",), ("b",), ("b",), ("c",)], "name string")
    rules = [KeyRule("fact", "k"), KeyRule("dim", "name"), KeyRule("fact", "ref", "dim", "name"), KeyRule("none", "k")]
    got = {tuple(r) for r in check_keys({"fact": fact, "dim": dim, "none": fact.limit(0)}, rules).collect()}
    assert got == {("fact", "k", "UNIQUE", 5, 3, 3), ("dim", "name", "UNIQUE", 4, 3, 2), ("fact", "ref", "REFERENCE", 5, 3, 2), ("none", "k", "UNIQUE", 0, 0, 0)}


def test_validity_intervals(spark):
    day = dt.datetime
    rows = [("a", day(2024, 1, 1, 9)), ("a", day(2024, 1, 5, 9)), ("a", day(2024, 1, 5, 10)), ("b", day(2024, 1, 2))]
    got = {(r.k, r.UpdateDate.hour, r.Valid_From.day, r.Valid_To and r.Valid_To.day, r.Is_Current)
           for r in with_validity(spark.createDataFrame(rows, "k string, UpdateDate timestamp_ntz"), "k").collect()}
    assert got == {("a", 9, 1, 5, False), ("a", 9, 5, 5, False), ("a", 10, 5, None, True), ("b", 0, 2, None, True)}


def test_corrections_replace_add_and_withdraw(spark):
    rates = spark.createDataFrame([("EUR", "USD", 1.0, dt.datetime(2024, 1, d, 9)) for d in (1, 2, 3)],
                                  "CurrencyFrom string, CurrencyTo string, Rate double, Date timestamp_ntz")
    made = [(2, 2.0, 5), (2, 2.5, 6), (2, 2.1, 6), (3, None, 5), (4, 4.0, 5)]
    corrections = spark.createDataFrame([("EUR", "USD", dt.date(2024, 1, d), r, dt.datetime(2024, 2, c)) for d, r, c in made]
                                        + [("EUR", "usd", dt.date(2024, 1, 1), 9.0, dt.datetime(2024, 2, 1))],
                                        "CurrencyFrom string, CurrencyTo string, RateDay date, Rate double, CorrectedAt timestamp_ntz")
    got = {r.Rate_Date.day: (r.Rate, r.Valid_To and r.Valid_To.day) for r in corrected_rates(rates, corrections).collect()}
    assert got == {1: (1.0, 2), 2: (2.5, 3), 3: (None, 4), 4: (4.0, None)}
