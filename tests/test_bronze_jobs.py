"""Bronze jobs that keep state or a schema, on lines made up for the test."""

import datetime as dt

from paylake.plans import bronze as B
from paylake.session import work_dir

LANDED = "file_name string, source_system string, line_number int, line string, landed_at timestamp_ntz"


def file(day, source, *lines):
    return [(f"landing/{source}/year=2024/month=04/day={day:02}/f", source, i, line, dt.datetime(2024, 4, day, 1)) for i, line in enumerate(lines, 1)]


FIRST = [*file(1, "card", "TransactionID,Amount", "T1,1", "T2,2,3"), *file(1, "details", '{"TransactionID": "T1", "In_fee": 0.50}', "{oops")]
LATER = file(2, "card", "TransactionID,Wallet,Amount", "T3,w,3")  # a column that no code knows


def test_a_rerun_adds_nothing(spark):
    out = work_dir(spark, "test-bronze")

    def night(rows):
        taken = B.bronze_batch(spark, spark.createDataFrame(rows, LANDED), out, B.NOW).count()
        stored = B.read_ingested(spark, f"{out}/data", f"{out}/bookmark").collect()
        return taken, sorted((r.TransactionID, r.source_system) for r in stored)

    first = [("T1", "card"), ("T1", "details")]
    assert night(FIRST) == (2, first)
    assert night(FIRST) == (0, first)
    assert night(FIRST + LATER) == (1, [*first, ("T3", "card")])
    rejects = spark.read.parquet(f"{out}/bookmark/*/rejects").collect()
    assert sorted((r.line_number, r.reason) for r in rejects) == [(2, "not_json"), (3, "field_count")]


def test_new_columns_appear_without_naming_them(spark):
    landed, out = spark.createDataFrame(FIRST + LATER, LANDED), work_dir(spark, "test-schema")
    found = B.discover(spark, landed)
    assert {(r.source_system, r.column_name, r.first_seen_day.day, r.files) for r in found.collect()} == {
        ("card", "TransactionID", 1, 2), ("card", "Amount", 1, 2), ("card", "Wallet", 2, 1), ("details", "TransactionID", 1, 1), ("details", "In_fee", 1, 1)}
    tables = {name.split(".")[-1]: name for name in B.register_sources(landed, found, out, "test_")}
    assert set(tables) == {"test_card", "test_details"}
    assert {(r.TransactionID, r.Amount, r.Wallet) for r in spark.table(tables["test_card"]).collect()} == {("T1", "1", None), ("T2", "2", None), ("T3", "3", "w")}
    assert [(r.TransactionID, r.In_fee) for r in spark.table(tables["test_details"]).collect()] == [("T1", "0.50")]
    B.write_as_delivered(landed, "card", f"{out}/evolving")
    assert {(r.TransactionID, r.Wallet) for r in B.read_evolving(spark, f"{out}/evolving").collect()} == {("T1", None), ("T2", None), ("T3", "w")}
