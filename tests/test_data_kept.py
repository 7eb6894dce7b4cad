"""Values that a step must carry through unchanged."""

import json

from paylake.operators.hierarchy import resolve_paths
from paylake.plans import bronze, gold, quality_checks
from paylake.sources import landing


def test_bronze_details_keep_every_field_of_their_line(spark, small):
    landed = bronze.read_landed(spark, small)
    rows, _ = bronze.bronze_split(landed, bronze.NOW)
    fields = ["TransactionID", "TransactionMethod", "UpdateDate"]
    got = {(r.file_name, r.line_number): [r[f] for f in fields] for r in
           rows.where("source_system = 'details'").withColumnRenamed("source_file_name", "file_name").select(
               "file_name", "line_number", *fields).collect()}
    lines = landing.clean_lines(landed).where("source_system = 'details'").select("file_name", "line_number", "line").collect()
    parsed = {(r.file_name, r.line_number): json.loads(r.line) for r in lines if (r.file_name, r.line_number) in got}
    assert got and got == {k: [v.get(f) for f in fields] for k, v in parsed.items()}


def test_deep_hierarchy_resolves(spark):
    rows = [(str(i), str(i - 1) if i else None, f"n{i}") for i in range(70)] + [("a", "b", "a"), ("b", "a", "b")]
    nodes = spark.createDataFrame(rows, "CategoryCode string, ParentCode string, CategoryName string")
    got = {r.CategoryCode: (r.depth, r.broken) for r in resolve_paths(nodes).collect()}
    assert got["69"] == (70, False) and got["a"] == got["b"] == (None, True)


def test_quarantined_record_is_the_whole_row(spark, small):
    record = json.loads(quality_checks.quarantine_flags(spark, small).where("UpdateDate IS NOT NULL").first().record)
    assert "Amount" in record and len(record["UpdateDate"].split(".")[1]) == 6


def test_publish_compares_the_table_and_not_a_view_of_its_name(spark, tmp_path):
    spark.range(5).createOrReplaceTempView("published_numbers")
    try:
        got = gold.gold_publish(spark, spark.range(3), str(tmp_path), "published_numbers").first()
    finally:
        spark.catalog.dropTempView("published_numbers")
        spark.sql(f"DROP TABLE {spark.catalog.currentDatabase()}.published_numbers")
    assert (got.file_rows, got.table_rows, got.identical) == (3, 3, True)
