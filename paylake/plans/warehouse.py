"""The serving warehouse: its declared tables, their defaults, and the keys that nothing there enforces."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.operators.integrity import KeyRule, check_keys
from paylake.plans import gold as G
from paylake.plans import money_in as M
from paylake.schemas import DIM_DATE_SCHEMA, FACT_SCHEMA, MARK_NAMES, WATERMARK_SCHEMA
from paylake.sources.tables import read_table

TABLES = {"Fact_Money_In": FACT_SCHEMA, "Dim_Date": DIM_DATE_SCHEMA, "ETL_Watermark": WATERMARK_SCHEMA}
#: What a column gets that an insert doesn't name.
DEFAULTS = {
    ("Fact_Money_In", "ETL_Load_Timestamp"): "localtimestamp()",
    ("Dim_Date", "Is_Holiday"): "false",
    ("ETL_Watermark", "Last_UpdateDate"): "TIMESTAMP_NTZ'1900-01-01 00:00:00'",
}
STAR_KEYS = [
    KeyRule("Fact_Money_In", "Fact_MoneyIn_SK"), KeyRule("Fact_Money_In", "TransactionID"), KeyRule("Dim_Customer", "CustomerID"),
    KeyRule("Dim_Company", "CompanyID"), KeyRule("Dim_Currency", "CurrencyCode"), KeyRule("Dim_Date", "Date_SK"),
    KeyRule("Fact_Money_In", "CustomerID", "Dim_Customer", "CustomerID"), KeyRule("Fact_Money_In", "CompanyID", "Dim_Company", "CompanyID"),
    KeyRule("Fact_Money_In", "Currency", "Dim_Currency", "CurrencyCode"), KeyRule("Fact_Money_In", "TransactionDate_SK", "Dim_Date", "Date_SK"),
]


def set_up(spark: SparkSession, database: str, location: str) -> None:
    """Create the tables that ``database`` lacks, with files below ``location``, and a first mark for each source without one.

    It can run before every load: tables and marks that exist stay as they are.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for table, schema in TABLES.items():
        columns = ", ".join(
            f"{f.name} {f.dataType.simpleString()}" + (f" DEFAULT {DEFAULTS[table, f.name]}" if (table, f.name) in DEFAULTS else "") for f in schema)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{table} ({columns}) USING parquet LOCATION '{location}/{table}'")
    present = {r[0] for r in spark.table(f"{database}.ETL_Watermark").select("Table_Name").collect()}
    missing = [(name,) for name in MARK_NAMES.values() if name not in present]
    if missing:
        insert(f"{database}.ETL_Watermark", spark.createDataFrame(missing, "Table_Name string"))


def insert(table: str, rows: DataFrame) -> None:
    """Append ``rows``; columns of ``table`` that they lack get their defaults."""
    rows.sparkSession.sql(f"INSERT INTO {table} ({', '.join(rows.columns)}) SELECT * FROM {{rows}}", rows=rows)


def set_marks(spark: SparkSession, database: str, marks: list[tuple[str, dt.datetime, dt.datetime | None]]) -> None:
    """Replace the watermark table, which has one row per source."""
    spark.createDataFrame(marks, WATERMARK_SCHEMA).coalesce(1).write.insertInto(f"{database}.ETL_Watermark", overwrite=True)


def column_report(spark: SparkSession, database: str) -> DataFrame:
    """Every column of every table with its type, the table's rows and how many of them have a value."""
    out = None
    for table in TABLES:
        rows = spark.table(f"{database}.{table}")
        filled = rows.agg(F.count("*").alias("row_count"), *[F.count(c).alias(c) for c in rows.columns])
        columns = F.array(*[F.struct(
            F.lit(f.name).alias("column_name"), F.lit(i).alias("position"), F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f.name).alias("filled_rows")) for i, f in enumerate(rows.schema, 1)])
        report = filled.select(F.lit(table).alias("table_name"), "row_count", F.explode(columns).alias("c")).select(
            "table_name", "c.column_name", "c.position", "c.data_type", "row_count", "c.filled_rows")
        out = report if out is None else out.unionByName(report)
    return out


def calendar(spark: SparkSession, src: M.Sources) -> DataFrame:
    """The calendar from the first to the last transaction day of card and account rows."""
    first, last = src.card.select("TransactionDate").union(src.account.select("TransactionDate")).agg(
        F.to_date(F.min("TransactionDate")), F.to_date(F.max("TransactionDate"))).first()
    return G.dim_date(spark, first or "1970-01-02", last or "1970-01-01")  # no rows, no days


def star_schema_integrity(spark: SparkSession, root: str) -> DataFrame:
    """All keys and references of the star schema, checked after a load."""
    src = M.read_sources(spark, root)
    return check_keys({
        "Fact_Money_In": M.build_fact(src).fact,
        "Dim_Customer": G.dim_customer(read_table(spark, root, "customer_profiles")),
        "Dim_Company": G.dim_company(read_table(spark, root, "companies"), read_table(spark, root, "company_categories")),
        "Dim_Currency": G.dim_currency(src.card, src.account, read_table(spark, root, "currency_codes")),
        "Dim_Date": calendar(spark, src),
    }, STAR_KEYS)
