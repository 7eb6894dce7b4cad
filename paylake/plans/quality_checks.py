"""Data-quality checks over the source feeds: nulls, ranges, foreign keys, SQL rules,
the quarantine split and the daily scores built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.functions.dates import ts
from paylake.operators import quality as Q
from paylake.plans import money_in as M
from paylake.session import work_dir
from paylake.sources.tables import read_table

SPLIT_RULES = ["not_null_customer", "not_null_company", "not_null_amount", "not_null_update", "amount_range",
               "known_company"]


def source_rules(companies: DataFrame) -> list[Q.Rule]:
    return [
        Q.not_null("not_null_customer", "CustomerID"),
        Q.not_null("not_null_company", "CompanyID"),
        Q.not_null("not_null_amount", "Amount"),
        Q.not_null("not_null_update", "UpdateDate"),
        Q.Rule("amount_range", F.coalesce(F.col("Amount") < 0, F.lit(False))),
        Q.references("known_company", "CompanyID", companies, "CompanyID"),
    ]


#: A quarantined record keeps its NULL columns and its microseconds.
RECORD_JSON = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
               "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def quarantine_flags(spark: SparkSession, root: str) -> DataFrame:
    rows = M.conformed_sources(spark, root)
    companies = read_table(spark, root, "companies", ["CompanyID"])
    cols = rows.columns
    flagged = Q.with_failed_rules(rows, source_rules(companies))
    return flagged.withColumns({"record": F.to_json(F.struct(*[F.col(c) for c in cols]), RECORD_JSON),
                                "quarantined": F.size("failed_rules") > 0})


def quarantine_split(spark: SparkSession, root: str) -> DataFrame:
    """Every conformed row with its failed rules; valid and quarantined rows are written apart."""
    out = work_dir(spark, "quarantine")
    flagged = quarantine_flags(spark, root)
    flagged.write.partitionBy("quarantined").parquet(out)
    # partition values come back as text; the flag is restored as a boolean
    return spark.read.parquet(out).select("Transaction_Source", "TransactionID", "record", "failed_rules",
                                          F.col("quarantined").cast("boolean").alias("quarantined"))


def dq_score_report(spark: SparkSession, root: str, threshold: float = 0.99) -> DataFrame:
    flagged = quarantine_flags(spark, root).withColumn("batch_day", F.col("TransactionDate"))
    return Q.quality_report(flagged, SPLIT_RULES, "batch_day", threshold)


def quality_alarm(spark: SparkSession, root: str, threshold: float = 0.98) -> DataFrame:
    flagged = quarantine_flags(spark, root)
    agg = flagged.groupBy(F.col("TransactionDate").alias("day")).agg(
        F.count("*").alias("rows"), F.count_if("quarantined").alias("quarantined"))
    score = (F.lit(1.0) - F.col("quarantined") / F.col("rows")).cast("double")
    return agg.withColumn("score", score).withColumn("alert", F.col("score") < F.lit(threshold))


def dq_not_null_check(spark: SparkSession, root: str) -> DataFrame:
    rows = M.conformed_sources(spark, root)
    checked = ["CustomerID", "Currency", "Amount", "CompanyID", "UpdateDate"]
    nulls = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in checked]))
    return rows.select("Transaction_Source", "TransactionID", "UpdateDate", F.explode(nulls).alias("column_name")) \
        .distinct()


def dq_range_check(spark: SparkSession, root: str) -> DataFrame:
    src = M.read_sources(spark, root)
    base_rules = [Q.in_range("amount_range", "Amount", 0, 1_000_000_000),
                  Q.in_range("date_range", "TransactionDate", ts("2020-01-01 00:00:00"), F.col("UpdateDate"))]
    fee_rules = [Q.in_range("fee_range", "In_fee", 0, 10_000)]
    out = None
    for name, df, rules in [("card_money_in", src.card, base_rules), ("account_money_in", src.account, base_rules),
                            ("money_in_details", src.details, fee_rules)]:
        failed = Q.with_failed_rules(df, rules).select(
            F.lit(name).alias("table_name"), "TransactionID", "UpdateDate", F.explode("failed_rules").alias("rule"))
        out = failed if out is None else out.unionByName(failed)
    return out.distinct()


def dq_referential_check(spark: SparkSession, root: str) -> DataFrame:
    """Distinct source values without a parent, with the number of rows carrying each."""
    src = M.read_sources(spark, root)
    rows = src.card.unionByName(src.account)
    parents = {
        "CompanyID": read_table(spark, root, "companies", ["CompanyID"]).select(F.col("CompanyID").alias("value")),
        "CustomerID": read_table(spark, root, "customer_profiles", ["CustomerID"]).select(F.col("CustomerID").alias("value")),
        "Currency": read_table(spark, root, "currency_codes", ["CurrencyCode"]).select(F.col("CurrencyCode").alias("value")),
    }
    out = None
    for column, parent in parents.items():
        counts = rows.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count("*").alias("rows"))
        orphans = counts.join(parent.distinct(), "value", "left_anti").select(F.lit(column).alias("column_name"),
                                                                             "value", "rows")
        out = orphans if out is None else out.unionByName(orphans)
    return out


CUSTOM_RULES = {
    "refund_has_category": "Amount >= 0 OR CompanyCategory IS NOT NULL",
    "currency_upper": "Currency = upper(trim(Currency))",
}


def dq_custom_sql_check(spark: SparkSession, root: str, rules: dict[str, str] | None = None) -> DataFrame:
    rules = rules or CUSTOM_RULES
    latest = M.dedup_latest_versions(spark, root)
    flagged = Q.with_failed_rules(latest, [Q.sql_rule(n, p) for n, p in rules.items()])
    return flagged.select("TransactionID", F.explode("failed_rules").alias("rule"))
