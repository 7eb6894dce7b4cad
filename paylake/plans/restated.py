"""The fact seen through time: rates corrected later, and master rows as they were on the day of a transaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.functions.dates import from_date_key, month_start
from paylake.functions.money import converted, to_money
from paylake.functions.privacy import mask_chars, mask_email
from paylake.operators.asof import asof_join, corrected_rates
from paylake.operators.history import with_validity
from paylake.plans import money_in as M
from paylake.session import work_dir
from paylake.sources.tables import read_table


def _fact_days(spark: SparkSession, root: str) -> DataFrame:
    return M.accepted_rows(M.read_sources(spark, root)).withColumn("day", from_date_key("TransactionDate_SK"))


def restate_rates(fact: DataFrame, rates: DataFrame) -> DataFrame:
    """The facts (with their ``day``) whose stored rate isn't the one that ``rates`` has for them, with their restated amount.

    NULL differs from any number.  Another rate day with the same rate is no difference.
    """
    found = asof_join(fact.where("Currency <> 'USD'"), rates, by="Currency", on="day")
    return found.where(~F.col("Exchange_Rate_Used").eqNullSafe(F.col("Rate"))).select(
        "TransactionID", "Currency", "TransactionDate_SK", "Amount", "Exchange_Rate_Used", "Amount_USD",
        F.col("Rate").alias("Restated_Rate"), F.col("Rate_Date").alias("Restated_Rate_Date"),
        to_money(converted(F.col("Amount"), F.col("Rate"))).alias("Restated_Amount_USD"))


def rate_restatement(spark: SparkSession, root: str) -> DataFrame:
    """What corrections published since the load change in the fact's USD amounts."""
    rates = corrected_rates(read_table(spark, root, "currency_rates"), read_table(spark, root, "rate_corrections"))
    return restate_rates(_fact_days(spark, root), rates)


def customer_history(customers: DataFrame, fact: DataFrame) -> DataFrame:
    """Every version of every customer, masked, with what they paid while it was in force."""
    versions = with_validity(customers, "CustomerID")
    # a customer's day is one row before it looks for its version
    per_day = fact.groupBy("CustomerID", "day").agg(F.count("*").alias("n"), F.sum("Amount_USD").alias("usd"))
    held = asof_join(per_day, versions.select(F.col("CustomerID").alias("_customer"), "UpdateDate", "Valid_From", "Valid_To"),
                     by="CustomerID", on="day", right_by="_customer", valid_from="Valid_From", valid_to="Valid_To", take=("UpdateDate",))
    sums = held.where("UpdateDate IS NOT NULL").groupBy("CustomerID", "UpdateDate").agg(
        F.sum("n").alias("transactions"), F.sum("usd").cast("decimal(28,4)").alias("revenue_usd"))
    return versions.join(sums, ["CustomerID", "UpdateDate"], "left").select(
        "CustomerID", "UpdateDate", "Valid_From", "Valid_To", "Is_Current", mask_chars(F.col("FullName")).alias("FullName"),
        mask_email(F.col("Email")).alias("Email"), F.year("BirthDate").alias("BirthYear"), "CountryCode", "Segment",
        F.coalesce("transactions", F.lit(0)).alias("transactions"), "revenue_usd")


def customer_dim_history(spark: SparkSession, root: str) -> DataFrame:
    """The versioned customer dimension, written to gold and read back."""
    out = work_dir(spark, "customer-history")
    history = customer_history(read_table(spark, root, "customer_profiles"), _fact_days(spark, root))
    history.write.option("compression", "zstd").parquet(out)
    return spark.read.schema(history.schema).parquet(out)


def company_status_at_transaction(spark: SparkSession, root: str) -> DataFrame:
    """Each fact with the status and category that its company had on the transaction day."""
    versions = with_validity(read_table(spark, root, "companies"), "CompanyID").select(
        F.col("CompanyID").alias("_company"), "Valid_From", "Valid_To", "Status", "CategoryCode", F.col("UpdateDate").alias("Version_UpdateDate"))
    names = read_table(spark, root, "company_categories", ["CategoryCode", "CategoryName"])
    found = asof_join(_fact_days(spark, root).select("TransactionID", "TransactionDate_SK", "CompanyID", "day"), versions,
                      by="CompanyID", on="day", right_by="_company", valid_from="Valid_From", valid_to="Valid_To",
                      take=("Status", "CategoryCode", "Version_UpdateDate"))
    return found.join(names, "CategoryCode", "left").select(
        "TransactionID", "TransactionDate_SK", "CompanyID", "Status", "CategoryCode", "CategoryName", "Version_UpdateDate")


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Of the customers who first paid in a month, how many still pay how many months later, and how much."""
    per_month = _fact_days(spark, root).groupBy("CustomerID", month_start("day").alias("month")).agg(F.sum("Amount_USD").alias("usd"))
    first = per_month.groupBy("CustomerID").agg(F.min("month").alias("cohort_month"))
    size = first.groupBy("cohort_month").agg(F.count("*").alias("cohort_customers"))
    months = F.months_between("month", "cohort_month").cast("int")
    active = per_month.join(first, "CustomerID").groupBy("cohort_month", months.alias("months_since")).agg(
        F.count("*").alias("active_customers"), F.sum("usd").cast("decimal(28,4)").alias("revenue_usd"))
    return active.join(size, "cohort_month").select(
        "cohort_month", "months_since", "cohort_customers", "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention"), "revenue_usd")
