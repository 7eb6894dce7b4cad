"""The money-in fact load: conform, pool, deduplicate, enrich, convert, validate.

One lazy plan from the three source feeds and the rate table to typed fact rows.
Shuffles: one on TransactionID for the base dedup, one for the detail dedup and
the enrichment join (same key, so the exchange is shared), and a small one for
the (currency, day) pairs of the as-of join.  Rates are a lookup table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.functions.dates import date_key, to_day, ts
from paylake.functions.money import usd_columns
from paylake.operators import quality as Q
from paylake.operators.asof import asof_join, daily_rates
from paylake.operators.dedup import latest
from paylake.operators.keys import assign_keys
from paylake.schemas import BASE_COLUMNS, BASE_SOURCES, DETAIL_COLUMNS, FACT_COLUMNS
from paylake.sources.tables import read_table

CONFORMED_COLUMNS = BASE_COLUMNS + ["Transaction_Source"]

# Tie-break order among versions sharing (TransactionID, UpdateDate).
BASE_TIEBREAK = ["Transaction_Source", "Amount", "CustomerID", "CompanyID", "CompanyCategory",
                 "Currency", "TransactionDate"]
DETAIL_TIEBREAK = ["TransactionMethod", "In_fee"]


@dataclass
class Sources:
    card: DataFrame
    account: DataFrame
    details: DataFrame
    rates: DataFrame


def read_sources(spark: SparkSession, root: str) -> Sources:
    return Sources(
        read_table(spark, root, BASE_SOURCES["CARD"], BASE_COLUMNS),
        read_table(spark, root, BASE_SOURCES["ACCOUNT"], BASE_COLUMNS),
        read_table(spark, root, "money_in_details", DETAIL_COLUMNS),
        read_table(spark, root, "currency_rates", ["CurrencyFrom", "CurrencyTo", "Rate", "Date"]),
    )


def conform(df: DataFrame, tag: str) -> DataFrame:
    """The eight shared columns with the transaction time cut to a day, tagged by source."""
    return df.select(
        "TransactionID", "CustomerID", to_day("TransactionDate").alias("TransactionDate"),
        "Currency", "Amount", "CompanyID", "CompanyCategory", "UpdateDate",
        F.lit(tag).alias("Transaction_Source"),
    )


def union_sources(frames: dict[str, DataFrame]) -> DataFrame:
    """Bag union of conformed sources (UNION ALL: duplicates kept)."""
    out = None
    for tag, df in frames.items():
        c = conform(df, tag)
        out = c if out is None else out.unionByName(c)
    return out


def latest_base(pooled: DataFrame) -> DataFrame:
    """Newest version of each transaction across sources; NULL versions are ignored."""
    versioned = pooled.where(F.col("UpdateDate").isNotNull())
    order = [F.col("UpdateDate").desc()] + [F.col(c).asc_nulls_first() for c in BASE_TIEBREAK]
    return latest(versioned, "TransactionID", order)


def latest_details(details: DataFrame) -> DataFrame:
    versioned = details.where(F.col("UpdateDate").isNotNull())
    order = [F.col("UpdateDate").desc()] + [F.col(c).asc_nulls_first() for c in DETAIL_TIEBREAK]
    return latest(versioned, "TransactionID", order)


def newest_least(tiebreak: Sequence[str]) -> Column:
    """A row's columns in a struct; the least of several structs is the version that ``latest`` picks with ``tiebreak``.

    It holds the time of the version once, as its age; :func:`newest` gives UpdateDate back.
    """
    return F.struct((ts("9999-12-31 00:00:00") - F.col("UpdateDate")).alias("age"), *tiebreak)


def newest(version: str) -> Column:
    """Aggregate: the newest of the structs that :func:`newest_least` made, with its UpdateDate."""
    least = F.min(version)
    return least.withField("UpdateDate", ts("9999-12-31 00:00:00") - least["age"]).alias(version)


def fact_rules() -> list[Q.Rule]:
    """The fact table's declared constraints, plus the USD overflow test."""
    return [
        Q.not_null("not_null_customer", "CustomerID"),
        Q.not_null("not_null_company", "CompanyID"),
        Q.not_null("not_null_currency", "Currency"),
        Q.not_null("not_null_amount", "Amount"),
        Q.max_length("len_transaction_id", "TransactionID", 50),
        Q.max_length("len_customer_id", "CustomerID", 50),
        Q.max_length("len_company_id", "CompanyID", 50),
        Q.max_length("len_method", "TransactionMethod", 50),
        Q.max_length("len_category", "CompanyCategory", 100),
        Q.exact_length("len_currency", "Currency", 3),
        Q.Rule("overflow_amount_usd", F.col("overflow")),
    ]


def convert_to_usd(rows: DataFrame, rates: DataFrame, priced: DataFrame | None = None) -> DataFrame:
    """Add Amount_USD, Exchange_Rate_Used, Exchange_Rate_Date and overflow by the as-of rate.

    ``priced`` has every Currency and TransactionDate of ``rows``, and costs less to read.
    """
    joined = asof_join(rows, daily_rates(rates), by="Currency", on="TransactionDate", pairs=priced, few_pairs=True)
    cols = usd_columns(F.col("Currency"), F.col("Amount"), F.col("Rate"), F.col("Rate_Date"),
                       F.col("TransactionDate"))
    return joined.withColumns(cols).drop("Rate", "Rate_Date")


def transform(completed: DataFrame, details: DataFrame | None, rates: DataFrame, priced: DataFrame | None = None,
              also: Sequence[str] = ()) -> DataFrame:
    """Completed base rows to fact-shaped rows with ``failed_rules`` (sorted names).

    ``details`` is the latest detail per ID (or None when the rows already carry
    TransactionMethod and In_fee).  ``priced`` is as for :func:`convert_to_usd`; columns in
    ``also`` are passed on.
    """
    rows = completed
    if details is not None:
        rows = rows.join(details.select("TransactionID", "TransactionMethod", "In_fee"), "TransactionID", "left")
    rows = convert_to_usd(rows, rates, priced)
    rows = rows.select(
        "TransactionID", "Transaction_Source", date_key("TransactionDate").alias("TransactionDate_SK"),
        "CustomerID", "CompanyID", "CompanyCategory", "TransactionMethod", "Currency", "Amount",
        F.col("In_fee").alias("In_Fee"), "Amount_USD", "Exchange_Rate_Used", "Exchange_Rate_Date",
        "UpdateDate", "overflow", *also,
    )
    return Q.with_failed_rules(rows, fact_rules(), sort=True).drop("overflow")


def stamp(df: DataFrame, batch_id: str, now: dt.datetime | str) -> DataFrame:
    """Audit columns of inserted and updated rows."""
    return df.withColumns({"ETL_Load_Timestamp": ts(now), "ETL_Batch_ID": F.lit(batch_id)})


@dataclass
class FactLoad:
    fact: DataFrame
    rejected: DataFrame
    pending: DataFrame


def orphan_details(details_latest: DataFrame, base_ids: DataFrame) -> DataFrame:
    """Latest detail rows whose ID has no base row: held back as pending."""
    return details_latest.join(base_ids, "TransactionID", "left_anti")


def checked_rows(src: Sources) -> DataFrame:
    """Fact-shaped rows of whole source tables with ``failed_rules``, before keys are assigned."""
    pooled = union_sources({"CARD": src.card, "ACCOUNT": src.account})
    return transform(latest_base(pooled), latest_details(src.details), src.rates, pooled)


def accepted_rows(src: Sources) -> DataFrame:
    """The fact without surrogate keys and audit columns, for queries that need neither.

    Nothing is written on the way.  The constraints still read every source column.
    """
    return checked_rows(src).where(F.size("failed_rules") == 0).drop("failed_rules")


def build_fact(src: Sources, batch_id: str = "b1", now: dt.datetime | str = "2025-01-01 00:00:00") -> FactLoad:
    """First (full) load of the fact from whole source tables."""
    pooled = union_sources({"CARD": src.card, "ACCOUNT": src.account})
    base = latest_base(pooled)
    det = latest_details(src.details)
    transformed = transform(base, det, src.rates, pooled)
    accepted = transformed.where(F.size("failed_rules") == 0).drop("failed_rules")
    keyed = assign_keys(accepted, "TransactionID", "Fact_MoneyIn_SK", at_most=src.card.count() + src.account.count())
    fact = stamp(keyed, batch_id, now).select(*FACT_COLUMNS)
    rejected = transformed.where(F.size("failed_rules") > 0)
    pending = orphan_details(det, base.select("TransactionID"))
    return FactLoad(fact, rejected, pending)


def conformed_sources(spark: SparkSession, root: str) -> DataFrame:
    src = read_sources(spark, root)
    return union_sources({"CARD": src.card, "ACCOUNT": src.account}).select(*CONFORMED_COLUMNS)


def dedup_latest_versions(spark: SparkSession, root: str) -> DataFrame:
    src = read_sources(spark, root)
    base = latest_base(union_sources({"CARD": src.card, "ACCOUNT": src.account}))
    return base.select("TransactionID", "Transaction_Source", "CustomerID", "TransactionDate", "Currency",
                       "Amount", "CompanyID", "CompanyCategory", "UpdateDate")


def usd_daily_rates(spark: SparkSession, root: str) -> DataFrame:
    return daily_rates(read_sources(spark, root).rates)


def asof_rate_join(spark: SparkSession, root: str) -> DataFrame:
    src = read_sources(spark, root)
    base = latest_base(union_sources({"CARD": src.card, "ACCOUNT": src.account}))
    joined = asof_join(base, daily_rates(src.rates), by="Currency", on="TransactionDate")
    return joined.select("TransactionID", "Currency", "TransactionDate", "Rate_Date", "Rate")


def convert_to_usd_query(spark: SparkSession, root: str) -> DataFrame:
    src = read_sources(spark, root)
    base = latest_base(union_sources({"CARD": src.card, "ACCOUNT": src.account}))
    return convert_to_usd(base, src.rates).select(
        "TransactionID", "Currency", "Amount", "Amount_USD", "Exchange_Rate_Used", "Exchange_Rate_Date", "overflow")


def fact_constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    return checked_rows(read_sources(spark, root)).where(F.size("failed_rules") > 0).select(
        "TransactionID", "Transaction_Source", "failed_rules")


def pending_orphan_details(spark: SparkSession, root: str) -> DataFrame:
    src = read_sources(spark, root)
    base = latest_base(union_sources({"CARD": src.card, "ACCOUNT": src.account}))
    return orphan_details(latest_details(src.details), base.select("TransactionID")).select(
        "TransactionID", "TransactionMethod", "In_fee", "UpdateDate")


def affected_transactions(spark: SparkSession, root: str, mark: str = "2024-04-01 00:00:00") -> DataFrame:
    """IDs changed after ``mark`` in the base feeds or the detail feed, with which feed changed them."""
    src = read_sources(spark, root)
    after = F.col("UpdateDate") > ts(mark)
    base = src.card.where(after).select("TransactionID").unionByName(src.account.where(after).select("TransactionID"))
    det = src.details.where(after).select("TransactionID")
    tagged = base.select("TransactionID", F.lit(True).alias("b"), F.lit(False).alias("d")).unionByName(
        det.select("TransactionID", F.lit(False).alias("b"), F.lit(True).alias("d")))
    return tagged.groupBy("TransactionID").agg(F.bool_or("b").alias("base_changed"),
                                               F.bool_or("d").alias("detail_changed"))


def cross_source_id_collisions(spark: SparkSession, root: str) -> DataFrame:
    """IDs present in both base sources, the rows each holds and the source the dedup keeps."""
    src = read_sources(spark, root)
    card = src.card.groupBy("TransactionID").agg(F.count("*").alias("card_rows"))
    acct = src.account.groupBy("TransactionID").agg(F.count("*").alias("account_rows"))
    both = card.join(acct, "TransactionID")
    pooled = union_sources({"CARD": src.card.join(both.select("TransactionID"), "TransactionID", "left_semi"),
                            "ACCOUNT": src.account.join(both.select("TransactionID"), "TransactionID", "left_semi")})
    winner = latest_base(pooled).select("TransactionID", F.col("Transaction_Source").alias("winner"))
    return both.join(winner, "TransactionID", "left").select("TransactionID", "card_rows", "account_rows", "winner")


def late_version_report(spark: SparkSession, root: str, late_days: int = 30) -> DataFrame:
    """Per source and month: rows, rows updated long after the transaction, multi-version IDs."""
    src = read_sources(spark, root)
    out = None
    for tag, df in {"CARD": src.card, "ACCOUNT": src.account}.items():
        rows = df.where(F.col("UpdateDate").isNotNull()).select(
            "TransactionID", "TransactionDate", "UpdateDate", F.lit(tag).alias("Transaction_Source"))
        multi = rows.groupBy("TransactionID").agg(F.count_distinct("UpdateDate").alias("_v")).where("_v >= 2") \
            .select("TransactionID", F.lit(True).alias("_multi"))
        flagged = rows.join(multi, "TransactionID", "left")
        late = F.col("UpdateDate") > F.col("TransactionDate") + F.expr(f"INTERVAL {late_days} DAYS")
        agg = flagged.groupBy("Transaction_Source", F.trunc(F.to_date("TransactionDate"), "month").alias("month")).agg(
            F.count("*").alias("rows"), F.count_if(late).alias("late_rows"),
            F.count_distinct(F.when(F.col("_multi"), F.col("TransactionID"))).alias("multi_version_ids"))
        out = agg if out is None else out.unionByName(agg)
    return out


def high_water_marks(spark: SparkSession, root: str, marks: dict[str, str] | None = None) -> DataFrame:
    """New high-water mark of each source above a given current mark, and the extract size."""
    from paylake.schemas import MARK_NAMES
    marks = marks or {"Card_MoneyIn": "2024-03-01 00:00:00", "Account_MoneyIn": "2024-09-01 00:00:00",
                      "MoneyIn_Extended_Details": "2030-01-01 00:00:00"}
    src = read_sources(spark, root)
    frames = {"card_money_in": src.card, "account_money_in": src.account, "money_in_details": src.details}
    out = None
    for table, df in frames.items():
        name = MARK_NAMES[table]
        old = ts(marks[name])
        agg = df.where(F.col("UpdateDate") > old).agg(F.max("UpdateDate").alias("_m"), F.count("*").alias("extracted_rows"))
        row = agg.select(F.lit(name).alias("Table_Name"), old.alias("old_mark"),
                         F.coalesce("_m", old).alias("new_mark"), "extracted_rows")
        out = row if out is None else out.unionByName(row)
    return out
