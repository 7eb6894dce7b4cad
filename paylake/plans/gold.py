"""Gold layer: dimensions, the calendar, revenue aggregates and BI queries.

Dimensions are small next to the fact, so joins to them are left to adaptive
execution, which broadcasts them once their size is measured; aggregates
combine map-side before their one shuffle.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylake.functions.dates import from_date_key, month_start, week_start
from paylake.functions.privacy import mask_chars, mask_email
from paylake.operators.dedup import latest
from paylake.plans import money_in as M
from paylake.schemas import DIM_DATE_SCHEMA
from paylake.sources.fact_store import PartitionedSnapshots
from paylake.sources.tables import read_table
from paylake.session import freeze, work_dir

REVENUE_SCHEMA = "TransactionDate_SK int, CompanyCategory string, transactions bigint, revenue_usd decimal(28,4), fees decimal(28,4)"


# dimensions ------------------------------------------------------------------
def dim_date(spark: SparkSession, start: str | dt.date, end: str | dt.date, holidays: DataFrame | None = None) -> DataFrame:
    """One row per calendar day from ``start`` to ``end``: ISO week, Monday = 1, English names."""
    start = dt.date.fromisoformat(str(start))
    end = dt.date.fromisoformat(str(end))
    days = spark.range((end - start).days + 1).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("Full_Date"))
    d = F.col("Full_Date")
    out = days.select(
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int").alias("Date_SK"), d,
        F.year(d).cast("smallint").alias("Year"), F.quarter(d).cast("smallint").alias("Quarter"),
        F.month(d).cast("smallint").alias("Month"), F.date_format(d, "MMMM").alias("Month_Name"),
        F.weekofyear(d).cast("smallint").alias("Week_Of_Year"), F.dayofmonth(d).cast("smallint").alias("Day_Of_Month"),
        (F.weekday(d) + 1).cast("smallint").alias("Day_Of_Week"), F.date_format(d, "EEEE").alias("Day_Name"),
        (F.weekday(d) >= 5).alias("Is_Weekend"))
    if holidays is None:
        out = out.withColumn("Is_Holiday", F.lit(False))
    else:
        h = holidays.select(F.col(holidays.columns[0]).cast("date").alias("Full_Date")).distinct() \
            .withColumn("Is_Holiday", F.lit(True))
        out = out.join(h, "Full_Date", "left").withColumn("Is_Holiday", F.coalesce("Is_Holiday", F.lit(False)))
    return out.select(*[f.name for f in DIM_DATE_SCHEMA.fields])


def dim_customer(customers: DataFrame) -> DataFrame:
    """Latest version per customer, name and e-mail masked, birth date cut to a year."""
    counts = customers.groupBy("CustomerID").agg(F.count("*").alias("version_count"))
    newest = latest(customers, "CustomerID", [F.col("UpdateDate").desc()])
    return newest.join(counts, "CustomerID").select(
        "CustomerID", mask_chars(F.col("FullName")).alias("FullName"), mask_email(F.col("Email")).alias("Email"),
        F.year("BirthDate").alias("BirthYear"), "CountryCode", "Segment", "UpdateDate", "version_count")


def category_levels(categories: DataFrame) -> DataFrame:
    """Leaf code with its own, parent and grandparent names (three-level hierarchy)."""
    c = categories.select("CategoryCode", "CategoryName", "ParentCode")
    p = c.select(F.col("CategoryCode").alias("_p"), F.col("CategoryName").alias("Category_L2"),
                 F.col("ParentCode").alias("_gp"))
    g = c.select(F.col("CategoryCode").alias("_g"), F.col("CategoryName").alias("Category_L1"))
    return (c.join(p, c["ParentCode"] == p["_p"], "left").join(g, F.col("_gp") == g["_g"], "left")
            .select("CategoryCode", F.col("CategoryName").alias("Category_L3"), "Category_L2", "Category_L1",
                    F.col("_gp").alias("L1_Code")))


def dim_company(companies: DataFrame, categories: DataFrame) -> DataFrame:
    newest = latest(companies, "CompanyID", [F.col("UpdateDate").desc()])
    levels = category_levels(categories)
    return newest.join(levels, "CategoryCode", "left").select(
        "CompanyID", "CompanyName", "CategoryCode", "Category_L3", "Category_L2", "Category_L1",
        "CountryCode", "Status", "UpdateDate")


def dim_currency(card: DataFrame, account: DataFrame, codes: DataFrame) -> DataFrame:
    """Every currency used by transactions (as stored) plus every listed code."""
    used = card.select("Currency").unionByName(account.select("Currency")).where(F.col("Currency").isNotNull()) \
        .distinct().select(F.col("Currency").alias("CurrencyCode"), F.lit(True).alias("in_transactions"))
    listed = codes.select("CurrencyCode", "CurrencyName", "Region", "MinorUnits")
    return used.join(listed, "CurrencyCode", "full").select(
        "CurrencyCode", "CurrencyName", "Region", "MinorUnits",
        F.coalesce("in_transactions", F.lit(False)).alias("in_transactions"))


# revenue aggregates ---------------------------------------------------------------
def daily_revenue(fact: DataFrame) -> DataFrame:
    return fact.groupBy("TransactionDate_SK", "CompanyCategory").agg(
        F.count("*").alias("transactions"), F.sum("Amount_USD").alias("revenue_usd"),
        F.sum("In_Fee").alias("fees"))


def write_daily_revenue(revenue: DataFrame, root: str) -> None:
    """Store the aggregate as date partitions published through a manifest."""
    store = PartitionedSnapshots(revenue.sparkSession, root, schema=_revenue_schema(revenue.sparkSession),
                                 data="revenue")
    run_dir = store.begin(None)
    store.commit(run_dir, store.write_partitions(run_dir, None, revenue, []))


def _revenue_schema(spark: SparkSession):
    return spark.createDataFrame([], REVENUE_SCHEMA).schema


def read_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    store = PartitionedSnapshots(spark, root, schema=_revenue_schema(spark), data="revenue")
    return store.read(store.current())


def refresh_daily_revenue(spark: SparkSession, fact: DataFrame, root: str, days: list[int]) -> DataFrame:
    """Recompute only ``days`` and replace those partitions; emptied days drop out.

    ``fact`` needs to hold no other days, so that a caller can leave the rest of the store unread.
    """
    store = PartitionedSnapshots(spark, root, schema=_revenue_schema(spark), data="revenue")
    state = store.current()
    run_dir = store.begin(state)
    fresh = daily_revenue(fact.where(F.col("TransactionDate_SK").isin(days))) if days else \
        spark.createDataFrame([], REVENUE_SCHEMA)
    store.commit(run_dir, store.write_partitions(run_dir, state, fresh, days))
    return read_daily_revenue(spark, root)


# BI queries ------------------------------------------------------------------
def _fact(spark: SparkSession, root: str) -> DataFrame:
    """The fact's rows without keys: aggregates don't pay for numbering them."""
    return M.accepted_rows(M.read_sources(spark, root))


def _companies(spark, root):
    return dim_company(read_table(spark, root, "companies"), read_table(spark, root, "company_categories"))


def _currencies(spark, root):
    src = M.read_sources(spark, root)
    return dim_currency(src.card, src.account, read_table(spark, root, "currency_codes"))


def dim_date_query(spark: SparkSession, root: str) -> DataFrame:
    """The calendar dimension over every day from the first to the last transaction day of either source."""
    src = M.read_sources(spark, root)
    days = src.card.select(F.to_date("TransactionDate").alias("d")) \
        .unionByName(src.account.select(F.to_date("TransactionDate").alias("d")))
    first, last = days.agg(F.min("d"), F.max("d")).first()
    if first is None:
        return spark.createDataFrame([], DIM_DATE_SCHEMA)
    return dim_date(spark, first, last)


def dim_customer_query(spark: SparkSession, root: str) -> DataFrame:
    return dim_customer(read_table(spark, root, "customer_profiles"))


def dim_company_query(spark: SparkSession, root: str) -> DataFrame:
    return _companies(spark, root)


def dim_currency_query(spark: SparkSession, root: str) -> DataFrame:
    return _currencies(spark, root)


def daily_revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    return daily_revenue(_fact(spark, root))


def star_revenue_query(spark: SparkSession, root: str, first: int = 20240201, last: int = 20240531,
                       source: str = "CARD") -> DataFrame:
    """USD revenue for a date range and source by month, level-1 category and currency region."""
    fact = _fact(spark, root).where(F.col("TransactionDate_SK").between(first, last)
                                    & (F.col("Transaction_Source") == source))
    cal = dim_date(spark, from_key(first), from_key(last)).select(
        F.col("Date_SK").alias("TransactionDate_SK"), "Month")
    comp = _companies(spark, root).select("CompanyID", "Category_L1")
    cur = _currencies(spark, root).select(F.col("CurrencyCode").alias("Currency"), "Region")
    # Sum per (day, company, currency) first: the dimension joins then see one row per
    # combination instead of one per transaction, whatever a single company's share is.
    daily = fact.groupBy("TransactionDate_SK", "CompanyID", "Currency").agg(
        F.count("*").alias("_n"), F.sum("Amount_USD").alias("_usd"),
        F.count_if(F.col("Amount_USD").isNull()).alias("_unconverted"))
    joined = daily.join(cal, "TransactionDate_SK", "left").join(comp, "CompanyID", "left") \
        .join(cur, "Currency", "left")
    return joined.groupBy("Month", "Category_L1", "Region").agg(
        F.sum("_n").alias("transactions"), F.sum("_usd").cast("decimal(28,4)").alias("revenue_usd"),
        F.sum("_unconverted").alias("unconverted"))


def from_key(key: int) -> dt.date:
    return dt.date(key // 10000, key // 100 % 100, key % 100)


def top_companies_usd_revenue(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The ``top`` companies by USD revenue per month; ties share a rank (1, 1, 3)."""
    fact = _fact(spark, root).withColumn("month", month_start(from_date_key("TransactionDate_SK")))
    per = fact.groupBy("month", "CompanyID").agg(F.sum("Amount_USD").alias("revenue_usd")) \
        .where(F.col("revenue_usd").isNotNull())
    ranked = per.withColumn("rank", F.rank().over(Window.partitionBy("month").orderBy(F.col("revenue_usd").desc())))
    return ranked.where(F.col("rank") <= top).select("month", "CompanyID", "revenue_usd", F.col("rank").cast("int"))


def revenue_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Revenue over (month, level-1, level-2 category) with subtotals and a grand total."""
    fact = _fact(spark, root).withColumn("month", month_start(from_date_key("TransactionDate_SK")))
    comp = _companies(spark, root).select("CompanyID", "Category_L1", "Category_L2")
    # One row per (month, company) before the join to companies, so the hot merchant is a single row.
    monthly = fact.groupBy("month", "CompanyID").agg(F.count("*").alias("_n"), F.sum("Amount_USD").alias("_usd"))
    joined = monthly.join(comp, "CompanyID", "left")
    rolled = joined.rollup("month", "Category_L1", "Category_L2").agg(
        F.grouping_id().alias("_g"), F.sum("_n").alias("transactions"),
        F.sum("_usd").cast("decimal(28,4)").alias("revenue_usd"))
    level = (F.when(F.col("_g") == 0, "l2").when(F.col("_g") == 1, "l1").when(F.col("_g") == 3, "month")
             .otherwise("total"))
    return rolled.select(level.alias("level"), "month", "Category_L1", "Category_L2", "transactions", "revenue_usd")


def fee_take_rate_by_method(spark: SparkSession, root: str) -> DataFrame:
    fact = _fact(spark, root).where((F.col("Currency") == "USD") & F.col("In_Fee").isNotNull())
    agg = fact.groupBy("Transaction_Source", F.upper(F.trim("TransactionMethod")).alias("method")).agg(
        F.count("*").alias("transactions"), F.sum("In_Fee").alias("fees"), F.sum("Amount").alias("volume"))
    return agg.withColumn("take_rate", F.when(F.col("volume") != 0,
                                              F.col("fees").cast("double") / F.col("volume").cast("double")))


def customer_revenue_summary(spark: SparkSession, root: str) -> DataFrame:
    fact = _fact(spark, root).withColumn("_day", from_date_key("TransactionDate_SK"))
    agg = fact.groupBy("CustomerID").agg(
        F.count("*").alias("transactions"), F.sum("Amount_USD").alias("revenue_usd"),
        F.min("_day").alias("first_day"), F.max("_day").alias("last_day"),
        F.count_distinct("CompanyID").alias("companies"))
    seg = dim_customer(read_table(spark, root, "customer_profiles")).select("CustomerID", "Segment")
    return agg.join(seg, "CustomerID", "left").select(
        "CustomerID", "Segment", "transactions", "revenue_usd", "first_day", "last_day", "companies")


def approx_distinct_customers(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog distinct customers per company and week.

    A group's sketch grows with its customers up to a fixed size, so that many small groups take little memory.
    """
    base = M.dedup_latest_versions(spark, root).where(F.col("CustomerID").isNotNull())
    registers = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))  # as a power of two
    # hashed, since a sketch passes over empty text
    return base.groupBy("CompanyID", week_start("TransactionDate").alias("week")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("CustomerID"), registers)).alias("customers"))


def refund_rate_by_company(spark: SparkSession, root: str) -> DataFrame:
    fact = _fact(spark, root)
    refund = F.col("Amount") < 0
    agg = fact.groupBy("CompanyID").agg(
        F.count("*").alias("transactions"), F.count_if(refund).alias("refunds"),
        F.sum(F.when(refund, -F.col("Amount_USD"))).alias("refunded_usd"))
    return agg.select("CompanyID", "transactions", "refunds",
                      (F.col("refunds") / F.col("transactions")).cast("double").alias("refund_rate"), "refunded_usd")


def currency_exposure(spark: SparkSession, root: str) -> DataFrame:
    fact = _fact(spark, root).withColumn("month", month_start(from_date_key("TransactionDate_SK")))
    return fact.groupBy("month", "Currency").agg(
        F.count("*").alias("transactions"), F.sum("Amount").alias("amount_local"),
        F.sum("Amount_USD").alias("amount_usd"), F.count_if(F.col("Amount_USD").isNull()).alias("unconverted"))


def gold_publish(spark: SparkSession, fact: DataFrame, gold_root: str, table: str) -> DataFrame:
    """Write gold files, load them into a catalog table (replacing it), and reconcile the two."""
    path = f"{gold_root}/fact_money_in"
    stored = f"{spark.catalog.currentDatabase()}.{table}"  # a temporary view may have the bare name
    fact.write.mode("overwrite").option("compression", "zstd").parquet(path)
    files = spark.read.parquet(path)
    files.write.mode("overwrite").option("path", f"{gold_root}/serving/{table}").saveAsTable(stored)
    served = spark.table(stored)
    # each row counts up for the files and down for the table: one shuffle compares both bags
    sides = files.withColumn("side", F.lit(1)).unionByName(served.withColumn("side", F.lit(-1)))
    balance = sides.groupBy(*files.columns).agg(F.sum("side").alias("left"), F.count_if(F.col("side") == 1).alias("f"), F.count_if(F.col("side") == -1).alias("t"))
    n_files, n_table, different = balance.agg(F.coalesce(F.sum("f"), F.lit(0)), F.coalesce(F.sum("t"), F.lit(0)), F.count_if(F.col("left") != 0)).first()
    same = different == 0
    return spark.createDataFrame([(table, n_files, n_table, same)],
                                 "table_name string, file_rows bigint, table_rows bigint, identical boolean")


def gold_publish_warehouse(spark: SparkSession, root: str) -> DataFrame:
    gold = work_dir(spark, "gold")
    return gold_publish(spark, M.build_fact(M.read_sources(spark, root)).fact, gold, "fact_money_in")


def register_views(spark: SparkSession, paths: dict[str, str]) -> None:
    """Register each dataset folder as a named view so SQL can query the files in place."""
    for name, path in paths.items():
        spark.read.parquet(path).createOrReplaceTempView(name)


def adhoc_sql_views(spark: SparkSession, root: str) -> DataFrame:
    out = work_dir(spark, "views")
    frames = {
        "fact_money_in": M.build_fact(M.read_sources(spark, root)).fact,
        "dim_company": _companies(spark, root),
        "dim_customer": dim_customer(read_table(spark, root, "customer_profiles")),
    }
    paths = {}
    for name, df in frames.items():
        paths[name] = f"{out}/{name}"
        df.write.parquet(paths[name])
    register_views(spark, paths)
    return spark.sql("select CompanyID, count(*) as n from fact_money_in where Currency = 'EUR' group by CompanyID")


def clustered_write(df: DataFrame, table: str, path: str, by: str, sort_by: list[str], buckets: int) -> DataFrame:
    """Bucket rows by ``by`` so each key's rows share a bucket, sorted within files.

    Rows are first dealt by the same hash as the buckets, so that one task writes each bucket as one file.
    """
    (df.repartition(buckets, by).write.mode("overwrite").bucketBy(buckets, by).sortBy(*sort_by)
        .option("path", path).saveAsTable(table))
    return df.sparkSession.table(table)


def clustered_fact_write(spark: SparkSession, root: str) -> DataFrame:
    path = work_dir(spark, "clustered-fact")
    name = "fact_money_in_clustered_" + path.rsplit("-", 1)[-1]
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return clustered_write(M.build_fact(M.read_sources(spark, root)).fact, name, path, "CustomerID",
                           ["TransactionDate_SK", "Transaction_Source"], buckets)


def category_path_resolution(spark: SparkSession, root: str) -> DataFrame:
    from paylake.operators.hierarchy import resolve_paths
    return resolve_paths(read_table(spark, root, "company_categories"))


def transaction_anomalies(spark: SparkSession, root: str, threshold: float = 3.5) -> DataFrame:
    """Transactions whose USD amount is far from their company-and-currency median."""
    from paylake.operators.robust import robust_scores
    fact = freeze(_fact(spark, root).where(F.col("Amount_USD").isNotNull())
                  .select("TransactionID", "CompanyID", "Currency", "Amount_USD"))
    scored = robust_scores(fact, ["CompanyID", "Currency"], "Amount_USD")
    return scored.where(F.col("score") > threshold).select(
        "TransactionID", "CompanyID", "Currency", "Amount_USD", "median", "mad", "score")
