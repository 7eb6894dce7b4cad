"""One silver card table for the nightly files and the live stream.

The table keeps what decides each transaction: its newest row from the files, its newest events, and when it was first heard of.
That is enough to merge files and hours in any order, and again after a crash, with the same outcome.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylake.operators import quality as Q
from paylake.operators.dedup import latest
from paylake.plans import bronze as B
from paylake.plans import silver as S
from paylake.schemas import BASE_COLUMNS, MONEY
from paylake.session import bounded_listing, work_dir
from paylake.sources.keyed_store import KeyedStore
from paylake.sources.tables import read_table
from paylake.streaming import jobs as J
from paylake.streaming.queries import run_stream

#: file and line order rows of the files; event_id, arrived_at, shard and sequence order events.
VERSIONS = T.StructType([
    T.StructField("TransactionID", T.StringType()), T.StructField("CustomerID", T.StringType()),
    T.StructField("TransactionDate", T.TimestampNTZType()), T.StructField("Currency", T.StringType()),
    T.StructField("Amount", MONEY), T.StructField("CompanyID", T.StringType()), T.StructField("CompanyCategory", T.StringType()),
    T.StructField("UpdateDate", T.TimestampNTZType()), T.StructField("origin", T.StringType()),
    T.StructField("first_event", T.TimestampNTZType()), T.StructField("source_file_name", T.StringType()),
    T.StructField("line_number", T.IntegerType()), T.StructField("event_id", T.StringType()),
    T.StructField("arrived_at", T.TimestampNTZType()), T.StructField("shard_id", T.IntegerType()),
    T.StructField("sequence_number", T.LongType()),
])


def card_store(spark: SparkSession, path: str) -> KeyedStore:
    return KeyedStore(spark, path, VERSIONS, "TransactionID")


def _as_versions(rows: DataFrame, origin: str) -> DataFrame:
    rows = rows.withColumn("origin", F.lit(origin))
    return rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in VERSIONS])


def settled(versions: DataFrame) -> DataFrame:
    """The versions that can still matter after any later merge.

    Of the events only the newest do, each with its first copy, since producers send some events again.
    """
    batch = latest(versions.where("origin = 'BATCH'"), "TransactionID", [
        F.col("UpdateDate").desc(), F.col("source_file_name").desc(), F.col("line_number").desc()])
    events = latest(versions.where("origin = 'STREAM'"), ["TransactionID", "event_id"], [F.col("arrived_at"), F.col("shard_id"), F.col("sequence_number")])
    of_id = Window.partitionBy("TransactionID")
    events = events.withColumns({"first_event": F.min("first_event").over(of_id), "_newest": F.max("UpdateDate").over(of_id)})
    return batch.unionByName(events.where("UpdateDate = _newest").drop("_newest"))


def current_cards(versions: DataFrame) -> DataFrame:
    """One row per transaction: its newest version, an event before a row of the files.

    Events don't carry the day and the category of a transaction, which come from its newest row in the files.  Without
    one, the first event gives the day.
    """
    of_id = Window.partitionBy("TransactionID")
    from_files = {c: F.max(F.when(F.col("origin") == "BATCH", F.col(c))).over(of_id) for c in ("TransactionDate", "CompanyCategory")}
    newest = latest(versions.withColumns(from_files), "TransactionID", [
        F.col(c).desc() for c in ("UpdateDate", "origin", "arrived_at", "shard_id", "sequence_number")])
    return newest.withColumns({
        "TransactionDate": F.coalesce("TransactionDate", "first_event"), "CompanyCategory": F.coalesce("CompanyCategory", F.lit("UNKNOWN")),
    }).select(*BASE_COLUMNS, "origin")


def merge_files(store: KeyedStore, bronze: DataFrame, companies: DataFrame, quarantine: str) -> list[int]:
    """Merge card rows of the landed files; failing rows go to the folder ``quarantine`` with their record and rules."""
    checked = S.checked_rows(bronze.where("source_system = 'card'"), companies)
    checked.where(F.size("failed_rules") > 0).select("source_file_name", "line_number", "record", "failed_rules") \
        .write.mode("overwrite").parquet(quarantine)
    return store.merge(_as_versions(checked.where(F.size("failed_rules") == 0), "BATCH"), settled)


def checked_events(events: DataFrame, companies: DataFrame) -> DataFrame:
    """Events of the stream's bronze as card rows, with ``failed_rules`` and the original ``record``."""
    rows = events.withColumn("record", F.to_json(F.struct(*events.columns)))
    rows = rows.withColumns({c: F.trim(c) for c in ("TransactionID", "CustomerID", "CompanyID", "Currency")})
    rows = rows.withColumns({"UpdateDate": F.col("event_time"), "first_event": F.col("event_time")})
    return Q.with_failed_rules(rows, [
        Q.not_blank("missing_transaction_id", "TransactionID"), Q.not_blank("missing_customer_id", "CustomerID"),
        Q.not_blank("missing_company_id", "CompanyID"), Q.references("unknown_company", "CompanyID", companies, "CompanyID")])


def merge_events(store: KeyedStore, events: DataFrame, companies: DataFrame, quarantine: str) -> list[int]:
    """Merge streamed events; failing ones go to the folder ``quarantine`` with their record and rules."""
    checked = checked_events(events, companies)
    checked.where(F.size("failed_rules") > 0).select("shard_id", "sequence_number", "record", "failed_rules") \
        .write.mode("overwrite").parquet(quarantine)
    return store.merge(_as_versions(checked.where(F.size("failed_rules") == 0), "STREAM"), settled)


def merge_stream(store: KeyedStore, bronze: str, companies: DataFrame, quarantine: str, checkpoint: str) -> None:
    """Merge what the stream's bronze has gained since the last call.  Run it hourly.

    A batch that a crash interrupted is merged again, which changes nothing, and replaces its own quarantined rows.
    """
    spark = store.spark
    stream = spark.readStream.schema(J.BRONZE_SCHEMA).option("timestampNTZFormat", J.NTZ_FORMAT).json(bronze)
    with bounded_listing(spark):
        query = (
            stream.writeStream.foreachBatch(lambda batch, i: merge_events(store, batch, companies, f"{quarantine}/batch={i}"))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()


def silver_unified_merge(spark: SparkSession, root: str) -> DataFrame:
    """The card table after the landed files and the whole stream were merged into it."""
    out = work_dir(spark, "unified-silver")
    companies = read_table(spark, root, "companies", ["CompanyID"])
    store = card_store(spark, f"{out}/cards")
    bronze, _ = B.bronze_split(B.read_landed(spark, root), B.NOW)
    merge_files(store, bronze, companies, f"{out}/quarantine/files")
    merge_stream(store, run_stream(spark, root)["bronze"], companies, f"{out}/quarantine/stream", f"{out}/checkpoint")
    return current_cards(store.rows())
