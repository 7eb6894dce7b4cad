"""Bronze: landed CSV and JSON files to all-text Parquet with lineage.

Every field stays text; nothing is trimmed, cast or deduplicated beyond counting
a twice-delivered file once.  Output is partitioned by source and the file's
landing day, so reprocessing a day range overwrites just those partitions.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylake.functions.dates import ts
from paylake.session import work_dir
from paylake.sources import files
from paylake.sources import landing as L
from paylake.sources.tables import read_table

BRONZE_COLUMNS = L.CSV_COLUMNS + ["TransactionMethod", "In_fee"]
LINEAGE = ["ingestion_timestamp", "source_file_name", "source_system", "line_number"]
PARTITIONS = ["source_system", "year", "month", "day"]


def read_landed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_records")


def with_lineage(df: DataFrame, now: dt.datetime | str) -> DataFrame:
    """ingestion_timestamp (one value per run), source file and source system."""
    return df.withColumns({"ingestion_timestamp": ts(now), "source_file_name": F.col("file_name")})


def bronze_split(landed: DataFrame, now: dt.datetime | str) -> tuple[DataFrame, DataFrame]:
    """(rows, rejects): CSV lines whose field count matches the header, JSON lines that are objects."""
    lines = L.clean_lines(landed)
    csv = L.csv_rows(lines)
    js = L.json_rows(lines)
    csv_ok = F.col("field_count") == F.col("header_count")
    json_cols = {c: F.lit(None).cast("string") for c in L.CSV_COLUMNS if c not in js.columns}
    rows = csv.where(csv_ok).select("file_name", "source_system", "line_number", *L.CSV_COLUMNS,
                                    F.lit(None).cast("string").alias("TransactionMethod"),
                                    F.lit(None).cast("string").alias("In_fee")) \
        .unionByName(js.where(F.col("corrupt_record").isNull()).withColumns(json_cols).select(
            "file_name", "source_system", "line_number", *BRONZE_COLUMNS))
    rows = with_lineage(rows, now).select(*BRONZE_COLUMNS, *LINEAGE)
    rejects = csv.where(~csv_ok).select("file_name", "source_system", "line_number", F.col("line").alias("raw_line"),
                                        F.lit("field_count").alias("reason")) \
        .unionByName(js.where(F.col("corrupt_record").isNotNull()).select(
            "file_name", "source_system", "line_number", F.col("line").alias("raw_line"),
            F.lit("not_json").alias("reason")))
    return rows, rejects


def _with_day_parts(df: DataFrame, path_col: str = "source_file_name") -> DataFrame:
    day = L.file_day(F.col(path_col))
    return df.withColumns({"year": F.year(day).cast("string"),
                           "month": F.lpad(F.month(day).cast("string"), 2, "0"),
                           "day": F.lpad(F.dayofmonth(day).cast("string"), 2, "0")})


def write_layer(df: DataFrame, path: str, layer: str, partition_by: list[str], mode: str = "append") -> None:
    """Parquet with the layer's codec: Snappy for bronze, ZSTD for silver and gold.

    ``mode='partitions'`` replaces only the partitions present in ``df``.
    """
    codec = "snappy" if layer == "bronze" else "zstd"
    writer = df.write.option("compression", codec).partitionBy(*partition_by)
    if mode == "partitions":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode(mode)
    writer.parquet(path)


def write_bronze(rows: DataFrame, path: str, mode: str = "append") -> None:
    write_layer(_with_day_parts(rows), path, "bronze", PARTITIONS, mode)


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    schema = ", ".join(f"{c} string" for c in BRONZE_COLUMNS) + \
        ", ingestion_timestamp timestamp_ntz, source_file_name string, line_number int, " \
        "source_system string, year int, month int, day int"
    return spark.read.schema(schema).parquet(path)


def ingest_new(spark: SparkSession, landed: DataFrame, bronze_path: str, bookmark_path: str,
               now: dt.datetime | str) -> DataFrame:
    """Bronze-ingest only files absent from the bookmark, then record them.

    The bookmark is a table of (file, lines), one folder per run, committed by a
    marker written after the data.  Each run writes its bronze rows under its own
    ``ingest_run=`` folder, and readers take only committed runs
    (:func:`read_ingested`), so a run that fails before its marker is invisible and
    its files are simply taken again by the next run.  Returns (source_file_name,
    lines) of this run.
    """
    done = [f"{bookmark_path}/{d}" for d in files.list_dirs(spark, bookmark_path)
            if files.exists(spark, f"{bookmark_path}/{d}/_COMMITTED")
            and files.exists(spark, f"{bookmark_path}/{d}/files")]
    todo = landed
    if done:
        seen = spark.read.schema("source_file_name string, lines bigint").parquet(*[f"{d}/files" for d in done]).select(
            F.col("source_file_name").alias("file_name"))
        todo = landed.join(seen, "file_name", "left_anti")
    lines = L.clean_lines(todo)
    header = (F.col("line_number") == 1) & F.col("source_system").isin(L.CSV_SOURCES)
    per_file = lines.groupBy(F.col("file_name").alias("source_file_name")).agg(
        F.count_if(~F.col("blank") & ~header).alias("lines"))
    name = f"{len(files.list_dirs(spark, bookmark_path)) + 1:06d}-{uuid.uuid4().hex[:8]}"
    run = f"{bookmark_path}/{name}"
    per_file.write.parquet(f"{run}/_pending_files")
    taken = spark.read.parquet(f"{run}/_pending_files")
    if taken.isEmpty():
        files.touch(spark, f"{run}/_COMMITTED")
        return taken
    rows, rejects = bronze_split(todo.join(taken.select(F.col("source_file_name").alias("file_name")), "file_name",
                                           "left_semi"), now)
    write_bronze(rows, f"{bronze_path}/ingest_run={name}")
    rejects.write.parquet(f"{run}/rejects")
    taken.write.parquet(f"{run}/files")
    files.touch(spark, f"{run}/_COMMITTED")
    return spark.read.parquet(f"{run}/files")


def read_ingested(spark: SparkSession, bronze_path: str, bookmark_path: str) -> DataFrame:
    """Bronze rows of committed bookmark runs only."""
    runs = [d for d in files.list_dirs(spark, bookmark_path) if files.exists(spark, f"{bookmark_path}/{d}/_COMMITTED")
            and files.exists(spark, f"{bronze_path}/ingest_run={d}")]
    if not runs:
        return read_bronze(spark, f"{bronze_path}/_none").limit(0)
    schema = read_bronze(spark, bronze_path).schema.add("ingest_run", "string")
    return spark.read.schema(schema).option("basePath", bronze_path).parquet(
        *[f"{bronze_path}/ingest_run={d}" for d in runs])


def discover(spark: SparkSession, landed: DataFrame) -> DataFrame:
    """Column names per source from CSV headers and JSON keys, with first day and file count."""
    lines = L.clean_lines(landed)
    headers = lines.where((F.col("line_number") == 1) & F.col("source_system").isin(L.CSV_SOURCES)).select(
        "source_system", "file_name", F.explode(F.transform(F.split("text", ","), lambda f: F.regexp_replace(f, '"', "")))
        .alias("column_name"))
    keys = L.json_rows(lines).where(F.col("corrupt_record").isNull()).select(
        "source_system", "file_name", F.explode("keys").alias("column_name"))
    cols = headers.unionByName(keys).distinct().withColumn("_day", L.file_day(F.col("file_name")))
    return cols.groupBy("source_system", "column_name").agg(
        F.min("_day").alias("first_seen_day"), F.count_distinct("file_name").alias("files"))


def text_rows(landed: DataFrame, source: str, columns: list[str]) -> DataFrame:
    """The data lines of one source with the named fields as text; a field that a line's file lacks is NULL."""
    lines = L.clean_lines(landed.where(F.col("source_system") == source))
    place = [F.col("file_name").alias("source_file_name"), F.col("line_number")]
    if source in L.CSV_SOURCES:
        return L.csv_lines(lines).select(*place, *[value.alias(name) for name, value in L.by_header(columns).items()])
    parsed = lines.where(~F.col("blank")).withColumn("_obj", F.from_json("text", "map<string,string>")).where("_obj IS NOT NULL")
    return parsed.select(*place, *[L.json_value(F.col("text"), F.col("_obj"), name).alias(name) for name in columns])


def register_sources(landed: DataFrame, found: DataFrame, path: str, prefix: str = "landing_") -> list[str]:
    """A catalog table for each landing source with all columns that :func:`discover` found in its files, stored below ``path``."""
    columns = found.orderBy("first_seen_day", "column_name").groupBy("source_system").agg(F.collect_list("column_name"))
    names = []
    for source, fields in columns.collect():
        names.append(f"{landed.sparkSession.catalog.currentDatabase()}.{prefix}{source}")
        text_rows(landed, source, fields).write.mode("overwrite").option("path", f"{path}/{source}").saveAsTable(names[-1])
    return names


def enforce(landed: DataFrame) -> DataFrame:
    """Every non-blank data line with NULL reason, or field_count / not_json / unexpected_header."""
    lines = L.clean_lines(landed)
    csv = L.csv_rows(lines)
    expected = F.array(*[F.lit(c) for c in L.EXPECTED_HEADER])
    with_channel = F.array(*[F.lit(c) for c in L.EXPECTED_HEADER + ["Channel"]])
    header_ok = (F.col("header") == expected) | (F.col("header") == with_channel)
    csv_reason = (F.when(~F.coalesce(header_ok, F.lit(False)), F.lit("unexpected_header"))
                  .when(F.col("field_count") != F.col("header_count"), F.lit("field_count")))
    js = L.json_rows(lines)
    out = csv.select("file_name", "line_number", "source_system", csv_reason.alias("reason"), "line") \
        .unionByName(js.select("file_name", "line_number", "source_system",
                               F.when(F.col("corrupt_record").isNotNull(), F.lit("not_json")).alias("reason"), "line"))
    return out.select(F.col("file_name").alias("source_file_name"), "line_number", "source_system", "reason",
                      F.col("line").alias("raw_line"))


# queries -------------------------------------------------------------------
NOW = "2025-01-01 00:00:00"


def bronze_batch(spark: SparkSession, landed: DataFrame, path: str, now: dt.datetime | str) -> DataFrame:
    """One night's bronze: take the files that no earlier night took; returns these files with their number of lines."""
    return ingest_new(spark, landed, f"{path}/data", f"{path}/bookmark", now)


def bronze_batch_job(spark: SparkSession, root: str) -> DataFrame:
    """Every landed file in bronze, as stored, after a night and a rerun that finds nothing new."""
    out = work_dir(spark, "bronze")
    landed = read_landed(spark, root)
    discover(spark, landed).write.parquet(f"{out}/schema")
    for _ in range(2):
        bronze_batch(spark, landed, out, NOW)
    return read_ingested(spark, f"{out}/data", f"{out}/bookmark").select(*BRONZE_COLUMNS, *LINEAGE)


def ingest_csv_files(spark: SparkSession, root: str) -> DataFrame:
    rows = L.csv_rows(L.clean_lines(read_landed(spark, root)))
    return rows.select(F.col("file_name").alias("source_file_name"), "line_number", *L.CSV_COLUMNS, "extra_fields")


def ingest_json_files(spark: SparkSession, root: str) -> DataFrame:
    rows = L.json_rows(L.clean_lines(read_landed(spark, root)))
    return rows.select(F.col("file_name").alias("source_file_name"), "line_number", *L.JSON_KEYS, "corrupt_record")


def ingest_metadata(spark: SparkSession, root: str) -> DataFrame:
    lines = L.clean_lines(read_landed(spark, root))
    csv = L.csv_rows(lines).select("file_name", "line_number", "source_system")
    js = L.json_rows(lines).select("file_name", "line_number", "source_system")
    return with_lineage(csv.unionByName(js), NOW).select("source_file_name", "line_number", "ingestion_timestamp",
                                                          "source_system")


def schema_discovery(spark: SparkSession, root: str) -> DataFrame:
    landed = read_landed(spark, root)
    out = work_dir(spark, "schema")
    discover(spark, landed).write.parquet(f"{out}/columns")
    found = spark.read.parquet(f"{out}/columns")
    register_sources(landed, found, f"{out}/tables")
    return found


def read_evolving(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet files whose column sets differ, merging schemas by name."""
    return spark.read.option("mergeSchema", "true").parquet(path)


def write_as_delivered(landed: DataFrame, source: str, path: str) -> None:
    """Store a CSV source with just the columns that each file's own header names, whatever they are."""
    rows = L.csv_lines(L.clean_lines(landed.where(F.col("source_system") == source)))
    headers = rows.where("header IS NOT NULL").select("header").distinct().collect()  # one for each change of the feed
    for i, (header,) in enumerate(headers):
        fields = [value.alias(name) for name, value in L.by_header(header).items()]
        rows.where(F.col("header") == F.array(*map(F.lit, header))).select(
            F.col("file_name").alias("source_file_name"), "line_number", *fields).write.parquet(f"{path}/version={i}")


def schema_evolution_read(spark: SparkSession, root: str) -> DataFrame:
    """All card files as one table, although later ones have a column more."""
    out = work_dir(spark, "evolving")
    write_as_delivered(read_landed(spark, root), "card", out)
    return read_evolving(spark, out).select("source_file_name", "line_number", "TransactionID", "Channel")


def schema_enforce_split(spark: SparkSession, root: str) -> DataFrame:
    return enforce(read_landed(spark, root))


def reprocess(spark: SparkSession, landed: DataFrame, bronze_path: str, source: str,
              start: str, end: str, now: dt.datetime | str) -> None:
    """Rebuild one source's bronze partitions for file days in [start, end] from the raw lines."""
    day = L.file_day(F.col("file_name"))
    subset = landed.where((F.col("source_system") == source) & day.between(F.lit(start).cast("date"),
                                                                          F.lit(end).cast("date")))
    rows, _ = bronze_split(subset, now)
    write_bronze(rows, bronze_path, mode="partitions")


def partition_overwrite_reprocess(spark: SparkSession, root: str) -> DataFrame:
    out = work_dir(spark, "bronze")
    landed = read_landed(spark, root)
    rows, _ = bronze_split(landed, NOW)
    write_bronze(rows, out)
    reprocess(spark, landed, out, "card", "2024-03-01", "2024-03-31", NOW)
    b = read_bronze(spark, out)
    return b.groupBy("source_system", F.make_date("year", "month", "day").alias("file_day")).agg(
        F.count("*").alias("rows"))


def layered_partition_write(spark: SparkSession, root: str) -> DataFrame:
    """card_money_in as a silver dataset by year/month/day of TransactionDate, read back with int parts."""
    out = work_dir(spark, "layered")
    card = read_table(spark, root, "card_money_in")
    d = F.col("TransactionDate")
    parts = card.withColumns({"year": F.year(d).cast("string"), "month": F.lpad(F.month(d).cast("string"), 2, "0"),
                              "day": F.lpad(F.dayofmonth(d).cast("string"), 2, "0")})
    write_layer(parts, out, "silver", ["year", "month", "day"])
    schema = T.StructType(card.schema.fields + [T.StructField(c, T.IntegerType()) for c in ("year", "month", "day")])
    back = spark.read.schema(schema).parquet(out)
    return back.groupBy("year", "month", "day").agg(F.count("*").alias("rows"))
