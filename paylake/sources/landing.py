"""Landed files as lines: CSV and JSON-lines parsing that keeps every value as text.

The input is one row per physical line (file name, source, line number, text,
arrival time), which is what a text read of the landing folder yields.  Files
delivered twice repeat their lines; a file counts once.  Parsing is per line with
JVM string functions; the only shuffle joins each data line to its file's header,
and headers are one row per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns bronze carries for the base feeds (card files from mid-April add Channel).
CSV_COLUMNS = ["TransactionID", "CustomerID", "TransactionDate", "Currency", "Amount", "CompanyID",
               "CompanyCategory", "UpdateDate", "Channel"]
EXPECTED_HEADER = CSV_COLUMNS[:8]
JSON_KEYS = ["TransactionID", "TransactionMethod", "In_fee", "UpdateDate"]
CSV_SOURCES = ["card", "account"]
JSON_SOURCES = ["details"]

# A comma outside double quotes (an even number of quotes follows it).
_FIELD_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
_PATH_DAY = r"year=(\d{4})/month=(\d{1,2})/day=(\d{1,2})"


def file_day(col: Column) -> Column:
    """The day a landing path names in its year=/month=/day= folders."""
    return F.make_date(F.regexp_extract(col, _PATH_DAY, 1).cast("int"),
                       F.regexp_extract(col, _PATH_DAY, 2).cast("int"),
                       F.regexp_extract(col, _PATH_DAY, 3).cast("int"))


def clean_lines(landed: DataFrame) -> DataFrame:
    """One row per (file, line): byte-order mark and trailing carriage return removed, blanks flagged."""
    lines = landed.dropDuplicates(["file_name", "line_number"])
    text = F.regexp_replace(F.regexp_replace("line", r"^\uFEFF", ""), "\r$", "")
    return lines.withColumns({"text": text, "blank": F.trim(text) == F.lit("")})


def split_fields(text: Column) -> Column:
    """CSV fields: split on commas outside quotes, quotes removed, empty fields NULL."""
    parts = F.split(text, _FIELD_SPLIT, -1)
    return F.transform(parts, lambda f: F.nullif(F.regexp_replace(f, '"', ""), F.lit("")))


def csv_lines(lines: DataFrame) -> DataFrame:
    """Non-blank data lines of CSV files with their header and fields."""
    csv = lines.where(F.col("source_system").isin(CSV_SOURCES))
    headers = csv.where(F.col("line_number") == 1).select(
        "file_name", F.transform(F.split("text", _FIELD_SPLIT, -1),
                                 lambda f: F.regexp_replace(f, '"', "")).alias("header"))
    data = csv.where((F.col("line_number") > 1) & ~F.col("blank"))
    return data.join(headers, "file_name", "left").withColumn("fields", split_fields(F.col("text")))


def by_header(columns: list[str]) -> dict[str, Column]:
    """Each named column from the field under the same header name; NULL when absent."""
    out = {}
    for name in columns:
        pos = F.array_position("header", name)
        out[name] = F.when(pos > 0, F.try_element_at("fields", pos.cast("int")))
    return out


def csv_rows(lines: DataFrame) -> DataFrame:
    """All-text CSV rows: short lines padded with NULL, extra fields dropped and flagged."""
    parsed = csv_lines(lines)
    return parsed.withColumns(by_header(CSV_COLUMNS)).withColumns({
        "field_count": F.size("fields"), "header_count": F.size("header"),
        "extra_fields": F.size("fields") > F.size("header"),
    })


def json_value(text: Column, parsed: Column, key: str) -> Column:
    """A key's value as JSON text: strings unquoted, numbers exactly as written."""
    raw_number = F.regexp_extract(text, r'"%s"\s*:\s*(-?[0-9][0-9.eE+\-]*)' % key, 1)
    return F.coalesce(F.nullif(raw_number, F.lit("")), parsed[key])


def json_rows(lines: DataFrame) -> DataFrame:
    """All-text rows of JSON-lines files; lines that are not objects keep their text as corrupt_record."""
    js = lines.where(F.col("source_system").isin(JSON_SOURCES) & ~F.col("blank"))
    parsed = js.withColumn("_obj", F.from_json("text", "map<string,string>"))
    ok = F.col("_obj").isNotNull()
    cols = {k: F.when(ok, json_value(F.col("text"), F.col("_obj"), k)) for k in JSON_KEYS}
    cols["corrupt_record"] = F.when(~ok, F.col("line"))
    cols["keys"] = F.map_keys("_obj")
    return parsed.withColumns(cols).drop("_obj")
