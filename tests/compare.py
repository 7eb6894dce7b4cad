"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = [
    "card_money_in", "account_money_in", "money_in_details", "currency_rates", "currency_codes",
    "company_categories", "access_grants", "customer_profiles", "companies", "landed_records",
    "stream_records", "run_log", "rate_corrections",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v != 0 else "0"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, int):
        return int(v)
    return v


def spark_rows(df):
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def duck_rows(con, sql, cols):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = cur.fetchall()
    idx = [names.index(c) for c in cols]
    return [tuple(_norm(r[i]) for i in idx) for r in rows]


def diff(df, con, sql, limit=5):
    """Return (ok, message) comparing bags of rows by column name."""
    cols, got = spark_rows(df)
    want = duck_rows(con, sql, cols)
    a, b = Counter(got), Counter(want)
    if a == b:
        return True, f"{len(got)} rows equal"
    extra = list((a - b).elements())[:limit]
    missing = list((b - a).elements())[:limit]
    return False, f"spark {len(got)} rows, duckdb {len(want)} rows\nonly spark: {extra}\nonly duckdb: {missing}"
