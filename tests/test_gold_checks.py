"""Queries with no fixed SQL answer, checked against brute-force versions and round trips."""

import math
from collections import Counter, defaultdict

import pandas as pd

from paylake.plans import gold, money_in, monitoring


def _bag(df):
    cols = sorted(df.columns)
    return Counter(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_approx_distinct_customers_close_to_exact(spark, small):
    base = money_in.dedup_latest_versions(spark, small).where("CustomerID IS NOT NULL").toPandas()
    day = pd.to_datetime(base["TransactionDate"])
    base["week"] = (day - pd.to_timedelta(day.dt.weekday, unit="D")).dt.date
    exact = base.groupby(["CompanyID", "week"], dropna=False)["CustomerID"].nunique()
    got = {(r.CompanyID, r.week): r.customers for r in gold.approx_distinct_customers(spark, small).collect()}
    assert len(got) == len(exact)
    for (company, week), n in exact.items():
        key = (None if pd.isna(company) else company, week)
        assert abs(got[key] - n) <= max(2, 0.05 * n), (key, got[key], n)


def test_small_groups_have_small_sketches(spark, small):
    # fixed-size registers would be columns of every group's aggregation buffer
    plan = gold.approx_distinct_customers(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "ObjectHashAggregate" in plan and "approx_count_distinct" not in plan


def test_latency_p95_approx_within_rank_error(spark, small):
    runs = spark.read.parquet(f"{small}/run_log.parquet").toPandas()
    q = runs[(runs["kind"] == "QUERY") & runs["ended_at"].notna()].copy()
    q["duration"] = (q["ended_at"] - q["started_at"]).dt.total_seconds()
    q["month"] = q["started_at"].dt.to_period("M").dt.start_time.dt.date
    groups = defaultdict(list)
    for w, m, d in zip(q["workgroup"], q["month"], q["duration"]):
        groups[(None if pd.isna(w) else w, m)].append(d)
    got = {(r.workgroup, r.month): (r.queries, r.p95) for r in monitoring.latency_p95_approx(spark, small).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        target = math.ceil(0.95 * n) - 1
        slack = math.ceil(n / 10000) + 1
        lo, hi = values[max(0, target - slack)], values[min(n - 1, target + slack)]
        assert got[key][0] == n and lo - 1e-6 <= got[key][1] <= hi + 1e-6, (key, got[key], lo, hi)


def test_quarantine_split_keeps_every_row_once(spark, small):
    from paylake.plans import quality_checks
    total = sum(len(pd.read_parquet(f"{small}/{t}.parquet", columns=["TransactionID"]))
                for t in ["card_money_in", "account_money_in"])
    rows = quality_checks.quarantine_split(spark, small).collect()
    assert len(rows) == total
    assert all(r.quarantined == (len(r.failed_rules) > 0) for r in rows)
    assert any(r.quarantined for r in rows) and not all(r.quarantined for r in rows)
