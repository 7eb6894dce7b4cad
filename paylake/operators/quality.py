"""Row rules, quarantine splits and quality scores.

A rule is a name and a Column that is true when a row fails it.  A rule whose
test evaluates to NULL passes (null checks are rules of their own).  Foreign-key
rules join the distinct parent keys once, so they never multiply rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    name: str
    failed: Column | None = None
    column: str | None = None
    parent: DataFrame | None = None
    parent_key: str | None = None


def not_null(name: str, column: str) -> Rule:
    return Rule(name, F.col(column).isNull())


def not_blank(name: str, column: str) -> Rule:
    """Fails on NULL or an empty string."""
    return Rule(name, F.col(column).isNull() | (F.col(column) == F.lit("")))


def in_range(name: str, column: str | Column, lo=None, hi=None) -> Rule:
    c = F.col(column) if isinstance(column, str) else column
    lo_c = lo if isinstance(lo, Column) or lo is None else F.lit(lo)
    hi_c = hi if isinstance(hi, Column) or hi is None else F.lit(hi)
    bad = F.lit(False)
    if lo_c is not None:
        bad = bad | (c < lo_c)
    if hi_c is not None:
        bad = bad | (c > hi_c)
    return Rule(name, F.coalesce(bad, F.lit(False)))


def max_length(name: str, column: str, limit: int) -> Rule:
    return Rule(name, F.coalesce(F.char_length(column) > limit, F.lit(False)))


def exact_length(name: str, column: str, length: int) -> Rule:
    return Rule(name, F.coalesce(F.char_length(column) != length, F.lit(False)))


def sql_rule(name: str, predicate: str) -> Rule:
    """A user-written SQL predicate; a row fails when it is false."""
    return Rule(name, F.coalesce(~F.expr(predicate), F.lit(False)))


def references(name: str, column: str, parent: DataFrame, key: str) -> Rule:
    """Fails when a non-NULL ``column`` value is absent from ``parent[key]``."""
    return Rule(name, column=column, parent=parent, parent_key=key)


def with_failed_rules(df: DataFrame, rules: Sequence[Rule], out: str = "failed_rules",
                      sort: bool = False) -> DataFrame:
    """Add an array of the names of failed rules, in rule order (or sorted)."""
    tests = []
    for i, rule in enumerate(rules):
        if rule.parent is not None:
            flag = f"_ref{i}"
            keys = rule.parent.select(F.col(rule.parent_key).alias(f"_key{i}")).distinct().withColumn(flag, F.lit(True))
            df = df.join(keys, df[rule.column] == keys[f"_key{i}"], "left").drop(f"_key{i}")
            tests.append((rule.name, F.col(rule.column).isNotNull() & F.col(flag).isNull(), flag))
        else:
            tests.append((rule.name, rule.failed, None))
    names = F.array_compact(F.array(*[F.when(t, F.lit(n)) for n, t, _ in tests]))
    if sort:
        names = F.array_sort(names)
    df = df.withColumn(out, names)
    return df.drop(*[flag for _, _, flag in tests if flag])


def validate(df: DataFrame, rules: Sequence[Rule], keep_record: bool = True) -> tuple[DataFrame, DataFrame]:
    """Split into (valid, quarantined); quarantined rows carry the record and failed rules.

    Nothing is dropped: valid plus quarantined rows equal the input.
    """
    cols = df.columns
    flagged = with_failed_rules(df, rules)
    if keep_record:
        flagged = flagged.withColumn("record", F.to_json(F.struct(*[F.col(c) for c in cols])))
    ok = flagged.where(F.size("failed_rules") == 0).select(*cols)
    bad = flagged.where(F.size("failed_rules") > 0)
    return ok, bad


def quality_report(flagged: DataFrame, rule_names: Sequence[str], by: str | Sequence[str],
                   threshold: float, failed: str = "failed_rules") -> DataFrame:
    """Pass rate per rule and group in one aggregation, unpivoted to one row per rule."""
    keys = [by] if isinstance(by, str) else list(by)
    aggs = [F.count("*").alias("checked")] + [
        F.count_if(~F.array_contains(failed, n)).alias(f"_p{i}") for i, n in enumerate(rule_names)
    ]
    wide = flagged.groupBy(*keys).agg(*aggs)
    stacked = wide.select(*keys, "checked", F.explode(F.array(*[
        F.struct(F.lit(n).alias("rule"), F.col(f"_p{i}").alias("passed")) for i, n in enumerate(rule_names)
    ])).alias("_r"))
    return stacked.select(
        *keys, "_r.rule", "checked", "_r.passed",
        (F.col("_r.passed") / F.col("checked")).cast("double").alias("pass_rate"),
    ).withColumn("below_threshold", F.col("pass_rate") < F.lit(threshold))
