"""Keys and references that a warehouse declares but doesn't enforce."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class KeyRule:
    """``column`` of ``table`` is unique, or, with ``target``, each value occurs in that table's ``target_column``."""

    table: str
    column: str
    target: str | None = None
    target_column: str | None = None


def check_keys(tables: dict[str, DataFrame], rules: list[KeyRule]) -> DataFrame:
    """One row per rule: table_name, column_name, rule, row_count, distinct_values and violations.

    Each table is read once.  Its values are counted before they are shuffled, so that a value with very many rows costs no more
    than any other.  NULL is never unique and never found.  Rules on empty tables have zeros.
    """
    values_of = []
    for name, rows in tables.items():
        roles = [(i, r.column, True) for i, r in enumerate(rules) if r.table == name]
        roles += [(i, r.target_column, False) for i, r in enumerate(rules) if r.target == name]
        values = F.explode(F.array(*[
            F.struct(F.lit(i).alias("rule_id"), F.col(c).cast("string").alias("value"), F.lit(checked).alias("checked")) for i, c, checked in roles]))
        values_of.append(rows.select(values.alias("v")).select("v.*"))
    found = reduce(DataFrame.unionByName, values_of).groupBy("rule_id", "value").agg(
        F.count_if("checked").alias("n"), F.count_if(~F.col("checked")).alias("targets")).where("n > 0")
    declared = tables[rules[0].table].sparkSession.createDataFrame(
        [(i, r.table, r.column, "REFERENCE" if r.target else "UNIQUE") for i, r in enumerate(rules)],
        "rule_id int, table_name string, column_name string, rule string")
    # summed up by rule before the join, which would else send all values of a rule to one task
    unknown = F.col("value").isNull()
    sums = found.groupBy("rule_id").agg(
        F.sum("n").alias("row_count"), F.count("value").alias("distinct_values"),
        F.sum(F.when(unknown | (F.col("n") > 1), F.col("n"))).alias("repeated"), F.sum(F.when(unknown | (F.col("targets") == 0), F.col("n"))).alias("missing"))
    violations = F.when(F.col("rule") == "UNIQUE", F.col("repeated")).otherwise(F.col("missing"))
    total = declared.join(sums, "rule_id", "left").select("rule_id", "table_name", "column_name", "rule", *[
        F.coalesce(column, F.lit(0)).alias(name) for name, column in (
            ("row_count", F.col("row_count")), ("distinct_values", F.col("distinct_values")), ("violations", violations))])
    return total.drop("rule_id")
