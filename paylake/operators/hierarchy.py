"""Paths up a parent-pointer hierarchy of any depth, with broken chains flagged.

Each round extends every unfinished path by one ancestor with an equi-join to
the parent table, so the number of rounds is the depth of the deepest chain.
A chain stops at a NULL parent (resolved), a missing parent or a repeat (broken).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.session import freeze


def resolve_paths(nodes: DataFrame, key: str = "CategoryCode", parent: str = "ParentCode",
                  name: str = "CategoryName", sep: str = " > ") -> DataFrame:
    links = nodes.select(F.col(key).alias("_k"), F.col(parent).alias("_p"), F.col(name).alias("_n"))
    state = links.select(
        F.col("_k").alias(key), F.array("_n").alias("_names"), F.array("_k").alias("_seen"),
        F.col("_p").alias("_next"), F.col("_k").alias("_top"), F.lit(None).cast("boolean").alias("_broken"))
    finished = state.where(F.col("_next").isNull()).withColumn("_broken", F.lit(False))
    open_ = state.where(F.col("_next").isNotNull())
    while True:  # every chain ends, at the latest where it repeats
        open_ = freeze(open_)
        if open_.isEmpty():
            break
        step = open_.join(links, open_["_next"] == links["_k"], "left")
        missing = F.col("_k").isNull()
        cycle = F.array_contains("_seen", F.col("_next"))
        moved = step.select(
            key, F.concat(F.array("_n"), "_names").alias("_names"), F.concat("_seen", F.array("_next")).alias("_seen"),
            F.col("_p").alias("_next"), F.col("_next").alias("_top"),
            F.when(missing | cycle, F.lit(True)).alias("_broken"))
        done = moved.where(F.col("_broken") | F.col("_next").isNull()).withColumn(
            "_broken", F.coalesce("_broken", F.lit(False)))
        finished = finished.unionByName(done)
        open_ = moved.where(F.col("_broken").isNull() & F.col("_next").isNotNull())
    ok = ~F.col("_broken")
    return finished.select(
        key, F.when(ok, F.array_join("_names", sep)).alias("path"),
        F.when(ok, F.size("_names")).cast("int").alias("depth"), F.when(ok, F.col("_top")).alias("root_code"),
        F.col("_broken").alias("broken"))
