"""Small files are merged within their partition, and everything else stays as it is."""

from collections import Counter

from pyspark.sql import functions as F

from paylake.session import work_dir
from paylake.sources import compaction


def test_only_small_files_are_rewritten(spark):
    base = work_dir(spark, "compaction")
    noise = F.sha2(F.col("id").cast("string"), 512)
    schema = spark.range(1).select("id", noise.alias("noise")).schema

    def add(day, rows, files):
        spark.range(rows).select("id", noise.alias("noise"), F.lit(day).cast("string").alias("day")).repartition(files).write.mode(
            "append").partitionBy("day").parquet(f"{base}/data")

    add("2024-01-01", 20_000, 1)  # a large file
    add("2024-01-01", 300, 6)
    add("2024-01-01", 300, 1)  # the same rows again
    add("a day+1: 100%", 300, 1)  # small, but alone
    add(None, 40, 3)
    before = spark.read.parquet(f"{base}/data")
    sizes = {r.file_path: r.file_size for r in compaction.file_sizes(before, ["day"]).collect()}
    got = compaction.compact(spark, f"{base}/data", f"{base}/out", "parquet", schema, ["day"], 1 << 20, 1 << 18)
    assert got == {"files_before": 12, "merged": 10, "files_after": 4}

    live = {r.file_path for r in spark.read.parquet(f"{base}/out/manifest").collect()}
    assert {f for f, size in sizes.items() if size > 1 << 18} < live and len(live & set(sizes)) == 2
    after = compaction.read_live(spark, f"{base}/out/manifest", "parquet", schema, ["day"])
    rows = [Counter((r.id, r.noise, r.day) for r in df.collect()) for df in (before, after)]
    assert rows[0] == rows[1]


def test_files_are_put_together_up_to_the_target(spark):
    sizes = spark.createDataFrame([("a", f"f{i}", 40) for i in range(10)] + [("a", "g", 500), ("b", "h", 40)],
                                  "day string, file_path string, file_size long")
    plan = compaction._merge_plan(sizes, ["day"], target_bytes=100, small_bytes=50).collect()
    bins = Counter(r.bin for r in plan)
    assert bins.pop(None) >= 2 and all(2 <= n <= 3 for n in bins.values())
    assert {r.bin for r in plan if r.file_path in ("g", "h")} == {None}
