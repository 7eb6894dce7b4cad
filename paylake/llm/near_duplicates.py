"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard similarity.

A document's set holds the hashes of its word shingles.  One permutation scatters them over the numbers below 2^32, and
a second one, shifted in a circle by k, gives signature coordinate k (Li and Li, 2021), so that two permutations replace
hundreds.  Documents that agree in a band of coordinates share a bucket, and links are confirmed on whole sets.

No bucket is expanded into all its pairs.  Its members are first compared with one of them, the hub.  Of those that don't
end up in the hub's component, only the ones that can share enough with another member are compared with it: inside the
hub's set a pair shares no more than either shares with the hub, and outside it no more than either shares with any set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm.components import connected_components
from paylake.llm.staging import documents, stage
from paylake.llm.words import ODD, text_slices, word_shingles

#: 24 bands of 4: two documents with a similarity of 0.8 miss each other in all bands once in 300,000 times.
BANDS, ROWS = 24, 4


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """For each text its distinct 64-bit shingle hashes, sorted.  A-Z count as a-z."""
    first, shingles = word_shingles(pc.ascii_lower(texts), words)
    return [np.unique(shingles[a:b]) for a, b in zip(first[:-1], first[1:])]


def permuted(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 32-bit numbers: each step can be undone."""
    x = x ^ x >> np.uint32(16)
    x *= np.uint32(0x85EBCA6B)
    x ^= x >> np.uint32(13)
    x *= np.uint32(0xC2B2AE35)
    x ^= x >> np.uint32(16)
    return x


def circulant_minhash(sets: list[np.ndarray], coordinates: int) -> np.ndarray:
    """One signature for each set, none of which is empty."""
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    scattered = permuted(np.concatenate(sets).astype(np.uint32)) * np.uint32(0x2C1B3C6D) + np.uint32(0x297A2D39)
    return np.stack([np.minimum.reduceat(permuted(scattered - np.uint32(k)), starts) for k in range(coordinates)], axis=1)


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """A 64-bit bucket key for each band; equal coordinates in different bands give different keys."""
    bands = signatures.reshape(len(signatures), BANDS, ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64) * ODD, bands.shape[:2]).copy()
    for i in range(ROWS):
        keys = (keys ^ bands[:, :, i]) * ODD
        keys ^= keys >> np.uint64(29)
    return keys.view(np.int64)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.int64), *[a.view(np.int64) for a in arrays]]))


def sketch(docs: DataFrame, key: str, text: str, words: int, column: str) -> DataFrame:
    """Size and hash of each row's set, and as ``column`` either its ``bands`` or its ``shingles``."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text):
            sets = shingle_sets(batch.column(text), words)
            detail = sets
            if column == "bands":
                filled = [s for s in sets if len(s)]
                keys = iter(band_keys(circulant_minhash(filled, BANDS * ROWS)) if filled else [])
                detail = [next(keys) if len(s) else s for s in sets]
            yield pa.RecordBatch.from_arrays([
                batch.column(key).cast(pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()), _lists(detail),
            ], ["id", "n_shingles", "set_hash", column])

    return docs.select(key, text).mapInArrow(sketched, f"id long, n_shingles long, set_hash binary, {column} array<long>")


def _overlaps(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """For each pair a, b the number of ``shared`` shingles, and the ``total`` of both sizes."""
    a = sets.select(F.col("set_hash").alias("a"), F.col("shingles").alias("of_a"))
    b = sets.select(F.col("set_hash").alias("b"), F.col("shingles").alias("of_b"))
    return (
        pairs.distinct().join(a, "a").join(b, "b")
        .select("a", "b", F.size(F.array_intersect("of_a", "of_b")).alias("shared"),
                (F.size("of_a") + F.size("of_b")).alias("total"))
    )


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """For each row of ``docs``: the key, ``n_shingles``, ``component_id`` and ``kept``.

    Rows are linked if their sets of ``words``-word shingles have a Jaccard similarity of ``percent`` or more.
    ``component_id`` is the least key that can be reached over links, and the row with that key is ``kept``.  A-Z count
    as a-z.  A NULL or blank text has no shingles and no links.  A row without a key joins no component: it is kept and
    has no ``component_id``.  Rows with the same key are one document, and are kept or not together.
    """
    sets = stage(sketch(docs, key, text, words, "bands"), "sketches")
    # equal sets are one node from here on, however many documents have them
    nodes = stage(
        sets.where("id IS NOT NULL AND n_shingles > 0").groupBy("set_hash")
        .agg(F.min("id").alias("least_id"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands")), "distinct-sets")
    members = nodes.select("set_hash", "n", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    members = stage(members.join(shared, "bucket"), "buckets")
    # the document that shares most buckets with others is the likeliest original of their copies
    weights = members.groupBy("set_hash").agg(F.sum("members").alias("weight"))
    hubs = stage(
        members.join(weights, "set_hash").groupBy("bucket")
        .agg(F.max(F.struct("weight", "set_hash", "n")).alias("hub"))
        .select("bucket", F.col("hub.set_hash").alias("hub"), F.col("hub.n").alias("hub_n")), "hubs")
    # whole sets are ten times as large as sketches, and are made only for documents that share a bucket
    sharing = nodes.join(members.select("set_hash").distinct(), "set_hash").select("least_id").distinct()
    texts = docs.select(key, text).join(sharing, F.col(key) == F.col("least_id"), "left_semi")
    candidates = stage(
        sketch(texts, key, text, words, "shingles").groupBy("set_hash").agg(F.first("shingles").alias("shingles")), "whole-sets")

    similar = f"shared * 100 >= (total - shared) * {percent}"

    def alike(n: str, m: str) -> str:
        return f"least({n}, {m}) * 100 >= greatest({n}, {m}) * {percent}"

    to_hub = members.join(hubs, "bucket").where(f"set_hash <> hub AND {alike('n', 'hub_n')}")
    with_hub = stage(_overlaps(to_hub.select(F.col("set_hash").alias("a"), F.col("hub").alias("b")), candidates), "hub-overlaps")
    roots = connected_components(with_hub.where(similar).select("a", "b"))

    rooted = members.join(roots.withColumnRenamed("node", "set_hash"), "set_hash", "left").select(
        "bucket", "set_hash", "n", F.coalesce("root", "set_hash").alias("root"))
    hub_roots = hubs.join(roots.withColumnRenamed("node", "hub"), "hub", "left").select(
        "bucket", "hub", F.coalesce("root", "hub").alias("hub_root"))
    placed = stage(
        rooted.join(hub_roots, "bucket").where("set_hash <> hub").withColumn("outside", F.expr("root <> hub_root")), "placed")
    unsettled = placed.join(placed.where("outside").select("bucket").distinct(), "bucket", "left_semi")
    # A shingle that no other set here has can't be shared.  Most outsiders are copies with so many changes of their own
    # that what is left can't reach the similarity with anything, and they need no partner to show it.
    own = (
        unsettled.select("set_hash").union(unsettled.select("hub")).distinct().join(candidates, "set_hash")
        .select("set_hash", F.explode("shingles").alias("shingle"))
        .groupBy("shingle").agg(F.count("*").alias("sets"), F.min("set_hash").alias("set_hash")).where("sets = 1")
        .groupBy("set_hash").agg(F.count("*").alias("own")))
    unsettled = (
        unsettled.join(own, "set_hash", "left").withColumn("common", F.col("n") - F.coalesce("own", F.lit(0)))
        .where(f"common * 100 >= n * {percent}")
        .join(with_hub.select(F.col("a").alias("set_hash"), F.col("b").alias("hub"), "shared"), ["set_hash", "hub"], "left")
        # sets of too different a size were not compared with the hub, and may share anything with it
        .withColumn("in_hub", F.coalesce("shared", "common"))
        .withColumn("beyond", F.coalesce(F.col("common") - F.col("shared"), "common"))
        .join(nodes.select("set_hash", "bands"), "set_hash")
        .select("bucket", "set_hash", "n", "root", "outside", "in_hub", "beyond", "bands"))
    outside = unsettled.where("outside")
    outside = outside.select("bucket", *[F.col(c).alias(f"a_{c}") for c in outside.columns if c not in ("bucket", "outside")])
    # two sets that share several buckets meet in the first one only
    rest = outside.join(unsettled, "bucket").where(
        f"root <> a_root AND (NOT outside OR a_set_hash < set_hash)"
        f" AND (least(in_hub, a_in_hub) + least(beyond, a_beyond)) * {100 + percent} >= (n + a_n) * {percent}"
        f" AND array_min(array_intersect(bands, a_bands)) = bucket"
    ).select(F.col("a_set_hash").alias("a"), F.col("set_hash").alias("b"))
    more = stage(_overlaps(rest, candidates).where(similar).select("a", "b"), "late-links")
    if not more.isEmpty():
        roots = connected_components(more.union(roots.select("node", "root")))

    rooted = nodes.join(roots.withColumnRenamed("node", "set_hash"), "set_hash", "left").select(
        "set_hash", "least_id", F.coalesce("root", "set_hash").alias("root"))
    components = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return (
        sets.select("id", "n_shingles", "set_hash")
        .join(rooted.join(components, "root").select("set_hash", "component_id"), "set_hash", "left")
        .select(F.col("id").alias(key), "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))
    )


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each component."""
    dropped = near_duplicates(docs, key, text, words, percent).where("NOT kept").select(F.col(key).alias("_dropped")).distinct()
    return docs.join(dropped, docs[key] == dropped["_dropped"], "left_anti")


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate component of every document, on shingles of four words."""
    return near_duplicates(documents(spark, root), words=4)
