"""Near-duplicate vectors by small-world graphs.

Vectors are compared within their label only.  Those of a label are dealt to shards of bounded size, each with a graph of its own,
and every shard is searched for the neighbours of all others.  Two shards are searched once, and a link counts for both its ends.

A node's ball holds vectors within half the angle that makes a link, so that all its members are linked with each other.
If two balls are near enough, or far enough apart, the same holds for all their pairs without a look at them; only what lies
between is compared one by one.  Links are confirmed in double precision.
"""

from __future__ import annotations

import io
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm.components import connected_components
from paylake.llm.small_world import SmallWorld, build, search
from paylake.llm.staging import stage

FIRST_BEAM = 64
AUDITED = 256  # queries whose neighbours are also sought among all nodes of a shard


def _index(ids: np.ndarray, vectors: np.ndarray, angle: float) -> bytes:
    """A shard: its unit vectors, ball by ball with the node first, and the graph of the nodes."""
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    graph, leaders, ball = build(vectors.astype(np.float32), np.cos(angle / 2) + 1e-5)
    is_node = np.zeros(len(ids), bool)
    is_node[leaders] = True
    to_node = np.arccos(np.clip(np.einsum("nd,nd->n", vectors, vectors[leaders[ball]]), -1, 1))
    radius = np.zeros(len(leaders))
    np.maximum.at(radius, ball, np.where(is_node, 0, to_node))
    order = np.lexsort((~is_node, ball))
    packed = io.BytesIO()
    np.savez(packed, ids=ids[order], vectors=vectors[order], sizes=np.bincount(ball, minlength=len(leaders)), radius=radius,
             links=np.concatenate(graph.layers), layers=[len(x) for x in graph.layers])
    return packed.getvalue()


class _Shard:
    def __init__(self, packed: bytes):
        held = np.load(io.BytesIO(packed))
        self.ids, self.vectors, self.sizes, self.radius = (held[k] for k in ("ids", "vectors", "sizes", "radius"))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.nodes = self.vectors[self.starts]
        self.graph = SmallWorld(self.nodes.astype(np.float32), np.split(held["links"], np.cumsum(held["layers"])[:-1]))
        self.links = np.zeros(len(self.ids), np.int64)

    def members(self, node: int) -> slice:
        return slice(self.starts[node], self.starts[node] + self.sizes[node])


def within(graph: SmallWorld, queries: np.ndarray, least: np.ndarray, recall: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and a node whose similarity is ``least`` or more for that query.

    Some queries are checked against all nodes.  Unless ``recall`` of what they should find was found, which always includes
    the two nearest nodes, all are searched again with a beam twice as wide.  So is a query whose whole beam is near enough.
    """
    pairs, todo, beam, n = [], np.arange(len(queries)), FIRST_BEAM, len(graph.nodes)
    while len(todo):
        beam = min(beam, n)
        found, likeness = search(graph, queries[todo], beam)
        audited = np.unique(np.linspace(0, len(todo) - 1, AUDITED).astype(int))
        exact = queries[todo[audited]] @ graph.nodes.T
        second = np.partition(exact, -min(2, n), axis=1)[:, -min(2, n)]
        expected = exact >= np.minimum(least[todo[audited]], second)[:, None]
        hit = np.zeros((len(audited), n + 1), bool)  # the last column takes the places that found nothing
        hit[np.arange(len(audited))[:, None], found[audited]] = True
        if beam < n and (expected & hit[:, :n]).sum() < recall * expected.sum():
            beam *= 2
            continue
        full = (likeness[:, -1] >= least[todo]) & (beam < n)
        rows, places = np.nonzero((likeness >= least[todo][:, None]) & ~full[:, None])
        pairs.append((todo[rows], found[rows, places]))
        todo, beam = todo[full], beam * 2
    return np.concatenate([p[0] for p in pairs]), np.concatenate([p[1] for p in pairs])


def _linked_balls(a: _Shard, b: _Shard, left: np.ndarray, right: np.ndarray, cosine: float) -> np.ndarray:
    """Which pairs of balls have a link between them; counts the links of each vector on the way."""
    angle = np.arccos(cosine)
    between = np.einsum("nd,nd->n", a.nodes[left], b.nodes[right])
    apart, reach = np.arccos(np.clip(between, -1, 1)), a.radius[left] + b.radius[right]
    single = (a.sizes[left] == 1) & (b.sizes[right] == 1)
    linked = single & (between >= cosine)
    np.add.at(a.links, a.starts[left[linked]], 1)
    np.add.at(b.links, b.starts[right[linked]], 1)
    for i in np.nonzero(~single & (apart - reach <= angle + 1e-9))[0]:
        ours, theirs = a.members(left[i]), b.members(right[i])
        if apart[i] + reach[i] <= angle - 1e-9:
            a.links[ours] += b.sizes[right[i]]
            b.links[theirs] += a.sizes[left[i]]
            linked[i] = True
            continue
        for start in range(ours.start, ours.stop, 1024):
            some = slice(start, min(start + 1024, ours.stop))
            near = a.vectors[some] @ b.vectors[theirs].T >= cosine
            a.links[some] += near.sum(1)
            b.links[theirs] += near.sum(0)
            linked[i] |= near.any()
    return linked


def _least_reached(n: int, left: np.ndarray, right: np.ndarray, least: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest value of ``least`` that it reaches over the links left - right."""
    least = least.copy()
    while True:
        before = least.copy()
        low = np.minimum(least[left], least[right])
        np.minimum.at(least, left, low)
        np.minimum.at(least, right, low)
        if (least == before).all():
            return least


def _links(packed: list[bytes], cosine: float, recall: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(id, links, an id of the same component) of the linked vectors of one shard, or between two."""
    a, b = _Shard(packed[0]), _Shard(packed[-1])
    least = np.cos(np.minimum(np.arccos(cosine) + a.radius + b.radius.max(), np.pi)) - 1e-5
    left, right = within(b.graph, a.graph.nodes, least.astype(np.float32), recall)
    if len(packed) == 1:
        b = a
        left, right = np.unique(np.sort(np.stack([left, right]), axis=0)[:, left != right], axis=1)
        a.links += np.repeat(a.sizes - 1, a.sizes)
    linked = _linked_balls(a, b, left, right, cosine)
    shards = [a] if a is b else [a, b]
    nodes = np.concatenate([np.minimum.reduceat(s.ids, s.starts) for s in shards])
    reached = _least_reached(len(nodes), left[linked], right[linked] + (0 if a is b else len(a.sizes)), nodes)
    ids, links = np.concatenate([s.ids for s in shards]), np.concatenate([s.links for s in shards])
    reached = np.repeat(reached, np.concatenate([s.sizes for s in shards]))
    return ids[links > 0], links[links > 0], reached[links > 0]


def near_vectors(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", cosine: float = 0.93,
    recall: float = 0.97, shard_rows: int = 16_384,
) -> DataFrame:
    """For each row of ``vectors``: the key, ``n_links``, ``component_id`` and ``kept``.

    Two vectors of one label and length are linked if their cosine similarity is ``cosine`` or more.  ``component_id`` is the
    least key that can be reached over links, and the row with that key is ``kept``.  The search finds nearly all links:
    its beams widen until ``recall`` of the neighbours of sampled queries is found.  It reports no pair that isn't linked.

    A row without a label, without a vector, or whose vector is empty, zero or holds NULL, NaN or an infinite value has no links.
    Nor has a row without a key, which is kept and has no ``component_id``.  Keys are whole numbers, and each should occur once.
    Equal vectors are linked like any others.  An empty table gives an empty result.  Every vector meets all shards of its
    label, so the work grows with the rows of a label times its shards of about ``shard_rows``.
    """
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    angle = float(np.arccos(cosine))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select(
        F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.col(label).alias("label"),
        F.size(vector).alias("length"),
    ).where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    sizes = usable.groupBy("label", "length").agg(F.ceil(F.count("*") / shard_rows).cast("int").alias("shards"))
    dealt = usable.join(sizes, ["label", "length"]).withColumn("shard", F.pmod(F.xxhash64("id"), F.col("shards")).cast("int"))
    kind = dealt.schema["label"].dataType.simpleString()

    def indexed(keys: tuple, rows: pa.Table) -> pa.Table:
        ids = rows["id"].to_numpy()
        values = rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        return rows.select(["label", "length", "shards", "shard"]).slice(0, 1).append_column("packed", [[_index(ids, values, angle)]])

    place = ["label", "length", "shard"]
    shards = stage(
        dealt.repartition(parts, *place).groupBy(*place)
        .applyInArrow(indexed, f"label {kind}, length int, shards int, shard int, packed binary"), "vector-graphs")

    def compared(keys: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("shard")
        return pa.table(dict(zip(("id", "links", "reached"), _links(rows["packed"].to_pylist(), cosine, recall))))

    # each pair of shards, and each shard with itself, is a group of its own
    pair = ["label", "length", "low", "high"]
    pairs = shards.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))).withColumns(
        {"low": F.least("shard", "other"), "high": F.greatest("shard", "other")})
    found = stage(
        pairs.repartition(parts, *pair).groupBy(*pair).applyInArrow(compared, "id long, links long, reached long"), "vector-links")
    roots = connected_components(found.select(F.col("id").alias("a"), F.col("reached").alias("b")))
    linked = found.groupBy("id").agg(F.sum("links").alias("n_links")).join(roots.withColumnRenamed("node", "id"), "id", "left")
    rows = vectors.select(F.col(key).cast("long").alias("id")).join(linked, "id", "left")
    component = F.coalesce("root", "id")
    return rows.select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"))


def embedding_components(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate component of every embedding."""
    return near_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
