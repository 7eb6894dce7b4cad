"""Near-duplicate vectors against all pairs, on vectors made up for the test."""

import numpy as np
import pytest

from paylake.llm import small_world
from paylake.llm.vector_duplicates import near_vectors, within

SCHEMA = "vec_id long, embedding array<float>, label int, links int"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    centre = rng.normal(size=(6, 24))
    made = [rng.normal(size=24) for _ in range(500)]
    made += [centre[0] + 0.02 * rng.normal(size=24) for _ in range(300)]  # one tight group, linked throughout
    made += [centre[1] + 0.25 * rng.normal(size=24) for _ in range(200)]  # a loose one, around the limit
    made += [centre[2] * 7] * 40 + [centre[2]]
    angles = np.linspace(0, 3, 12)                                        # a chain whose ends are opposite
    made += [np.cos(a) * centre[3] / np.linalg.norm(centre[3]) + np.sin(a) * np.eye(24)[0] for a in angles]
    rows = [(i, [float(x) for x in v], i % 7 // 6, 0) for i, v in enumerate(made)]
    odd = [None, [], [0.0] * 24, [None] * 24, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [1.0, 2.0], [1.0, 2.0]]
    rows += [(5000 + i, v, 0, None) for i, v in enumerate(odd)]
    return rows + [(None, rows[600][1], 0, 1), (6000, rows[600][1], None, 1)]


def all_pairs(rows, cosine):
    links = {r[0]: set() for r in rows if r[0] is not None}
    groups = {}
    for key, vector, label, _ in rows:
        if key is not None and label is not None and vector and all(x is not None and np.isfinite(x) for x in vector) and any(vector):
            groups.setdefault((label, len(vector)), []).append((key, np.array(vector, np.float32).astype(float)))
    for group in groups.values():
        keys, vectors = zip(*group)
        unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
        for i, j in zip(*np.nonzero(unit @ unit.T >= cosine)):
            if i != j:
                links[keys[i]].add(keys[j])
    component = {k: k for k in links}
    changed = True
    while changed:
        changed = False
        for k, others in links.items():
            least = min([component[k], *(component[o] for o in others)])
            changed |= least < component[k]
            component[k] = least
    return {k: (len(links[k]), component[k], component[k] == k) for k in links}


@pytest.mark.parametrize("shard_rows", [16_384, 90])
def test_all_links_are_found(spark, rows, shard_rows):
    got = near_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), shard_rows=shard_rows).collect()
    assert len(got) == len(rows)
    assert {r.vec_id: tuple(r)[1:] for r in got if r.vec_id is not None} == all_pairs(rows, 0.93)
    assert [tuple(r) for r in got if r.vec_id is None] == [(None, 0, None, True)]
    assert near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_beams_widen_until_neighbours_are_found():
    vectors = np.random.default_rng(1).normal(size=(4000, 48)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    graph, leaders, ball = small_world.build(vectors, 0.99)
    assert len(leaders) == 4000 and (leaders[ball] == np.arange(4000)).all() and len(graph.layers) > 1
    exact = vectors[leaders] @ graph.nodes.T
    least = np.float32(0.45)
    queries, nodes = within(graph, graph.nodes, np.full(4000, least), 0.97)
    assert (exact[queries, nodes] >= least - 1e-5).all()
    assert len(queries) >= 0.95 * (exact >= least).sum()
