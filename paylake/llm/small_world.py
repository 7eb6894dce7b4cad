"""Hierarchical navigable small-world graphs (Malkov and Yashunin, 2016) over unit vectors, in numpy.

Vectors are inserted and searched in batches that walk the graph in step, since a single walk is too short to be worth a
numpy call.  Vectors that lie very near a node don't become nodes: they join its ball.  A group of a thousand near copies
is thus one node or a few, and can't fill the graph's links and the beams of its searches.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LINKS = 24     # of a node in each layer
BUILD_BEAM = 48
BATCH = 512


@dataclass
class SmallWorld:
    """``layers[0]`` links all nodes, and each further layer the first few of them."""

    nodes: np.ndarray
    layers: list[np.ndarray]


def _walk(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, starts: np.ndarray, beam: int, at_once: int = 4):
    """The ``beam`` best nodes found for each query, best first: (nodes, similarities), filled up with -1 and -2."""
    found = np.full((len(queries), beam), -1, np.int32)
    likeness = np.full((len(queries), beam), -2, np.float32)
    seen = np.zeros((len(queries), len(links)), np.int16)
    open_ = np.zeros((len(queries), beam), bool)
    width = min(beam, starts.shape[1])
    found[:, :width] = starts[:, :width]
    real = found >= 0
    rows = np.nonzero(real)[0]
    seen[rows, found[real]] = 1
    likeness[real] = np.einsum("nd,nd->n", vectors[found[real]], queries[rows])
    open_ |= real
    active = np.arange(len(queries))
    while len(active):
        now = np.where(open_[active], likeness[active], -3)
        best = np.argpartition(-now, min(at_once, beam) - 1, axis=1)[:, :at_once]
        chosen = np.take_along_axis(now, best, 1) > -3
        going = chosen.any(1)
        active, best, chosen = active[going], best[going], chosen[going]
        if not len(active):
            break
        open_[active[:, None], best] = False
        near = np.where(chosen[:, :, None], links[found[active[:, None], best]], -1).reshape(len(active), -1)
        new = (near >= 0) & (seen[active[:, None], near] == 0)
        # a node that two others link to is taken where it was written last
        rows, places = np.nonzero(new)
        seen[active[rows], near[rows, places]] = places + 1
        once = seen[active[rows], near[rows, places]] == places + 1
        rows, places = rows[once], places[once]
        values = np.full(near.shape, -2, np.float32)
        values[rows, places] = np.einsum("nd,nd->n", vectors[near[rows, places]], queries[active[rows]])
        near = np.where(values > -2, near, -1)
        pool = np.concatenate([likeness[active], values], 1)
        keep = np.argpartition(-pool, beam - 1, axis=1)[:, :beam]
        found[active] = np.take_along_axis(np.concatenate([found[active], near], 1), keep, 1)
        open_[active] = np.take_along_axis(np.concatenate([open_[active], near >= 0], 1), keep, 1)
        likeness[active] = np.take_along_axis(pool, keep, 1)
    order = np.argsort(-likeness, axis=1, kind="stable")
    return np.take_along_axis(found, order, 1), np.take_along_axis(likeness, order, 1)


def _descend(world: SmallWorld, queries: np.ndarray, beam: int, layer: int = 0):
    """Search from the smallest layer down to ``layer``; only the last one with the whole ``beam``."""
    starts = np.zeros((len(queries), 1), np.int32)
    for links in world.layers[:layer:-1]:
        starts = _walk(world.nodes, links, queries, starts, 8)[0]
    return _walk(world.nodes, world.layers[layer], queries, starts, beam)


def search(world: SmallWorld, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    parts = [_descend(world, queries[i:i + BATCH], beam) for i in range(0, len(queries), BATCH)]
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def _spread(vectors: np.ndarray, candidates: np.ndarray, likeness: np.ndarray) -> np.ndarray:
    """Up to ``LINKS`` candidates of each row, first of all those that are nearer to it than to any better one chosen."""
    order = np.argsort(-likeness, axis=1, kind="stable")
    candidates, likeness = np.take_along_axis(candidates, order, 1), np.take_along_axis(likeness, order, 1)
    them = vectors[candidates]
    mutual = them @ them.transpose(0, 2, 1)
    chosen = np.zeros(candidates.shape, bool)
    for i in range(candidates.shape[1]):
        blocked = (chosen & (mutual[:, i] > likeness[:, i, None])).any(1)
        chosen[:, i] = (candidates[:, i] >= 0) & ~blocked & (chosen.sum(1) < LINKS)
    first = np.argsort(np.where(chosen, 0, np.where(candidates >= 0, 1, 2)), axis=1, kind="stable")[:, :LINKS]
    return np.take_along_axis(candidates, first, 1)


def _link(nodes: np.ndarray, links: np.ndarray, first: int, candidates: np.ndarray, likeness: np.ndarray) -> None:
    """Give the nodes from ``first`` on their links, and the nodes that they link to a chance to link back."""
    chosen = _spread(nodes, candidates, likeness)
    links[first:first + len(chosen), :chosen.shape[1]] = chosen
    rows, places = np.nonzero(chosen >= 0)
    source, target = (rows + first).astype(np.int32), chosen[rows, places]
    value = np.einsum("nd,nd->n", nodes[source], nodes[target])
    order = np.lexsort((-value, target))
    source, target = source[order], target[order]
    owners, begin, count = np.unique(target, return_index=True, return_counts=True)
    rank = np.arange(len(target)) - np.repeat(begin, count)
    back = np.full((len(owners), LINKS), -1, np.int32)
    few = rank < LINKS
    back[np.repeat(np.arange(len(owners)), count)[few], rank[few]] = source[few]
    for i in range(0, len(owners), 1024):
        own, new = owners[i:i + 1024], back[i:i + 1024]
        old = links[own]
        new = np.where((new[:, :, None] == old[:, None, :]).any(2), -1, new)
        pool = np.concatenate([old, new], 1)
        value = np.where(pool >= 0, np.einsum("nkd,nd->nk", nodes[pool], nodes[own]), -2)
        links[own] = _spread(nodes, pool, value)


def build(vectors: np.ndarray, ball: float, seed: int = 1) -> tuple[SmallWorld, np.ndarray, np.ndarray]:
    """A graph of float32 unit ``vectors``: (graph, the vector that each node is, the node whose ball each vector is in).

    A vector with a similarity of ``ball`` or more to a node joins the node's ball.
    """
    n = len(vectors)
    levels = np.minimum(np.random.default_rng(seed).exponential(1 / np.log(LINKS), n).astype(int), 8)
    order = np.argsort(-levels, kind="stable")
    nodes = np.zeros_like(vectors)
    leaders = np.zeros(n, np.int64)
    member_of = np.zeros(n, np.int32)
    layers: list[np.ndarray] = []
    size = done = 0
    for level in range(levels.max(initial=0), -1, -1):
        until = done + int((levels == level).sum())
        if until == done:
            continue
        links = np.full((size + until - done, LINKS), -1, np.int32)
        if layers:
            links[:size] = layers[0]
        layers.insert(0, links)
        while done < until:
            batch = order[done:min(until, done + max(64, min(BATCH, size)))]
            done += len(batch)
            rows = vectors[batch]
            if size:
                found, likeness = _descend(SmallWorld(nodes, layers), rows, BUILD_BEAM)
            else:
                found, likeness = np.full((len(batch), 1), -1, np.int32), np.full((len(batch), 1), -2, np.float32)
            alone = likeness[:, 0] < ball
            member_of[batch[~alone]] = found[~alone, 0]
            mutual = rows @ rows.T
            close = np.tril(mutual >= ball, -1)
            close[:, ~alone] = False
            for i in np.nonzero(alone & close.any(1))[0]:
                if close[i].any():  # no longer, if those that it was close to have joined a ball themselves
                    alone[i] = False
                    close[:, i] = False
            joined = np.nonzero(~alone & (likeness[:, 0] < ball))[0]
            place = size + np.cumsum(alone) - 1
            member_of[batch[joined]] = place[close[joined].argmax(1)]
            new = int(alone.sum())
            member_of[batch[alone]] = np.arange(size, size + new)
            leaders[size:size + new] = batch[alone]
            nodes[size:size + new] = rows[alone]
            mutual = mutual[alone][:, alone]
            np.fill_diagonal(mutual, -2)
            near = np.argsort(-mutual, axis=1)[:, :LINKS]
            beside = np.take_along_axis(mutual, near, 1)
            near = np.where(beside > -2, near + size, -1).astype(np.int32)
            if new:
                _link(nodes, layers[0], size, np.concatenate([found[alone], near], 1), np.concatenate([likeness[alone], beside], 1))
            size += new
        layers[0] = layers[0][:size]
    return SmallWorld(nodes[:size].copy(), layers), leaders[:size], member_of
