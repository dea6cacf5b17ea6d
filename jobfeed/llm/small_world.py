"""A hierarchical navigable small-world graph in numpy, built and searched in batches.

Every point is linked to a few near and mutually distant others.  Upper layers
hold ever fewer points; a search walks down from the top and widens to a beam
of the nearest points at the bottom.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

DEGREE = 16
BUILD_BEAM = 48
BATCH = 256
EXPAND = 8  # beam points whose neighbours are looked at together


class Graph(NamedTuple):
    """Unit vectors and, from the top layer down, each layer's links (-1: none) and a point to start from."""

    points: np.ndarray
    layers: list[np.ndarray]
    start: int


def _beam(points: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray,
          width: int) -> tuple[np.ndarray, np.ndarray]:
    """The nearest ``width`` points met from ``entry`` for each query, nearest first, with their cosines."""
    rows = np.arange(len(queries))
    found, near = np.full((len(queries), width), -1), np.full((len(queries), width), -9, np.float32)
    found[:, 0], near[:, 0] = entry, np.einsum("qd,qd->q", points[entry], queries)
    closed = found < 0
    seen = np.zeros((len(queries), len(points) + 1), bool)
    seen[:, -1] = True  # where missing links (-1) point
    seen[rows, entry] = True
    while len(rows):
        pick = np.argsort(closed[rows], axis=1, kind="stable")[:, :EXPAND]
        own = rows[:, None]
        usable = ~closed[own, pick]
        closed[own, pick] = True
        fresh = np.where(usable[:, :, None], links[found[own, pick]], -1).reshape(len(rows), -1)
        fresh.sort(axis=1)
        fresh[:, 1:][fresh[:, 1:] == fresh[:, :-1]] = -1
        fresh[seen[own, fresh]] = -1
        seen[own, fresh] = True
        cosine = np.matmul(points[fresh], queries[rows][:, :, None])[:, :, 0]
        cosine[fresh < 0] = -9
        ids = np.concatenate([found[rows], fresh], axis=1)
        cosine = np.concatenate([near[rows], cosine], axis=1)
        done = np.concatenate([closed[rows], fresh < 0], axis=1)
        best = np.argsort(-cosine, axis=1, kind="stable")[:, :width]
        found[rows], near[rows], closed[rows] = (np.take_along_axis(a, best, 1) for a in (ids, cosine, done))
        rows = rows[~closed[rows].all(axis=1)]
    return found, near


def _spread(points: np.ndarray, ids: np.ndarray, cosine: np.ndarray) -> np.ndarray:
    """Of each row's candidates, nearest first: those nearer to the row than to one taken before, then the nearest rest."""
    vectors = points[ids]
    between = np.matmul(vectors, vectors.transpose(0, 2, 1))
    taken = np.zeros(ids.shape, bool)
    for k in range(ids.shape[1]):
        closest = np.where(taken, between[:, k], -9).max(axis=1)
        taken[:, k] = (ids[:, k] >= 0) & (cosine[:, k] > closest)
    order = np.argsort(np.where(ids < 0, 2, ~taken), axis=1, kind="stable")[:, :DEGREE]
    out = np.full((len(ids), DEGREE), -1)
    out[:, :order.shape[1]] = np.take_along_axis(ids, order, 1)
    return out


def _join(points: np.ndarray, links: np.ndarray, new: np.ndarray, entry: np.ndarray | None) -> None:
    """Link a batch of new points with the layer and with each other, both ways."""
    among = points[new] @ points[new].T
    np.fill_diagonal(among, -9)
    some = np.argsort(-among, axis=1)[:, :DEGREE]
    ids, cosine = new[some], np.take_along_axis(among, some, 1)
    ids = np.where(cosine > -9, ids, -1)
    if entry is not None:
        old, near = _beam(points, links, points[new], entry, BUILD_BEAM)
        ids, cosine = np.concatenate([old, ids], axis=1), np.concatenate([near, cosine], axis=1)
        order = np.argsort(-cosine, axis=1, kind="stable")
        ids, cosine = np.take_along_axis(ids, order, 1), np.take_along_axis(cosine, order, 1)
    links[new] = _spread(points, ids, cosine)

    target, source = links[new].ravel(), np.repeat(new, DEGREE)
    source, target = source[target >= 0], target[target >= 0]
    order = np.lexsort((-np.einsum("ed,ed->e", points[source], points[target]), target))
    source, target = source[order], target[order]
    owner, first = np.unique(target, return_index=True)
    rank = np.arange(len(target)) - np.repeat(first, np.diff(np.append(first, len(target))))
    back = np.full((len(owner), 2 * DEGREE), -1)
    fits = rank < 2 * DEGREE
    back[np.searchsorted(owner, target[fits]), rank[fits]] = source[fits]
    ids = np.concatenate([links[owner], back], axis=1)
    ids.sort(axis=1)
    ids[:, 1:][ids[:, 1:] == ids[:, :-1]] = -1
    cosine = np.where(ids < 0, -9, np.matmul(points[ids], points[owner][:, :, None])[:, :, 0])
    order = np.argsort(-cosine, axis=1, kind="stable")
    links[owner] = _spread(points, np.take_along_axis(ids, order, 1), np.take_along_axis(cosine, order, 1))


def _descend(points: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, start: int) -> np.ndarray:
    entry = np.full(len(queries), start)
    for links in layers:
        entry = _beam(points, links, queries, entry, EXPAND)[0][:, 0]
    return entry


def build(points: np.ndarray, seed: int = 1) -> Graph:
    """A graph over unit vectors; each layer holds a sixteenth of the one below."""
    order = np.random.default_rng(seed).permutation(len(points))
    sizes = [len(points)]
    while sizes[-1] > BATCH:
        sizes.append(sizes[-1] // DEGREE)
    layers: list[np.ndarray] = []
    for size in reversed(sizes):
        links = np.full((len(points), DEGREE), -1)
        for at in range(0, size, BATCH):
            new = order[at:min(at + BATCH, size)]
            entry = _descend(points, layers, points[new], order[0]) if at else None
            _join(points, links, new, entry)
        layers.append(links)
    return Graph(points, layers, int(order[0]))


def nearest(graph: Graph, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Points near each query and their cosines, nearest first; -1 where fewer were met."""
    entry = _descend(graph.points, graph.layers[:-1], queries, graph.start)
    return _beam(graph.points, graph.layers[-1], queries, entry, min(width, len(graph.points)))
