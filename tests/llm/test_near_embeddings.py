"""Near-duplicate embeddings against the cosines of all pairs."""

import numpy as np
import pyarrow as pa

from jobfeed.llm import near_embeddings as ne
from jobfeed.llm import small_world


def by_hand(rows, cosine=0.95):
    good = {i: np.array(v, float) for i, v in rows
            if v and None not in v and np.isfinite(v).all() and np.any(v)}
    unit = {i: v / np.linalg.norm(v) for i, v in good.items()}
    near = {i: [j for j in unit if i != j and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= cosine] for i in unit}
    group = {i: i for i, _ in rows}
    for _ in range(50):
        for i, others in near.items():
            group[i] = min([group[i], *(group[j] for j in others)])
    return {i: (len(near.get(i, [])), group[i], group[i] == i) for i, _ in rows}


def test_links_and_groups_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(ne, "SHARD_ROWS", 700)
    monkeypatch.setattr(ne, "BLOCK_ROWS", 500)
    random = np.random.default_rng(8)
    points = random.normal(size=(900, 24))
    hot = points[0] + random.normal(size=(400, 24)) * 0.12
    chains = [points[k] + step * 0.3 * points[k + 1] for k in range(1, 40, 2) for step in range(6)]
    vectors = [v.tolist() for v in [*points, *hot, *chains]] + [points[5].tolist()] * 60
    vectors += [None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] + [0.0] * 23, [1.0, 0.0],
                [2.0, 0.0], (points[7] * 1e-160).tolist()]
    rows = [(int(i), v) for i, v in zip(random.permutation(5000), vectors)]
    table = spark.createDataFrame([(i, v, 3) for i, v in rows], "vec_id long, embedding array<double>, shard int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in ne.near_embeddings(table).collect()}
    assert got == by_hand(rows)


def test_empty_table(spark):
    assert ne.near_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_points_that_no_link_reaches_are_found():
    random = np.random.default_rng(3)
    points = random.normal(size=(600, 24)).astype(np.float32)
    points[300:310] = points[5] + random.normal(size=(10, 24)) * 0.05
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    graph = small_world.build(points)
    lost = [i for i in (7, 301, 450) if i != graph.start]
    layers = [np.where(np.isin(links, lost), -1, links) for links in graph.layers]
    row, point = ne.search(small_world.Graph(points, layers, graph.start), points, 0.95)
    assert set(zip(row.tolist(), point.tolist())) == set(zip(*(x.tolist() for x in np.nonzero(points @ points.T >= 0.95))))


def test_missed_links_are_found_without_wider_beams(monkeypatch):
    random = np.random.default_rng(6)
    points = np.repeat(random.normal(size=(30, 24)), 40, axis=0) + random.normal(size=(1200, 24)) * 0.1
    points = (points / np.linalg.norm(points, axis=1, keepdims=True)).astype(np.float32)
    graph, nearest, widths = small_world.build(points), small_world.nearest, []

    def missing_some(graph, queries, width):
        widths.append(width)
        found, cosine = nearest(graph, queries, width)
        return found[:, ::2], np.where(np.arange(width)[::2] < 12, cosine[:, ::2], -9)

    monkeypatch.setattr(small_world, "nearest", missing_some)
    row, point = ne.search(graph, points, 0.8)
    assert set(zip(row.tolist(), point.tolist())) == set(zip(*(x.tolist() for x in np.nonzero(points @ points.T >= 0.8))))
    assert len(widths) == -(-len(points) // small_world.BATCH)


def test_graphs_are_stored_in_small_rows():
    random = np.random.default_rng(4)
    points = random.normal(size=(5000, 16))
    points[4000:4100] = points[:100] + random.normal(size=(100, 16)) * 0.02
    table = pa.table({"dimension": pa.array([16] * 5000, pa.int32()), "shard": pa.array([0] * 5000, pa.int64()),
                      "vec_id": np.arange(5000), "embedding": points.tolist()})
    pieces = ne._build(table)
    assert max(len(v) for v in pieces["vectors"].to_pylist()) < points.nbytes / 2
    found = ne._visit(pieces.take(pa.array(range(len(pieces)))[::-1]), table, 0.95)
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    want = {(a, b) for a, b in zip(*(x.tolist() for x in np.nonzero(unit @ unit.T >= 0.95))) if a < b}
    assert set(zip(found["a"].to_pylist(), found["b"].to_pylist())) == want
