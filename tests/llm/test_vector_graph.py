import math

import numpy as np
import pytest

from churnlens.llm.vector_graph import in_range, near_duplicate_vectors, pruned_neighbours


def every_link(ids, x, least=0.95):
    """Brute force: {id: (links, smallest reachable id)}."""
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= least
    group = np.array(ids)
    while True:
        lower = np.array([group[row].min() for row in linked])
        if (lower == group).all():
            return {i: (int(row.sum()) - 1, int(g)) for i, row, g in zip(ids, linked, group)}
        group = lower


def clusters(rng, sizes, dim, noise):
    """Made-up vectors: one group per size, each around a random direction."""
    parts = []
    for size in sizes:
        centre = rng.normal(size=dim)
        parts.append(centre / np.linalg.norm(centre) + noise * rng.normal(size=(size, dim)) / math.sqrt(dim))
    return np.concatenate(parts).astype(np.float32)


def test_search_finds_the_range():
    x = clusters(np.random.default_rng(1), [1] * 300 + [2, 3, 5, 40], 32, 0.15).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    found = in_range(x, pruned_neighbours(x), 0.95)
    assert not (found & (x @ x.T < 0.95)).any()
    assert found.sum() >= 0.99 * (x @ x.T >= 0.95).sum()


@pytest.mark.parametrize("sizes, shard_points", [([1] * 400 + [2] * 60 + [9] * 10, 2000),
                                                 ([1] * 400 + [2] * 60 + [9] * 10, 100),
                                                 ([1] * 300 + [2] * 60 + [500], 100)])
def test_links_and_groups(spark, sizes, shard_points):
    rng = np.random.default_rng(2)
    x = clusters(rng, sizes, 48, 0.1)
    ids = rng.permutation(len(x) * 3)[:len(x)].tolist()
    rows = spark.createDataFrame(list(zip(ids, x.tolist())), "vec_id long, embedding array<float>")
    found = {r["vec_id"]: r for r in near_duplicate_vectors(rows, shard_points=shard_points).collect()}
    exact = every_link(ids, x.astype(float))
    assert len(found) == len(ids)
    assert all(found[i]["n_links"] <= n for i, (n, _) in exact.items())
    assert sum(r["n_links"] for r in found.values()) >= 0.95 * sum(n for n, _ in exact.values())
    same = sum(found[i]["component_id"] == g for i, (_, g) in exact.items())
    assert same >= 0.95 * len(ids)
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found.values())


def test_odd_vectors(spark):
    rows = [(5, [1.0, 0.0]), (3, [2.0, 0.0]), (5, [1.0, 0.0]), (8, [0.0, -1.0]), (9, [-0.0, -1.0]), (10, None),
            (11, []), (12, [0.0, 0.0]), (13, [1.0, None]), (14, [float("nan"), 1.0]), (15, [float("inf"), 1.0]),
            (16, [1.0]), (17, [1e-200, 0.0]), (None, [1.0, 0.0])]
    vectors = spark.createDataFrame([(*r, "x", 1) for r in rows],
                                    "vec_id long, embedding array<double>, point string, n int")
    found = near_duplicate_vectors(vectors)
    assert found.columns == ["vec_id", "n_links", "component_id", "kept"]
    got = sorted(((r[0] or -1, *r[1:]) for r in found.collect()))
    alone = [(i, 0, i, True) for i in (10, 11, 12, 13, 14, 15, 16)]
    assert got == [(-1, 0, None, True), (3, 3, 3, True), (5, 3, 3, False), (5, 3, 3, False), (8, 1, 8, True),
                   (9, 1, 8, False), *alone, (17, 3, 3, False)]
    assert near_duplicate_vectors(vectors.limit(0)).count() == 0
