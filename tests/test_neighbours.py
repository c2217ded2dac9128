import math

import numpy as np

import pytest
from pyspark.sql import functions as F

from churnlens.models import neighbors
from churnlens.models.neighbors import approx_neighbours, knn_vote, neighbour_candidates


def _rows(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 4, (5, 6))
    train, queries = [], []
    for i in range(600):
        vec = (centres[i % 5] + rng.normal(0, 1, 6)).tolist()
        train.append((f"t{i:04d}", int(rng.integers(0, 2)), vec))
    # Odd rows: one vector repeated by many accounts, and a key seen twice.
    train += [(f"r{i:03d}", 1, [9.0] * 6) for i in range(150)]
    train.append(("t0000", 0, [0.5] * 6))
    for i in range(80):
        queries.append((f"q{i:03d}", (centres[i % 5] + rng.normal(0, 1, 6)).tolist()))
    queries.append(("q_rep", [9.0] * 6))
    return (spark.createDataFrame(train, "msno string, is_churn int, components array<double>"),
            spark.createDataFrame(queries, "msno string, components array<double>"),
            train, queries)


def _exact(train, q, k):
    scored = sorted((math.dist(q, x), key) for key, _, x in train)
    return scored[:k]


def test_approx_neighbours_are_true_distances_and_mostly_exact(spark):
    train_df, query_df, train, queries = _rows(spark)
    got = approx_neighbours(train_df, query_df, k=5, tables=10, bucket_rows=32).toPandas()
    assert set(got["msno"]) == {q for q, _ in queries}
    vectors = {}
    for key, _, x in train:
        vectors.setdefault(key, []).append(x)
    hits = total = 0
    for qkey, qvec in queries:
        mine = got[got["msno"] == qkey].sort_values("rank")
        assert list(mine["rank"]) == list(range(1, len(mine) + 1))
        assert mine["neighbour_msno"].is_unique
        assert list(mine["distance"]) == sorted(mine["distance"])
        for key, dist in zip(mine["neighbour_msno"], mine["distance"]):
            assert any(math.isclose(dist, math.dist(qvec, x), abs_tol=1e-9) for x in vectors[key])
        best = _exact(train, qvec, 5)
        hits += sum(1 for d, _ in best if d <= mine["distance"].max() + 1e-9) if len(mine) else 0
        total += len(best)
    assert hits / total >= 0.8, hits / total
    # The repeated vector is found at distance 0 under its smallest keys.
    rep = got[got["msno"] == "q_rep"].sort_values("rank")
    assert list(rep["neighbour_msno"]) == [f"r{i:03d}" for i in range(5)]


def test_one_wide_bucket_is_exact(spark):
    train_df, query_df, train, queries = _rows(spark)
    got = approx_neighbours(train_df, query_df, k=3, tables=1, bucket_rows=10_000).toPandas()
    for qkey, qvec in queries[:20]:
        mine = got[got["msno"] == qkey].sort_values("rank")
        assert [round(d, 9) for d in mine["distance"]] == \
            [round(d, 9) for d, _ in _exact(train, qvec, 3)]


@pytest.mark.parametrize("n_pivots", [7, 100, 5000])
def test_exact_votes_equal_brute_force(spark, n_pivots):
    train_df, query_df, train, queries = _rows(spark)
    labels = {}
    for key, label, x in train:
        labels[key, tuple(x)] = label
    got = knn_vote(train_df, query_df, k=5, n_pivots=n_pivots).toPandas().set_index("msno")
    assert sorted(got.index) == sorted(q for q, _ in queries)
    for qkey, qvec in queries:
        best = sorted((math.dist(qvec, x), key, tuple(x)) for key, _, x in train)[:5]
        churned = sum(labels[key, x] for _, key, x in best)
        assert got.loc[qkey, "probability"] == churned / 5
        assert got.loc[qkey, "prediction"] == (churned >= 3)


def test_rows_of_the_own_group_do_not_vote(spark):
    train_df, _, train, _ = _rows(spark)
    rows = train_df.where("msno like 't%'").withColumn("fold", F.crc32("msno") % 4)
    local = rows.collect()
    got = {(r["msno"], tuple(r["components"])): r["probability"]
           for r in knn_vote(rows, rows, k=5, group="fold", n_pivots=50).collect()}
    for r in local[:60]:
        others = sorted((math.dist(r["components"], o["components"]), o["msno"], o["is_churn"])
                        for o in local if o["fold"] != r["fold"])[:5]
        assert got[r["msno"], tuple(r["components"])] == pytest.approx(sum(o[2] for o in others) / 5)


def test_candidates_grow_far_slower_than_the_table(spark):
    rng = np.random.default_rng(4)
    counts = []
    for n in (4000, 32000):
        x = rng.normal(size=(n, 3))
        train = spark.createDataFrame([(f"{i}", 0, v, 0) for i, v in enumerate(x.tolist())],
                                      "_tkey string, _tlabel int, _x array<double>, _group int")
        q = spark.createDataFrame([(i, v, 1) for i, v in enumerate(rng.normal(size=(50, 3)).tolist())],
                                  "_qid long, _q array<double>, _group int")
        counts.append(neighbour_candidates(train, q, 5, n_pivots=64).count() / 50)
    assert counts[1] < 3 * counts[0] and counts[1] < 32000 / 20, counts


@pytest.mark.parametrize("part_rows", [200_000, 100])
def test_only_the_nearest_of_each_part_travel(spark, monkeypatch, part_rows):
    train, queries, rows, asked = _rows(spark)
    monkeypatch.setattr(neighbors, "PART_ROWS", part_rows)
    compare, sent = neighbors.compare_parts, []

    def seen(*given):
        pairs = compare(*given)
        sent.append((pairs.count(), pairs.groupBy("_qid").count().count()))
        return pairs

    monkeypatch.setattr(neighbors, "compare_parts", seen)
    exact = knn_vote(train, queries, k=5).collect()
    near = approx_neighbours(train, queries, k=5, tables=1, bucket_rows=10_000).toPandas()
    parts = 1 if part_rows > len(rows) else 7
    assert all(found <= 5 * parts * n and n == len(asked) for found, n in sent) and len(sent) == 2, sent
    labels = {(key, tuple(x)): label for key, label, x in rows}
    for r in exact:
        best = sorted((math.dist(r["components"], x), key, tuple(x)) for key, _, x in rows)[:5]
        assert r["probability"] == sum(labels[key, x] for _, key, x in best) / 5
        assert list(near[near["msno"] == r["msno"]].sort_values("rank")["neighbour_msno"]) == [key for _, key, _ in best]


def test_an_account_with_two_vectors_takes_one_rank(spark):
    train = spark.createDataFrame([("a", 0, [0.0]), ("a", 0, [0.1]), ("b", 1, [0.2]), ("c", 1, [0.3])],
                                  "msno string, is_churn int, components array<double>")
    query = spark.createDataFrame([("q", [0.0])], "msno string, components array<double>")
    got = approx_neighbours(train, query, k=3).orderBy("rank").collect()
    assert [(r["neighbour_msno"], r["rank"]) for r in got] == [("a", 1), ("b", 2), ("c", 3)]


def test_parts_of_queries_in_turn_give_the_same_neighbours(spark, monkeypatch):
    train, queries, _, asked = _rows(spark)
    at_once = sorted(approx_neighbours(train, queries, k=5, tables=1, bucket_rows=10_000).collect())
    monkeypatch.setattr(neighbors, "PART_ROWS", 100)
    monkeypatch.setattr(neighbors, "SENT_ROWS", 1)
    compare, passed_on = neighbors.compare_parts, []

    def seen(*given):
        passed_on.append(compare(*given))
        return passed_on[-1]

    monkeypatch.setattr(neighbors, "compare_parts", seen)
    assert sorted(approx_neighbours(train, queries, k=5, tables=1, bucket_rows=10_000).collect()) == at_once
    # Whatever the number of parts, keys and labels are looked up for five rows per query.
    assert passed_on[0].count() == 5 * len(asked)
