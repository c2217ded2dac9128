"""k-nearest-neighbour search, exact and approximate, as a join of blocks of vectors.

Training rows and queries are each dealt to parts, and a task compares one part
of either with NumPy.  It passes on no more than k rows per query, so what
travels are copies of the vectors, one for each part of the other side, and a
few numbers per query; pairs never do.

The exact search sorts a part's rows into cells around some of them.  The k-th
nearest row found so far bounds how far a query's neighbours can lie, and by the
triangle inequality cells beyond that bound hold none.

Identical training vectors are collapsed to the k representatives with the
smallest keys before the join (ranked within salted groups first), so a
vector repeated by a third of all rows costs no more than any other.
Distance ties are broken by the smaller training key.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.hashing import unit_hash_int
from churnlens.models.forest import joined, matrix
from churnlens.session import spread, store

PART_ROWS = 200_000  # most vectors of a part
SENT_ROWS = 2_000_000  # copies of vectors that may travel at a time, if one part of the queries takes no more
NO_VALUE = -(1 << 62)  # stands for a missing label or group


def _collapse_duplicates(train: DataFrame, key: str, k: int, salts: int = 64, by: tuple = ("_x",)) -> DataFrame:
    """Keep, per distinct vector, the k rows with the smallest keys (two-phase, salted)."""
    salted = train.withColumn("_salt", (unit_hash_int(7, key) % salts).cast("int"))
    first = salted.withColumn("_r", F.row_number().over(
        Window.partitionBy(*by, "_salt").orderBy(key))).where(F.col("_r") <= k)
    return (first.withColumn("_r", F.row_number().over(Window.partitionBy(*by).orderBy(key)))
            .where(F.col("_r") <= k).drop("_r", "_salt"))


def _distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, (x * x).sum(axis=1)[:, None] - 2 * x @ pivots.T + (pivots * pivots).sum(axis=1)))


def in_key_order(train: DataFrame) -> DataFrame:
    """The stored rows with ``_tid``, a number that rises with the key."""
    return store(train.orderBy("_tkey", "_x", "_tlabel").withColumn("_tid", F.monotonically_increasing_id()), "neighbours")


class Nearest:
    """The k nearest training rows of each query, of some pairs (query, row) at a time."""

    def __init__(self, x: np.ndarray, ids: np.ndarray, q: np.ndarray, k: int, accounts: np.ndarray | None = None):
        self.x, self.ids, self.q, self.k, self.accounts = x, ids, q, k, accounts

    def best(self, query: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Queries, rows and squared distances of the nearest, ties by id; with ``accounts``, one row of each."""
        d2 = np.zeros(len(query))
        for j in range(self.x.shape[1]):
            d2 += (self.q[query, j] - self.x[row, j]) ** 2
        order = np.lexsort((self.ids[row], d2, query))
        query, row, d2 = query[order], row[order], d2[order]
        if self.accounts is not None:
            same = np.lexsort((np.arange(len(row)), self.accounts[row], query))
            again = np.zeros(len(row), bool)
            again[same[1:]] = ((query[same[1:]] == query[same[:-1]])
                               & (self.accounts[row[same[1:]]] == self.accounts[row[same[:-1]]]))
            query, row, d2 = query[~again], row[~again], d2[~again]
        near = np.arange(len(query)) - np.searchsorted(query, query) < self.k
        return query[near], row[near], d2[near]


def compare_parts(train: DataFrame, queries: DataFrame, search, keep=None) -> DataFrame:
    """``_qid``, ``_tid``, ``_tlabel`` and ``_d2`` of the pairs that ``search`` finds between parts of both tables.

    ``train`` has ``_tid``, ``_tlabel``, ``_x`` and ``_group``, ``queries`` has
    ``_qid``, ``_q`` and ``_group``.  ``search`` gets vectors, groups and ids of
    training rows, then of queries, and yields positions of queries and rows,
    and squared distances.

    ``keep`` picks what is wanted of the pairs of any queries.  With it, parts
    of the queries are compared one after another where all copies together
    are many, and only what it picks is stored.
    """
    rows, asked = train.count(), queries.count()
    tasks = max(1, min(4 * train.sparkSession.sparkContext.defaultParallelism, math.ceil(rows * asked / 1e8)))
    # Parts of equal size on both sides take the fewest copies.
    across = max(math.ceil(rows / PART_ROWS), min(tasks, round(math.sqrt(tasks * rows / max(asked, 1)))), 1)
    down = max(math.ceil(asked / PART_ROWS), math.ceil(tasks / across), 1)

    def deal(parts: int):
        def run(batches):
            for batch in batches:
                if batch.num_rows:
                    numbers = [batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("id", "group", "label")]
                    values = [*numbers, matrix(batch["x"])]
                    for part in range(min(parts, batch.num_rows)):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([part], pa.int32()), *(pa.array([v[part::parts].tobytes()], pa.binary()) for v in values)],
                            ["part", "ids", "groups", "labels", "x"])
        return run

    def dealt(df: DataFrame, names: tuple[str, str, str], parts: int, own: str, other: str, copies: range) -> DataFrame:
        number = [F.coalesce(F.col(c).cast("long"), F.lit(NO_VALUE)) for c in ("_group", names[2])]
        blocks = df.select(F.col(names[0]).alias("id"), number[0].alias("group"), number[1].alias("label"), F.col(names[1]).alias("x"))
        return (blocks.mapInArrow(deal(parts), "part int, ids binary, groups binary, labels binary, x binary")
                .withColumnRenamed("part", own).withColumn(other, F.explode(F.sequence(F.lit(copies[0]), F.lit(copies[-1])))))

    def compare(left, right):
        found = []
        if left.num_rows and right.num_rows:
            (ids, groups, labels), (qids, qgroups) = ([joined(side[c], np.int64) for c in names] for side, names in (
                (left, ("ids", "groups", "labels")), (right, ("ids", "groups"))))
            x, q = (joined(side["x"]).reshape(len(i), -1) for side, i in ((left, ids), (right, qids)))
            found = [(qids[a], ids[b], labels[b], d2) for a, b, d2 in search(x, groups, ids, q, qgroups)]
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3 + [np.zeros(0)]
        return pa.table(dict(zip(("_qid", "_tid", "_tlabel", "_d2"), columns)))

    def pairs(some: range) -> DataFrame:
        left = dealt(train, ("_tid", "_x", "_tlabel"), across, "across", "down", some)
        right = dealt(queries, ("_qid", "_q", "_qid"), down, "down", "across", range(across))
        right = right.where(F.col("down").between(some[0], some[-1]))
        keys, groups = ["across", "down"], across * len(some)
        return (spread(left, *keys, groups=groups).groupBy(*keys).cogroup(spread(right, *keys, groups=groups).groupBy(*keys))
                .applyInArrow(compare, "_qid long, _tid long, _tlabel long, _d2 double")
                .withColumn("_tlabel", F.nullif("_tlabel", F.lit(NO_VALUE))))

    if keep is None:
        return pairs(range(down))
    at_once = max(1, down * SENT_ROWS // max(1, rows * down + asked * across))
    kept = [store(keep(pairs(range(down)[i:i + at_once])), "nearest") for i in range(0, down, at_once)]
    return reduce(DataFrame.unionByName, kept)


def neighbour_candidates(train: DataFrame, queries: DataFrame, k: int, n_pivots: int = 256) -> DataFrame:
    """Pairs of a query and a training row that include every query's k nearest rows.

    ``train`` has ``_tkey``, ``_tlabel``, ``_x`` and ``_group``, ``queries`` has
    ``_qid``, ``_q`` and ``_group``; rows of one group are no neighbours.
    """
    def search(x, groups, ids, q, qgroups):
        pivots = x[np.linspace(0, len(x) - 1, min(n_pivots, len(x))).astype(int)]

        def place(v):
            apart = [_distances(v[i:i + 4096], pivots) for i in range(0, len(v), 4096)]
            return (np.concatenate([f(a) for a in apart]) for f in (lambda a: a.argmin(axis=1), lambda a: a.min(axis=1)))

        cell, away = place(x)
        order = np.argsort(cell, kind="stable")
        x, groups, own, cell = x[order], groups[order], ids[order], cell[order]
        sizes = np.bincount(cell, minlength=len(pivots))
        reach = np.zeros(len(pivots))
        np.maximum.at(reach, cell, away[order])
        nearest, squares = Nearest(x, own, q, k), (x * x).sum(axis=1)
        slack = 1e-9 * (1 + squares.max() + (q * q).sum(axis=1).max())
        by_cell = np.argsort(next(place(q)), kind="stable")
        for start in range(0, len(q), 128):
            asked = by_cell[start:start + 128]
            v, near = q[asked], _distances(q[asked], pivots)
            bound, found = np.full(len(asked), np.inf), (np.zeros(0, int), np.zeros(0, int))
            # The cells around the queries come first, to find a bound for all others.
            ranked = np.argsort(near.min(axis=0), kind="stable")
            first = np.zeros(len(pivots), bool)
            first[ranked[:1 + np.searchsorted(np.cumsum(sizes[ranked]), 1024)]] = True
            for cells in (first, ~first):
                within = (np.maximum(near - reach, 0) ** 2 <= bound[:, None] + slack + 1e-6 * near).any(axis=0)
                rows = np.flatnonzero((cells & within)[cell])
                for at in range(0, len(rows), 4096):
                    part = rows[at:at + 4096]
                    d2 = (v * v).sum(axis=1)[:, None] - 2 * v @ x[part].T + squares[part]
                    d2[qgroups[asked][:, None] == groups[part]] = np.inf
                    if len(part) > k:
                        bound = np.minimum(bound, np.partition(d2, k - 1, axis=1)[:, k - 1] + slack if cells is first else bound)
                    i, j = np.nonzero((d2 <= bound[:, None] + slack) & (d2 < np.inf))
                    if len(i):
                        *found, exact = nearest.best(np.concatenate((found[0], asked[i])), np.concatenate((found[1], part[j])))
                        full = np.bincount(found[0], minlength=len(q))[asked] == k
                        last = np.zeros(len(q))
                        np.maximum.at(last, found[0], exact)
                        bound = np.where(full, np.minimum(bound, last[asked]), bound)
            if len(found[0]):
                a, b, d2 = nearest.best(*found)
                yield a, order[b], d2

    return compare_parts(in_key_order(train), queries, search)


def nearest_rows(pairs: DataFrame, k: int) -> DataFrame:
    nearest = Window.partitionBy("_qid").orderBy("_d2", "_tid")
    return pairs.withColumn("_rank", F.row_number().over(nearest)).where(F.col("_rank") <= k)


def knn_vote(train: DataFrame, queries: DataFrame, k: int = 5, key: str = "msno",
             label: str = "is_churn", vector: str = "components", group: str | None = None,
             n_pivots: int = 256) -> DataFrame:
    """Majority vote of the k nearest training rows for every query row.

    With ``group``, a column of both tables, rows of the query's own group do
    not vote; the folds of a cross-validation are such groups.  Returns the
    query columns plus ``probability`` (share of churned neighbours) and
    ``prediction`` (1 when more than half churned).
    """
    q = queries.withColumn("_qid", F.monotonically_increasing_id()).cache()
    own = [F.col(group).cast("int") if group else F.lit(side) for side in (0, 1)]
    t = _collapse_duplicates(train.select(F.col(key).alias("_tkey"), F.col(label).alias("_tlabel"),
                                          F.col(vector).alias("_x"), own[0].alias("_group")),
                             "_tkey", k, by=("_x", "_group"))
    pairs = neighbour_candidates(t, q.select("_qid", F.col(vector).alias("_q"), own[1].alias("_group")), k, n_pivots)
    votes = (nearest_rows(pairs, k)
             .groupBy("_qid").agg(F.avg(F.col("_tlabel").cast("double")).alias("probability"),
                                  F.sum("_tlabel").alias("_churned"), F.count("*").alias("_n")))
    return (q.join(votes, "_qid", "left")
            .withColumn("prediction", (F.col("_churned") * 2 > F.col("_n")).cast("int"))
            .drop("_qid", "_churned", "_n"))


def _dot(col: str, weights) -> Column:
    return F.aggregate(F.zip_with(F.col(col), F.array(*[F.lit(float(w)) for w in weights]),
                                  lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def approx_neighbours(train: DataFrame, queries: DataFrame, k: int = 5, key: str = "msno",
                      label: str = "is_churn", vector: str = "components", tables: int = 8,
                      bucket_rows: int = 64, seed: int = 0) -> DataFrame:
    """Approximate k nearest training rows of every query row, by random-projection hashing.

    Each of ``tables`` hash tables cuts ``m`` random projections of the
    training vectors at ``q`` quantiles and keys a row by the cells it falls
    in; rows sharing a key in any table are candidates, ranked by their exact
    distance.  Quantile cuts follow the data's density, so a dense cluster is
    split as finely as a sparse region, and ``m`` and ``q`` grow with the
    number of distinct training vectors so that a bucket holds about
    ``bucket_rows`` of them whatever the table size: each query compares
    against a few hundred rows instead of all of them.  More tables raise
    recall; there is no cap on candidates, so a true neighbour is missed only
    when it shares no bucket with the query.

    Tasks look the buckets up in their parts of both tables and compare a
    bounded number of pairs at a time.  Identical training vectors are collapsed to their ``k`` smallest keys
    first.  Returns per query row its key, ``neighbour_<key>``,
    ``neighbour_<label>``, ``rank`` (1 = nearest, ties by key) and
    ``distance``; a query sharing no bucket with any training row gets one
    row with NULL neighbour columns.
    """
    t = _collapse_duplicates(train.select(F.col(key).alias("_tkey"), F.col(label).alias("_tlabel"),
                                          F.col(vector).alias("_x")), "_tkey", k)
    t = in_key_order(t.withColumn("_group", F.xxhash64("_tkey")))
    q = queries.select(F.col(key).alias("_qkey"), F.col(vector).alias("_q")).dropDuplicates()
    q = store(q.withColumn("_qid", F.monotonically_increasing_id()), "queries")
    stats = t.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("_x")).alias("d")).first()
    n, d = int(stats["n"]), int(stats["d"] or 0)
    ratio = max(1.0, n / bucket_rows)
    m = max(1, math.ceil(math.log(ratio) / math.log(64)))
    per_projection = max(1, math.ceil(ratio ** (1.0 / m)))
    planes = np.random.default_rng(seed).standard_normal((tables, m, d))
    probs = [i / per_projection for i in range(1, per_projection)]
    cuts = {(i, j): [] for i in range(tables) for j in range(m)}
    if probs and d:
        row = t.select(*[F.percentile_approx(_dot("_x", planes[i, j]), probs, 10000)
                         .alias(f"c{i}_{j}") for i, j in cuts]).first()
        cuts = {(i, j): sorted(set(row[f"c{i}_{j}"])) for i, j in cuts}

    def codes(x: np.ndarray, i: int) -> np.ndarray:
        """The bucket of every vector in a hash table."""
        code = np.zeros(len(x), np.int64)
        for j in range(m):
            # Summed in the same order for every row, so that equal vectors share their buckets.
            along = np.zeros(len(x))
            for column, weight in zip(x.T, planes[i, j]):
                along += column * weight
            code = code * (len(cuts[i, j]) + 1) + np.searchsorted(cuts[i, j], along)
        return code

    def search(x, accounts, ids, q, _):
        nearest, places = Nearest(x, ids, q, k, accounts), []
        for i in range(tables):
            code, wanted = codes(x, i), codes(q, i)
            order = np.argsort(code, kind="stable")
            places.append((order, *(np.searchsorted(code[order], wanted, side) for side in ("left", "right"))))
        met = np.cumsum(sum(last - first for _, first, last in places))
        start = 0
        while start < len(q):
            stop = max(start + 1, int(np.searchsorted(met, (met[start - 1] if start else 0) + 500_000)))
            pairs = []
            for order, first, last in places:
                times = (last - first)[start:stop]
                place = np.arange(times.sum()) - (np.cumsum(times) - times - first[start:stop]).repeat(times)
                pairs.append(np.arange(start, stop).repeat(times) * len(x) + order[place])
            found = np.unique(np.concatenate(pairs))
            if len(found):
                yield nearest.best(found // len(x), found % len(x))
            start = stop

    def keep(pairs: DataFrame) -> DataFrame:
        # An account with several vectors ranks once, by the nearest of them.
        nearest = pairs.repartition("_qid").groupBy("_qid", "_tlabel").agg(F.min(F.struct("_d2", "_tid")).alias("n"))
        return nearest_rows(nearest.select("_qid", "n.*"), k)

    # Pairs name the account in place of its label; keys and labels are looked up for the nearest rows only.
    pairs = compare_parts(t.withColumn("_tlabel", F.col("_group")), q.withColumn("_group", F.lit(0)), search, keep)
    top = pairs.withColumnRenamed("_rank", "rank").join(t.select("_tid", "_tkey", "_tlabel"), "_tid")
    return (q.join(top, "_qid", "left")
            .select(F.col("_qkey").alias(key), F.col("_tkey").alias(f"neighbour_{key}"),
                    F.col("_tlabel").alias(f"neighbour_{label}"), F.col("rank").cast("int"),
                    F.sqrt("_d2").alias("distance")))
