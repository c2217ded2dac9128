"""Near-duplicate vectors by search in a flat neighbour graph.

1. Vectors are divided into shards around cluster centres; one that lies near
   the border of two clusters joins both.  Large shards are divided again.
2. Each shard links every vector to near ones, robustly pruned: a neighbour is
   left out if one already chosen lies clearly nearer to it.  The lists of a
   vector's shards are united.
3. In each shard, every vector walks from the medoid through the graph towards
   its own place.  Within range of it, the search expands all neighbours until
   no new one is in range.  Every link is checked by its cosine.
4. A bounded sample of vectors is compared with all others.  If too many of
   their links were missed, all is done again with wider borders.

A group with more members than a shard has pairs beyond counting.  Where such a
group fits into a ball of half the angle, all its members are linked, so they
are counted and not compared.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, FloatType

from churnlens.llm.batches import store
from churnlens.llm.simhash import components
from churnlens.session import spread

STEPS = 1000  # distances from a ball's centre are counted in so many steps of the linking angle


def unit_rows(data, kind: str) -> np.ndarray:
    """Stored vectors of one length as rows of length 1."""
    x = np.frombuffer(b"".join(data), kind).reshape(len(data), -1).astype(float)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def dense_balls(x: np.ndarray, half: float, least: int = 8) -> np.ndarray:
    """Centres of balls that hold ``least`` rows of a sample and few just outside."""
    near, centres = x @ x.T >= math.cos(half), []
    while near.size and near.sum(axis=1).max() >= least:
        centre = x[near[near.sum(axis=1).argmax()]].sum(axis=0)
        centre /= np.linalg.norm(centre)
        inside, around = x @ centre >= math.cos(half), x @ centre >= math.cos(min(3 * half, math.pi))
        if 10 * inside.sum() >= 9 * around.sum() and inside.sum() >= least:
            centres.append(centre)
        near[around | near[near.sum(axis=1).argmax()]] = False
        near[:, around] = False
    return np.array(centres).reshape(-1, x.shape[1])


def cluster_centres(x: np.ndarray, k: int, rounds: int = 6) -> np.ndarray:
    """Spherical k-means on the rows of a sample."""
    centres = x[np.random.default_rng(0).choice(len(x), min(k, len(x)), replace=False)]
    for _ in range(rounds):
        nearest = (x @ centres.T).argmax(axis=1)
        for j in np.unique(nearest):
            mean = x[nearest == j].sum(axis=0)
            centres[j] = mean / max(np.linalg.norm(mean), 1e-12)
    return centres


def pruned_neighbours(x: np.ndarray, degree: int = 16, alpha: float = 1.2, candidates: int = 48) -> np.ndarray:
    """Robustly pruned neighbours of every row, as row numbers padded with -1."""
    rows = np.arange(len(x))
    apart = np.sqrt(np.maximum(0.0, 2 - 2 * (x @ x.T)))
    apart[rows, rows] = np.inf
    near = np.argpartition(apart, min(candidates, len(x)) - 1, axis=1)[:, :candidates]
    near = np.take_along_axis(near, np.argsort(np.take_along_axis(apart, near, 1), axis=1, kind="stable"), 1)
    own = np.take_along_axis(apart, near, 1)
    left, chosen = np.isfinite(own), np.full((len(x), degree), -1)
    for i in range(degree):
        at = left.argmax(axis=1)
        able = left[rows, at]
        if not able.any():
            break
        best = near[rows, at]
        chosen[able, i] = best[able]
        left[rows, at] = False
        left &= alpha * apart[best[:, None], near] > own
    return chosen


def in_range(x: np.ndarray, graph: np.ndarray, least: float, beam: int = 8) -> np.ndarray:
    """A matrix of the pairs of rows with a dot product of ``least`` that a search from the medoid finds."""
    n, block = len(x), max(1, (1 << 22) // max(1, graph.shape[1] * x.shape[1]))
    seen, found = np.zeros((n, n), bool), np.eye(n, dtype=bool)
    medoid = int((x @ x.mean(axis=0)).argmax())
    for start in range(0, n, block):
        q = np.arange(start, min(n, start + block))
        nodes, score = np.full((len(q), beam), medoid), np.full((len(q), beam), -np.inf)
        score[:, 0] = x[q] @ x[medoid]
        fresh = score.copy()
        while True:
            at = np.flatnonzero((score.max(axis=1) < least) & (fresh.max(axis=1) > -np.inf))
            if not len(at):
                break
            best = fresh[at].argmax(axis=1)
            fresh[at, best] = -np.inf
            near = graph[nodes[at, best]]
            new = (near >= 0) & ~seen[q[at, None], near]
            dots = np.where(new, np.einsum("qwd,qd->qw", x[near], x[q[at]]), -np.inf)
            where, _ = np.nonzero(new)
            seen[q[at[where]], near[new]] = True
            every = np.concatenate([score[at], dots], axis=1)
            top = np.argsort(-every, axis=1, kind="stable")[:, :beam]
            score[at] = np.take_along_axis(every, top, 1)
            fresh[at] = np.take_along_axis(np.concatenate([fresh[at], dots], axis=1), top, 1)
            nodes[at] = np.take_along_axis(np.concatenate([nodes[at], near], axis=1), top, 1)
        i, j = np.nonzero(score >= least)
        found[q[i], nodes[i, j]] = True
    checked, border = found.copy(), found
    while border.any():
        ahead = np.zeros((n, n), bool)
        q, y = np.nonzero(border)
        for column in graph.T:
            z = column[y]
            ahead[q[z >= 0], z[z >= 0]] = True
        ahead &= ~checked
        checked |= ahead
        q, z = np.nonzero(ahead)
        border = np.zeros((n, n), bool)
        for start in range(0, len(q), 1 << 16):
            a, b = q[start:start + (1 << 16)], z[start:start + (1 << 16)]
            hit = np.einsum("id,id->i", x[a], x[b]) >= least
            border[a[hit], b[hit]] = True
        found = found | border
    return found | found.T


class VectorGraph:
    """Search for all pairs of vectors with a cosine of at least ``min_cosine``.

    A shard holds up to ``shard_points`` vectors; ``border`` is the width of
    cluster borders in units of the distance that a linked vector typically
    lies away in one direction.
    """

    def __init__(self, kind: str, min_cosine: float = 0.95, shard_points: int = 2000, border: float = 2.0,
                 sample_points: int = 1000):
        self.kind, self.min_cosine, self.shard_points = kind, min_cosine, shard_points
        self.border, self.sample_points = border, sample_points
        self.angle = math.acos(min_cosine)

    def divide(self, points: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Rows (``shard``, ``point``, ``n``, ``data``) of all shards, and rows of points near dense balls."""
        live, settled, balls = points.select(F.length("data").cast("long").alias("shard"), "point", "n", "data",
                                             F.lit(False).alias("lent")), [], []
        while True:
            sizes = store(live.groupBy("shard").agg(F.count("*").alias("size"))
                          .where(F.col("size") > self.shard_points), "large-shards")
            if sizes.isEmpty():
                settled.append(live)
                break
            settled.append(live.join(sizes, "shard", "left_anti"))
            # Guides hold the centres of a shard and come first in each part of it.
            crowded = live.join(sizes, "shard").withColumn("parts", F.ceil(F.col("size") / 20_000))
            drawn = crowded.where(F.pmod(F.xxhash64("point", "shard"), F.lit(1 << 30))
                                  < F.lit((1 << 30) * self.sample_points) / F.col("size"))
            guides = drawn.groupBy("shard").applyInPandas(
                lambda rows: self.guide(rows), "shard long, parts long, centres binary, balls binary")
            rows = guides.select("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"),
                                 "centres", "balls").unionByName(
                crowded.select("shard", F.pmod("point", "parts").alias("part"), "point", "n", "data", "lent"),
                allowMissingColumns=True)
            dealt = store(rows.fillna({"point": 0, "n": 0, "lent": False}).repartition("shard", "part")
                          .sortWithinPartitions("shard", "part", F.col("centres").isNull())
                          .mapInArrow(self.assign, "shard long, child int, point long, n long, data binary, "
                                                   "lent boolean, step int"), "shards")
            mixed = F.xxhash64("shard", "child")
            balls.append(dealt.where("step is not null").select(mixed.alias("ball"), "point", "n", "step"))
            live = dealt.where("step is null").select(mixed.alias("shard"), "point", "n", "data", "lent")
        members = reduce(DataFrame.unionByName, settled).select("shard", "point", "n", "data")
        if not balls:
            return members, None
        balls = reduce(DataFrame.unionByName, balls)
        # A point of two balls counts in one, and in no shard.
        inside = (balls.where(F.col("step") <= STEPS // 2).groupBy("point")
                  .agg(F.min(F.struct("ball", "n", "step")).alias("b")).select("point", "b.*"))
        inside = store(inside, "ball-points")
        around = balls.where(F.col("step") > STEPS // 2).join(inside, "point", "left_anti")
        return members.join(inside, "point", "left_anti"), inside.unionByName(around)

    def guide(self, drawn: pd.DataFrame) -> pd.DataFrame:
        x, size = unit_rows(drawn["data"], self.kind), int(drawn["size"].iloc[0])
        balls = dense_balls(x, self.angle / 2)
        centres = cluster_centres(x, min(32, 2 + 2 * size // self.shard_points))
        return pd.DataFrame({"shard": drawn["shard"].iloc[:1], "parts": drawn["parts"].iloc[:1],
                             "centres": [centres.tobytes()], "balls": [balls.tobytes()]})

    def assign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Give each point its nearest cluster, near a border two, or the ball that holds it."""
        guide = None
        for batch in batches:
            for key, rows in batch.to_pandas().groupby(["shard", "part"], sort=False):
                if rows["centres"].iloc[0] is not None:
                    centres, balls = (np.frombuffer(rows[c].iloc[0]) for c in ("centres", "balls"))
                    guide, rows = (centres, balls), rows.iloc[1:]
                if rows.empty:
                    continue
                x = unit_rows(rows["data"], self.kind)
                centres, balls = (c.reshape(-1, x.shape[1]) for c in guide)
                rows = rows[["shard", "point", "n", "data", "lent"]].assign(child=0, step=None)
                inside = np.zeros(len(x), bool)
                if len(balls):
                    dots = x @ balls.T
                    step = np.ceil(np.arccos(np.clip(dots.max(axis=1), -1, 1)) / self.angle * STEPS)
                    near, inside = step <= STEPS, step <= STEPS // 2
                    yield self.rows(rows[near].assign(child=-1 - dots.argmax(axis=1)[near], step=step[near], data=None))
                rows, x = rows[~inside], x[~inside]
                dots = x @ centres.T
                order = np.argsort(-dots, axis=1, kind="stable")
                first, second = order[:, 0], order[:, min(1, len(centres) - 1)]
                if len(x):
                    # Centres that cannot tell points apart deal them out evenly.
                    equal = dots.max(axis=1) - dots.min(axis=1) < 1e-9
                    first = np.where(equal, rows["point"].to_numpy(np.int64) % len(centres), first)
                    gap = dots.max(axis=1) - np.take_along_axis(dots, second[:, None], 1)[:, 0]
                    width = np.linalg.norm(centres[first] - centres[second], axis=1)
                    both = ((gap <= width * self.border * math.sin(self.angle) / math.sqrt(x.shape[1]))
                            & ~equal & (first != second) & ~rows["lent"].to_numpy())
                    yield self.rows(rows.assign(child=first))
                    yield self.rows(rows[both].assign(child=second[both], lent=True))

    @staticmethod
    def rows(rows: pd.DataFrame) -> pa.RecordBatch:
        kinds = {"shard": pa.int64(), "child": pa.int32(), "point": pa.int64(), "n": pa.int64(), "data": pa.binary(),
                 "lent": pa.bool_(), "step": pa.int32()}
        return pa.RecordBatch.from_arrays([pa.Array.from_pandas(rows[c], type=t, safe=False)
                                           for c, t in kinds.items()], list(kinds))

    def link(self, members: DataFrame) -> DataFrame:
        """Per shard and point its number of links (``links``) and the smallest point of its group (``low``)."""
        def build(rows: pd.DataFrame) -> pd.DataFrame:
            point = rows["point"].to_numpy()
            near = pruned_neighbours(unit_rows(rows["data"], self.kind))
            return pd.DataFrame({"shard": rows["shard"], "point": point, "near": [point[r[r >= 0]] for r in near]})

        lists = (spread(members, "shard").groupBy("shard").applyInPandas(
            build, "shard long, point long, near array<long>").groupBy("point")
            .agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"),
                 F.sort_array(F.collect_set("shard")).alias("shards")))

        def search(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values("point", ignore_index=True)
            point, x = rows["point"].to_numpy(), unit_rows(rows["data"], self.kind)
            graph = np.full((len(x), max(1, rows["near"].map(len).max())), -1)
            for i, near in enumerate(rows["near"]):
                at = np.minimum(np.searchsorted(point, near), len(point) - 1)
                at = at[point[at] == near]
                graph[i, :len(at)] = at
            found = in_range(x, graph, self.min_cosine)
            np.fill_diagonal(found, False)
            q, y = np.nonzero(found)
            low = np.arange(len(x))
            while len(q):
                before = low.copy()
                np.minimum.at(low, q, low[y])
                low = low[low]
                if (low == before).all():
                    break
            # A pair of two common shards counts in the smaller one.
            shard, homes = rows["shard"].iloc[0], rows["shards"].map(len).max()
            homes = np.array([[*s, *[s[-1]] * (homes - len(s))] for s in rows["shards"]])
            earlier = [(homes[q, i, None] == homes[y]).any(axis=1) & (homes[q, i] < shard)
                       for i in range(homes.shape[1])]
            own = ~np.logical_or.reduce(earlier)
            links = np.bincount(q[own], rows["n"].to_numpy()[y[own]], len(x)).astype(np.int64)
            return pd.DataFrame({"point": point, "links": links, "low": point[low]})

        return (spread(members.join(lists, "point"), "shard").groupBy("shard")
                .applyInPandas(search, "point long, links long, low long"))

    @staticmethod
    def link_balls(near: DataFrame) -> DataFrame:
        """The same for balls: two points are linked if their distances from the centre add up to the angle at most."""
        counts = near.groupBy("ball", "step").agg(F.sum("n").alias("n"),
                                                  F.min(F.struct("step", "point")).alias("core"))
        steps = (counts.groupBy("ball").agg(F.collect_list(F.struct("step", "n")).alias("all"),
                                            F.min("core").alias("core")))
        reach = F.aggregate(F.filter("all", lambda s: s["step"] <= STEPS - F.col("step")), F.lit(0).cast("long"),
                            lambda total, s: total + s["n"])
        reached = (counts.select("ball", "step").join(steps, "ball")
                   .select("ball", "step", reach.alias("reach"), "core"))
        own = F.when(F.col("step") <= STEPS // 2, F.col("n")).otherwise(0)
        return near.join(reached, ["ball", "step"]).select(
            "point", (F.col("reach") - own).alias("links"),
            F.when(F.col("step") + F.col("core.step") <= STEPS, F.col("core.point")).otherwise(F.col("point"))
            .alias("low"))

    def recall(self, points: DataFrame, links: DataFrame, total: int, sample: int = 500) -> float:
        """Share of all links of a sample of points that were found."""
        drawn = (points.where(F.pmod(F.xxhash64("point", F.lit("audit")), F.lit(1 << 30))
                              < (1 << 30) * sample / max(total, 1)).join(links, "point").orderBy("point")
                 .select("data", "n", "links").collect())
        exact = np.zeros(len(drawn), np.int64)
        by_size = {size: [i for i, r in enumerate(drawn) if len(r["data"]) == size] for size in
                   {len(r["data"]) for r in drawn}}
        tested = {size: unit_rows([drawn[i]["data"] for i in at], self.kind) for size, at in by_size.items()}

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(len(drawn), np.int64)
            for batch in batches:
                data, n = np.array(batch["data"].to_pylist(), object), batch["n"].to_numpy()
                sizes = np.fromiter(map(len, data), int, len(data))
                for size, at in by_size.items():
                    if (sizes == size).any():
                        hits = unit_rows(data[sizes == size], self.kind) @ tested[size].T >= self.min_cosine
                        sums[at] += n[sizes == size] @ hits
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums)], ["i", "n"])

        if drawn:
            for i, n in (points.select("data", "n").mapInArrow(compare, "i long, n long").groupBy("i")
                         .agg(F.sum("n")).collect()):
                exact[i] = n
        exact -= np.array([r["n"] for r in drawn], np.int64)
        found = sum(min(int(e), r["links"]) for e, r in zip(exact, drawn))
        return found / exact.sum() if exact.sum() > 0 else 1.0


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = 0.95, shard_points: int = 2000,
                           min_recall: float = 0.95) -> DataFrame:
    """Per row of ``vectors`` its links and its group.

    ``vectors`` has ``vec_id`` and ``embedding``, an array of floats or doubles;
    other columns are ignored.  Returns ``vec_id``, ``n_links`` (other rows with
    a cosine of at least ``min_cosine``), ``component_id`` (the smallest
    ``vec_id`` that a chain of links reaches) and ``kept`` (whether that is the
    row's own).  Vectors that are null, empty or zero, or hold a null, NaN or
    infinity, link with nothing, nor do rows without an id or vectors of
    different lengths.  Equal vectors are recognised by a 64-bit hash.

    At least ``min_recall`` of the links of a sample are found, or a warning
    says how many were.
    """
    double = F.col("embedding").cast("array<double>")
    sound = (F.size(double) > 0) & F.forall(double, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < math.inf)) \
        & F.exists(double, lambda v: v != 0)
    element = vectors.schema["embedding"].dataType
    kind = "<f4" if isinstance(element, ArrayType) and isinstance(element.elementType, FloatType) else "<f8"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Adding 0 turns -0.0 into 0.0, so that equal vectors have equal bytes.
            data = [None if v is None else (np.array(v, kind) + 0).astype(kind).tobytes()
                    for v in batch["embedding"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(data, pa.binary())], ["vec_id", "data"])

    packed = (vectors.select(F.col("vec_id").cast("long"),
                             F.when(sound & F.col("vec_id").isNotNull(), F.col("embedding")).alias("embedding"))
              .mapInArrow(pack, "vec_id long, data binary")
              .withColumn("point", F.when(F.col("data").isNotNull(), F.xxhash64("data"))))
    packed = store(packed, "vectors")
    points = store(packed.where("point is not null").groupBy("point").agg(
        F.first("data").alias("data"), F.count("*").alias("n"), F.min("vec_id").alias("first")), "points")
    total = points.count()
    for border in (2.0, 4.0, 8.0):
        graph = VectorGraph(kind, min_cosine, shard_points, border)
        members, balls = graph.divide(points)
        parts = graph.link(members)
        if balls is not None:
            parts = parts.unionByName(graph.link_balls(balls))
        parts = store(parts, "vector-links")
        links = store(parts.groupBy("point").agg(F.sum("links").alias("links")), "link-counts")
        recall = graph.recall(points, links, total)
        if recall >= min_recall:
            break
    else:
        warnings.warn(f"only {recall:.0%} of the links of a sample of vectors were found")
    groups = components(parts.select(F.greatest("point", "low").alias("u"), F.least("point", "low").alias("v"))
                        .where("u > v").distinct())
    placed = (points.join(links, "point").join(groups.withColumnRenamed("node", "point"), "point", "left")
              .select("point", F.coalesce("group", "point").alias("group"), "first",
                      (F.col("links") + F.col("n") - 1).alias("n_links")))
    smallest = placed.groupBy("group").agg(F.min("first").alias("component_id"))
    labels = store(placed.join(smallest, "group").select("point", "n_links", "component_id"), "vector-groups")
    return (packed.select("vec_id", "point").join(labels, "point", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
