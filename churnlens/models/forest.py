"""Classification trees of any depth and their ensembles.

Equal feature vectors become one row that counts its clean and churned copies,
so a vector that many accounts share is never a burden to one task.  A node is
split by the same rule wherever it is: of up to ``exact_rows`` vectors, every
cut between two values is tried; a larger node tries ``max_bins`` cuts spread
evenly between its smallest and largest value; random cuts are drawn between
these two.  What differs is only who does the work:

1. While a node holds more than ``task_rows`` vectors (by default 128 MB of
   them), passes over the data split all such nodes of all trees.  Tasks walk
   their rows down the trees grown so far; one pass finds the range of each feature in each node, another
   counts classes per (tree, node, feature, bin), and keyed aggregates add the
   tasks' results up.
2. Each smaller node goes to one task, which grows everything below it.  Trees
   that start there share their vectors, which a task gets once for several.

The driver only sees the nodes of the first step, about one for every
``task_rows`` vectors and tree.  Vectors travel to the tasks in blocks, one for
every node and Arrow batch.  What tasks grow stays in a Parquet table, and
scoring joins the rows to it by (tree, node), or by several whole trees.  Several models can grow together
("slots"): a row says which of them it trains, so the ten fold models of a
cross-validation cost the jobs of one.

Samples and random choices depend on the seed, the tree, the node and the
vector, never on the layout of the data.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import TypeConverters
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.models.boosting import node_of
from churnlens.models.treeutil import TreeBuilder, predict_tree
from churnlens.operators.stages import StageEstimator, StageModel, param
from churnlens.session import spread, work_dir

NODE = "model int, node int"
SUBTREE = (f"{NODE}, feature array<int>, threshold array<double>, left array<int>, right array<int>, "
           "value array<double>, gain array<double>")
BLOCK = f"{NODE}, ids binary, x binary"
LEAST = float(np.finfo(float).eps)
TASK_BYTES = 128 << 20


def matrix(column: pa.Array) -> np.ndarray:
    """An array column whose rows have equal lengths, as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def joined(column: pa.ChunkedArray, kind: type = float) -> np.ndarray:
    """The numbers of all blocks of a binary column."""
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def by_node(at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nodes that occur, an order of the rows that puts those of a node together, and where each node starts."""
    order = np.argsort(at, kind="stable")
    nodes, starts = np.unique(at[order], return_index=True)
    return nodes, order, starts


def gini(weight: np.ndarray, churned: np.ndarray) -> np.ndarray:
    """Gini impurity times weight."""
    return 2 * (churned - churned * churned / np.maximum(weight, 1e-300))


def entropy(weight: np.ndarray, churned: np.ndarray) -> np.ndarray:
    """Entropy in nats times weight."""
    whole, churned, clean = (v * np.log(np.maximum(v, 1e-300)) for v in (weight, churned, weight - churned))
    return whole - churned - clean


def uniform(ids: np.ndarray, *salt: int) -> np.ndarray:
    """A number in [0, 1) for every 64-bit id and salt: the SplitMix64 mixing function."""
    z = ids.astype(np.int64).view(np.uint64) ^ np.random.SeedSequence(salt).generate_state(1, np.uint64)[0]
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((z ^ (z >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53


def times_drawn(mean: np.ndarray, u: np.ndarray) -> np.ndarray:
    """Poisson quantiles: how often ``mean`` expected copies enter a sample drawn with replacement."""
    drawn, large, k = np.zeros(len(mean)), mean > 500, 0
    at = np.flatnonzero(~large & (mean > 0))
    chance = np.exp(-mean[at])
    rows = at, mean[at], u[at], chance, chance
    more = u[at] >= chance
    # Few vectors have many copies, so only those still counting are looked at again.
    while more.any():
        at, expected, level, chance, below = (v[more] for v in rows)
        k += 1
        drawn[at] = k
        chance = chance * (expected / k)
        below = below + chance
        rows = at, expected, level, chance, below
        # Chances rise up to the mean and may start out tiny.
        more = (level >= below) & ((chance > 1e-18) | (k < expected))
    normal = NormalDist()
    for i in np.flatnonzero(large):
        drawn[i] = max(0.0, round(mean[i] + math.sqrt(mean[i]) * normal.inv_cdf(max(u[i], 1e-16))))
    return drawn


def mixed(seed: int, step: int) -> int:
    """The next 64-bit number of a chain, for the names of nodes."""
    return int(mixed_all(seed, np.array([step]))[0])


def mixed_all(seed: int, steps: np.ndarray) -> np.ndarray:
    """The numbers that follow ``seed`` by each of some steps."""
    z = np.uint64(seed) + (steps.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return z ^ (z >> np.uint64(27))


@dataclass(frozen=True)
class SplitRule:
    """How a node chooses its cut; a node has a ``name``, a number that follows from seed, tree and path."""

    impurity: Callable
    tries: int  # random features per split, 0 for all
    random_cuts: bool
    exact_rows: int
    max_bins: int
    max_depth: int
    min_split: float
    min_leaf: float

    def is_leaf(self, weight: float, churned: float, depth: int) -> bool:
        return (churned <= 0 or churned >= weight or weight < self.min_split
                or 0 < self.max_depth <= depth)

    def pick(self, name: int, features: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the features to try, and the places of their cuts between smallest and largest value."""
        able, even = np.flatnonzero(high > low), np.arange(1, self.max_bins + 1) / (self.max_bins + 1)
        if self.tries and self.tries < len(able):
            chance = mixed_all(name, 2 * features[able])
            able = able[np.sort(np.argsort(chance, kind="stable")[:self.tries])]
        if self.random_cuts:
            return able, mixed_all(name, 2 * features[able] + 1)[:, None] / 2**64
        return able, np.broadcast_to(even, (len(able), self.max_bins))

    @staticmethod
    def cuts(low: np.ndarray, high: np.ndarray, places: np.ndarray) -> np.ndarray:
        cuts = low[:, None] + (high - low)[:, None] * places
        return np.where(cuts >= high[:, None], low[:, None], cuts)

    def best(self, left_w, left_c, weight: float, churned: float) -> tuple[int, float]:
        """Position and gain of the best cut from the sums on its left; -1 if none leaves enough on both sides."""
        score = self.impurity(left_w, left_c) + self.impurity(weight - left_w, churned - left_c)
        least = max(self.min_leaf, 1e-300)
        score = np.where((left_w >= least) & (weight - left_w >= least), score, np.inf)
        # Sums that differ in rounding only are equal, so that their order does not decide.
        i = int(np.argmax(score <= score.min() + 1e-9 * weight)) if score.size else -1
        if i < 0 or not np.isfinite(score.flat[i]):
            return -1, 0.0
        return i, float(self.impurity(np.float64(weight), np.float64(churned)) - score.flat[i])


def grow_below(columns, weight, churned, features, rule: SplitRule, name: int, depth: int) -> dict:
    """The tree below a node, from the values of its vectors by feature and their weights, some of which may be 0."""
    tree = TreeBuilder()
    if len(features) < len(columns):
        columns = columns[features]
    stack = [(tree.new_node(), np.flatnonzero(weight > 0), name, depth)]
    while stack:
        node, at, name, depth = stack.pop()
        w, c = weight[at], churned[at]
        total, bad = w.sum(), c.sum()
        tree.leaf(node, bad / total)
        if rule.is_leaf(total, bad, depth):
            continue
        values = columns.take(at, axis=1)
        low, high = values.min(axis=1), values.max(axis=1)
        able, places = rule.pick(name, features, low, high)
        values = values[able]
        if rule.random_cuts or len(at) > rule.exact_rows:
            cuts = rule.cuts(low[able], high[able], places)
            bins = [np.searchsorted(row, v) for row, v in zip(cuts, values)]
            left = [np.array([np.cumsum(np.bincount(b, v, cuts.shape[1] + 1))[:-1] for b in bins]) for v in (w, c)]
            i, gain = rule.best(*left, total, bad)
            j, cut = i // max(1, cuts.shape[1]), cuts.flat[i] if i >= 0 else 0.0
        else:
            # Equal values may come in any order, as no cut parts them.
            order = np.argsort(values, axis=1)
            ranked = values.take(order + np.arange(len(values))[:, None] * len(at))
            between = ranked[:, 1:] > ranked[:, :-1]
            left = [np.cumsum(v.take(order[:, :-1]), axis=1) * between for v in (w, c)]
            i, gain = rule.best(*left, total, bad)
            if i >= 0:
                j, at_rank = divmod(i, between.shape[1])
                below, above = ranked[j, at_rank:at_rank + 2]
                cut = (below + above) / 2
                if not below <= cut < above:
                    cut = below
        if i < 0:
            continue
        goes_left = values[j] <= cut
        children = tree.split(node, features[able[j]], cut, gain)
        for child, part, own in zip(children, (at[goes_left], at[~goes_left]), mixed_all(name, np.arange(2)).tolist()):
            stack.append((child, part, own, depth + 1))
    return tree.to_dict()


class FullTrees(StageEstimator):
    """Trees of unlimited depth whose leaf churn shares are averaged."""

    n_estimators = param("n_estimators", "number of trees", TypeConverters.toInt)
    max_samples = param("max_samples", "rows drawn with replacement per tree, as a share (0: every row once)",
                        TypeConverters.toFloat)
    max_features = param("max_features", "features of a tree, as a share", TypeConverters.toFloat)
    split_features = param("split_features", "features tried at each split: 'all' of the tree, a random 'sqrt' of all, "
                                             "or so many", TypeConverters.toString)
    criterion = param("criterion", "impurity that splits reduce: 'gini' or 'entropy'", TypeConverters.toString)
    max_depth = param("max_depth", "largest depth (0: none)", TypeConverters.toInt)
    min_split = param("min_split", "fewest rows to split", TypeConverters.toInt)
    min_leaf = param("min_leaf", "fewest rows on each side of a split", TypeConverters.toInt)
    random_cuts = param("random_cuts", "one random threshold per feature, not the best", TypeConverters.toBoolean)
    task_rows = param("task_rows", "most vectors of a node that one task finishes (0: 128 MB of them)", TypeConverters.toInt)
    exact_rows = param("exact_rows", "most vectors of a node that tries every cut", TypeConverters.toInt)
    max_bins = param("max_bins", "cuts of a feature that larger nodes try", TypeConverters.toInt)
    seed = param("seed", "random seed", TypeConverters.toInt)

    def __init__(self, **kwargs):
        super().__init__(**kwargs)
        self._setDefault(n_estimators=1, max_samples=0.0, max_features=1.0, split_features="all",
                         random_cuts=False, task_rows=0, exact_rows=1000, max_bins=256, seed=0,
                         criterion="gini", max_depth=0, min_split=2, min_leaf=1)

    def _fit(self, df: DataFrame) -> "FullTreesModel":
        return self.fit_slots(df.select(vector_to_array("features").alias("x"),
                                        F.col("label").cast("double").alias("y"),
                                        F.array(F.lit(1.0)).alias("slots")), 1)

    def plan(self, vectors: DataFrame, n_slots: int) -> list[int]:
        """Number of trees of each slot."""
        return [self.value("n_estimators")] * n_slots

    def weigher(self):
        """A function from (ids, clean copies, churned copies, slot, tree) to the weights of both."""
        share, seed = self.value("max_samples"), self.value("seed")

        def weigh(ids, clean, churned, slot, tree):
            if not share:
                return clean, churned
            return tuple(times_drawn(share * n, uniform(ids, seed, tree, k))
                         for k, n in enumerate((clean, churned)))

        return weigh

    def fit_slots(self, rows: DataFrame, n_slots: int) -> "FullTreesModel":
        """Grow the models of ``n_slots`` slots together; ``rows`` has x, y and a 0/1 ``slots`` array."""
        spark = rows.sparkSession
        counts = [F.array(*[F.sum(F.when(F.col("y") == label, F.col("slots")[s]).otherwise(0.0))
                            for s in range(n_slots)]).alias(name) for label, name in ((0, "clean"), (1, "churned"))]
        path = work_dir(spark, "vectors")
        rows.groupBy("x").agg(*counts).withColumn("id", F.xxhash64("x")).write.parquet(path)
        vectors = spark.read.parquet(path)
        n, first = vectors.count(), vectors.first()
        if first is None:
            raise ValueError("no rows to grow trees on")
        d, trees = len(first["x"]), self.plan(vectors, n_slots)
        task_rows = self.value("task_rows") or TASK_BYTES // (8 * (d + 3))  # a vector comes with its id and two weights
        seed, share, random_cuts = self.value("seed"), self.value("max_features"), self.value("random_cuts")
        tries = {"all": 0, "sqrt": max(1, math.isqrt(d))}.get(self.value("split_features"))
        rule = SplitRule({"gini": gini, "entropy": entropy}[self.value("criterion")],
                         int(self.value("split_features")) if tries is None else tries, random_cuts,
                         *[self.value(n) for n in ("exact_rows", "max_bins", "max_depth", "min_split", "min_leaf")])
        subsets = [np.sort(np.random.default_rng([seed, t]).choice(d, max(1, int(share * d)), replace=False))
                   for t in range(max(trees))]
        weigh, models = self.weigher(), [(s, t) for s in range(n_slots) for t in range(trees[s])]
        tops, leaves = [TreeBuilder() for _ in models], []
        for top in tops:
            top.new_node()
        places = {(m, 0): (mixed(mixed(seed, t), 2), 0) for m, (_, t) in enumerate(models)}  # name and depth

        def drawn(batch, wanted):
            """(model, node of each vector, places in the batch, vectors, weights) of every model, for the nodes wanted of it."""
            x, clean, churned = (matrix(batch[c]) for c in ("x", "clean", "churned"))
            ids = batch["id"].to_numpy()
            for m, nodes in wanted.items():
                s, t = models[m]
                a, b = weigh(ids, clean[:, s], churned[:, s], s, t)
                at = node_of(grown[m], x)
                keep = np.flatnonzero((a + b > 0) & np.isin(at, nodes))
                if len(keep):
                    yield m, at[keep], keep, x[keep], (a + b)[keep], b[keep]

        grown = [top.to_dict() for top in tops]
        open_nodes = {m: [0] for m in range(len(models))} if n > task_rows else {}
        finish = {}
        while open_nodes:
            def ranges(batches):
                for batch in batches:
                    for m, at, _, x, w, c in drawn(batch, open_nodes):
                        nodes, order, starts = by_node(at)
                        x = x[order]
                        yield pa.RecordBatch.from_pydict({
                            "model": pa.array(np.full(len(nodes), m, np.int32)), "node": pa.array(nodes.astype(np.int32)),
                            "w": np.add.reduceat(w[order], starts), "c": np.add.reduceat(c[order], starts),
                            "low": list(np.minimum.reduceat(x, starts)), "high": list(np.maximum.reduceat(x, starts))})

            sides = [F.array(*[f(F.col(side)[j]) for j in range(d)]).alias(side)
                     for f, side in ((F.min, "low"), (F.max, "high"))]
            tried = {}
            for m, node, w, c, low, high in (
                    vectors.mapInArrow(ranges, f"{NODE}, w double, c double, low array<double>, high array<double>")
                    .groupBy("model", "node").agg(F.sum("w"), F.sum("c"), *sides).collect()):
                features, (name, depth) = subsets[models[m][1]], places[m, node]
                low, high = np.array(low)[features], np.array(high)[features]
                able, between = rule.pick(name, features, low, high)
                if rule.is_leaf(w, c, depth) or not len(able):
                    leaves.append((m, node, [-1], [0.0], [-1], [-1], [c / w], [0.0]))
                else:
                    tried[m, node] = features[able], low[able], high[able], between[:, :1] if random_cuts else None
            even = np.arange(1, rule.max_bins + 1) / (rule.max_bins + 1)

            def cuts_of(key):
                features, low, high, between = tried[key]
                return features, rule.cuts(low, high, np.broadcast_to(even, (len(low), len(even)))
                                           if between is None else between)

            wanted = {}
            for m, node in tried:
                wanted.setdefault(m, []).append(node)

            def count(batches):
                for batch in batches:
                    for m, at, _, x, w, c in drawn(batch, wanted):
                        nodes, order, starts = by_node(at)
                        for node, here in zip(nodes.tolist(), np.split(order, starts[1:])):
                            features, cuts = cuts_of((m, node))
                            width = cuts.shape[1] + 1
                            bins = np.concatenate([np.searchsorted(row, x[here, f]) + j * width
                                                   for j, (f, row) in enumerate(zip(features, cuts))])
                            sums = [np.bincount(bins, None if v is None else np.tile(v[here], len(cuts))) for v in (w, c, None)]
                            used = np.flatnonzero(sums[2])
                            yield pa.RecordBatch.from_pydict({
                                **{k: pa.array(np.broadcast_to(v, len(used)).astype(np.int32)) for k, v in (
                                    ("model", m), ("node", node), ("feature", used // width), ("bin", used % width))},
                                **{k: v[used].astype(float) for k, v in zip("wcn", sums)}})

            def choose(key, pdf):
                key = int(key[0]), int(key[1])
                features, cuts = cuts_of(key)
                sums = np.zeros((3, len(cuts), cuts.shape[1] + 1))
                for k, name in enumerate("wcn"):
                    sums[k, pdf["feature"], pdf["bin"]] = pdf[name]
                left = np.cumsum(sums, axis=2)
                w, c, rows = left[:, 0, -1]
                i, gain = rule.best(left[0, :, :-1], left[1, :, :-1], w, c)
                if i < 0:
                    return pd.DataFrame([(*key, c / w, -1, 0.0, 0.0, 0, 0)])
                j, b = divmod(i, cuts.shape[1])
                return pd.DataFrame([(*key, c / w, features[j], cuts[j, b], gain, left[2, j, b], rows - left[2, j, b])])

            best = (vectors.mapInArrow(count, f"{NODE}, feature int, bin int, w double, c double, n double")
                    .groupBy("model", "node", "feature", "bin").agg(*[F.sum(v).alias(v) for v in "wcn"])
                    .groupBy("model", "node").applyInPandas(
                        choose, f"{NODE}, share double, feature int, threshold double, gain double, "
                                "low double, high double").orderBy("model", "node").collect()) if tried else []
            open_nodes = {}
            for m, node, share, feature, threshold, gain, *sizes in best:
                if feature < 0:
                    leaves.append((m, node, [-1], [0.0], [-1], [-1], [share], [0.0]))
                    continue
                name, depth = places[m, node]
                for side, (child, size) in enumerate(zip(tops[m].split(node, feature, threshold, gain), sizes)):
                    places[m, child] = mixed(name, side), depth + 1
                    (open_nodes if size > task_rows else finish).setdefault(m, []).append(child)
            grown = [top.to_dict() for top in tops]

        # Trees that start in tasks: each task gets the vectors of a slot once and grows several trees from them.
        whole = n <= task_rows
        share_of = max(1, math.ceil(len(models) / (8 * spark.sparkContext.defaultParallelism)))
        shares = {m: range(m, m + min(share_of, trees[s] - t)) for m, (s, t) in enumerate(models) if t % share_of == 0}

        def deal_whole(batches):
            for batch in batches:
                ids, x, clean, churned = (batch["id"].to_numpy(), *(matrix(batch[c]) for c in ("x", "clean", "churned")))
                for s in range(n_slots):
                    here = clean[:, s] + churned[:, s] > 0
                    block = [[v[here].tobytes()] for v in (ids, x, clean[:, s], churned[:, s])]
                    for m in shares:
                        if models[m][0] == s:
                            yield pa.RecordBatch.from_arrays(
                                [pa.array([m], pa.int32()), pa.array([0], pa.int32()), *(pa.array(v, pa.binary()) for v in block)],
                                ["model", "node", "ids", "x", "w", "c"])

        def deal(batches):
            for batch in batches:
                ids = batch["id"].to_numpy()
                for m, at, keep, x, w, c in drawn(batch, finish):
                    nodes, order, starts = by_node(at)
                    parts = np.split(order, starts[1:])
                    yield pa.RecordBatch.from_pydict({
                        "model": pa.array(np.full(len(nodes), m, np.int32)), "node": pa.array(nodes.astype(np.int32)),
                        **{k: pa.array([v[part].tobytes() for part in parts], pa.binary())
                           for k, v in (("ids", ids[keep]), ("x", x), ("w", w), ("c", c))}})

        def grow(key, blocks):
            first, node = (k.as_py() for k in key)
            ids = joined(blocks["ids"], np.int64)
            order = np.argsort(ids, kind="stable")
            ids, w, c = ids[order], joined(blocks["w"])[order], joined(blocks["c"])[order]
            columns = joined(blocks["x"]).reshape(-1, d).T.take(order, axis=1)
            found = {}
            for m in shares[first] if whole else [first]:
                weight, churned = w, c
                if whole:
                    a, churned = weigh(ids, w, c, *models[m])
                    weight = a + churned
                if weight.any():
                    found[m] = grow_below(columns, weight, churned, subsets[models[m][1]], rule, *places[m, node])
            return pa.table({"model": pa.array(list(found), pa.int32()), "node": pa.array([node] * len(found), pa.int32()), **{
                k: pa.array([tree[k] for tree in found.values()],
                            pa.list_(pa.float64() if k in ("threshold", "value", "gain") else pa.int32()))
                for k in ("feature", "threshold", "left", "right", "value", "gain")}})

        dealt = vectors.mapInArrow(deal_whole if whole else deal, f"{BLOCK}, w binary, c binary")
        groups = len(shares) if whole else 0  # nodes below the first splits are many and even out
        below = spread(dealt, "model", "node", groups=groups).groupBy("model", "node").applyInArrow(grow, SUBTREE)
        if leaves:
            below = below.unionByName(spark.createDataFrame(leaves, SUBTREE))
        path = work_dir(spark, "trees")
        below.write.parquet(path)
        return FullTreesModel(tops=grown, trees=trees, vectors=n, nodes=path, log_odds=isinstance(self, RealAdaBoost))


class RealAdaBoost(FullTrees):
    """Real AdaBoost (SAMME.R; Friedman, Hastie and Tibshirani, 2000) of fully grown trees.

    A fully grown tree gives each training vector the weighted churn share of
    its own copies, whatever its shape.  The row weights of all rounds thus
    follow from the numbers of copies alone, and all trees can grow at once.
    Boosting ends early with the first round that makes no error.
    """

    learning_rate = param("learning_rate", "shrinkage", TypeConverters.toFloat)

    def __init__(self, **kwargs):
        super().__init__(**kwargs)
        # Weights of later rounds are no longer numbers of rows.
        self._setDefault(n_estimators=50, learning_rate=1.0, min_split=0, min_leaf=0)

    def plan(self, vectors: DataFrame, n_slots: int) -> list[int]:
        self._scales = []
        for s in range(n_slots):
            kinds = (vectors.groupBy(F.col("clean")[s].alias("a"), F.col("churned")[s].alias("b"))
                     .count().orderBy("a", "b").toPandas().to_numpy(dtype=float).T)
            copies, times = kinds[:2], kinds[2]
            weights, scales = np.ones_like(copies), []
            while len(scales) < self.value("n_estimators") - 1:
                if not (np.minimum(*(copies * weights)) * times).sum() > 0:
                    break
                weights = _reweigh(weights, copies, self.value("learning_rate"))
                scales.append((copies * times).sum() / (copies * weights * times).sum())
                weights = np.maximum(weights * scales[-1], 1e-8)
            self._scales.append(scales)
        return [len(scales) + 1 for scales in self._scales]

    def weigher(self):
        scales, rate = self._scales, self.value("learning_rate")

        def weigh(ids, clean, churned, slot, tree):
            # Few pairs of numbers of copies occur, and equal ones have equal weights.
            kinds, kind = np.unique(clean + 1j * churned, return_inverse=True)
            copies = np.array([kinds.real, kinds.imag])
            weights = np.ones_like(copies)
            for scale in scales[slot][:tree]:
                weights = np.maximum(_reweigh(weights, copies, rate) * scale, 1e-8)
            return tuple((copies * weights)[:, kind])

        return weigh


def _reweigh(weights: np.ndarray, copies: np.ndarray, rate: float) -> np.ndarray:
    """Weights of clean and churned copies after a round, before they are scaled to a mean of 1."""
    clean, churned = copies * weights
    share = np.clip(churned / np.maximum(clean + churned, 1e-300), LEAST, 1 - LEAST)
    lean = 0.5 * rate * np.log(share / (1 - share))
    # A class without copies would gain weight for ever.
    return np.where(copies > 0, weights * np.exp([lean, -lean]), 0.0)


class _TreesWriter(DefaultParamsWriter):
    """Saves the table of nodes beside the parameters."""

    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        nodes = self.sparkSession.read.parquet(self.instance.value("nodes"))
        nodes.write.parquet(f"{path}/nodes")


class _TreesReader(DefaultParamsReader):
    def load(self, path: str) -> "FullTreesModel":
        return super().load(path)._set(nodes=f"{path}/nodes")


class FullTreesModel(StageModel):
    """``probability`` is the mean leaf share of the trees, or for boosted trees the share that
    belongs to their mean log-odds; ``prediction`` is 1 above one half."""

    tops = param("tops", "upper nodes of every tree")
    trees = param("trees", "number of trees per slot")
    vectors = param("vectors", "distinct training vectors", TypeConverters.toInt)
    nodes = param("nodes", "table of the nodes below", TypeConverters.toString)
    log_odds = param("log_odds", "average log-odds instead of shares", TypeConverters.toBoolean)

    def write(self) -> _TreesWriter:
        return _TreesWriter(self)

    @classmethod
    def read(cls) -> _TreesReader:
        return _TreesReader(cls)

    def importances(self, n_features: int) -> np.ndarray:
        """Decrease of impurity by each feature, weighted by rows and summed over all splits of all trees."""
        nodes = SparkSession.active().read.parquet(self.value("nodes"))
        split = F.explode(F.arrays_zip("feature", "gain")).alias("s")
        total = np.zeros(n_features + 1)  # leaves have feature -1 and no gain
        for feature, gain in nodes.select(split).groupBy("s.feature").agg(F.sum("s.gain")).collect():
            total[feature] += gain
        for top in self.value("tops"):
            np.add.at(total, top["feature"], top["gain"])
        return total[:-1]

    def _transform(self, df: DataFrame) -> DataFrame:
        return self.score_slots(df.withColumn("_slot", F.lit(0)), "_slot").drop("_slot")

    def score_slots(self, df: DataFrame, slot: str) -> DataFrame:
        """Score each row by the model of the slot it names."""
        tops, trees, log_odds = self.value("tops"), self.value("trees"), self.value("log_odds")
        starts = np.cumsum([0, *trees])
        df = df.withColumn("_x", vector_to_array("features"))
        path = work_dir(df.sparkSession, "points")
        (df.select(F.col(slot).cast("int").alias("slot"), F.col("_x").alias("x")).distinct()
         .withColumn("id", F.monotonically_increasing_id()).write.parquet(path))
        points = df.sparkSession.read.schema("slot int, x array<double>, id long").parquet(path)
        nodes, share = df.sparkSession.read.parquet(self.value("nodes")), 1
        if all(len(top["feature"]) == 1 for top in tops):
            # Whole trees of a slot go to a task together, up to 2 million nodes, and the points once for all of them.
            size = (nodes.agg(F.sum(F.size("feature"))).first()[0] or 0) / len(tops)
            share = int(min(max(1, max(trees) // 4), max(1, 2e6 // max(size, 1))))
        firsts = [range(starts[s], starts[s + 1], share) for s in range(len(trees))]
        # Rows to score may outnumber the training rows: their groups are split accordingly.
        parts = max(1 + points.count() // self.value("vectors"),
                    math.ceil(2 * df.sparkSession.sparkContext.defaultParallelism / sum(map(len, firsts))))

        def route(batches):
            for batch in batches:
                slots, ids, x = batch["slot"].to_numpy(), batch["id"].to_numpy(), matrix(batch["x"])
                part = uniform(ids, parts) * parts // 1
                for s in np.unique(slots):
                    here = np.flatnonzero(slots == s)
                    for m in firsts[s]:
                        groups, order, first = by_node(node_of(tops[m], x[here]) * parts + part[here].astype(np.int64))
                        blocks = [here[group] for group in np.split(order, first[1:])]
                        yield pa.RecordBatch.from_pydict({
                            **{k: pa.array(np.broadcast_to(v, len(groups)).astype(np.int32))
                               for k, v in (("model", m), ("node", groups // parts))},
                            **{k: pa.array([v[block].tobytes() for block in blocks], pa.binary())
                               for k, v in (("ids", ids), ("x", x))}, "part": pa.array((groups % parts).astype(np.int32))})

        def walk(blocks, grown):
            ids = joined(blocks["ids"], np.int64) if grown.num_rows else np.zeros(0, np.int64)
            total = np.zeros(len(ids))
            if len(ids):
                x = joined(blocks["x"]).reshape(len(ids), -1)
                grown = grown.sort_by("tree")
                for i in range(grown.num_rows):
                    value = predict_tree({k: grown[k][i].values.to_numpy() for k in ("feature", "threshold", "left", "right", "value")}, x)
                    if log_odds:
                        value = np.clip(value, LEAST, 1 - LEAST)
                        value = np.log(value / (1 - value))
                    total += value
            return pa.table({"id": ids, "value": total, "n": np.full(len(ids), grown.num_rows)})

        keys = ["model", "node", "part"]
        routed = points.mapInArrow(route, f"{BLOCK}, part int")
        slot_start = F.greatest(F.lit(0), *[F.when(F.col("model") >= int(start), int(start)) for start in starts[:-1]])
        nodes = (nodes.withColumn("tree", F.col("model"))
                 .withColumn("model", (F.col("model") - (F.col("model") - slot_start) % share).cast("int"))
                 .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))))
        score = F.sum("value") / F.sum("n")
        if log_odds:
            score = 1 / (1 + F.exp(-score))
        scores = (spread(routed, *keys).groupBy(*keys).cogroup(spread(nodes, *keys).groupBy(*keys))
                  .applyInArrow(walk, "id long, value double, n long").groupBy("id").agg(score.alias("probability"))
                  .join(points, "id").select(F.col("slot").alias(slot), F.col("x").alias("_x"), "probability"))
        return (df.join(scores, [slot, "_x"], "left").drop("_x")
                .withColumn("prediction", (F.col("probability") > 0.5).cast("double")))
