"""Gradient boosting of trees on log loss.

:class:`NewtonBoosting` is the second-order form (Chen and Guestrin, 2016);
:class:`GradientBoosting` fits least-squares trees to the gradient (Friedman,
2001) with the same passes over the data.

Each round grows one tree of depth at most ``max_depth`` on the gradient
g = p - y and curvature h = p(1 - p) of the current scores.  Features are cut
into ``max_bins`` quantile bins of the model's own rows once.  Each level of
splits is one pass over the stored rows: every partition walks its rows down
the partial tree and builds one (node, feature, bin) histogram of g, h and
rows with NumPy; a keyed Spark aggregate adds the partitions' histograms, whose
size is bounded by nodes x features x bins whatever the number of rows.  The
driver scores every split by

    GL^2 / (HL + l2) + GR^2 / (HR + l2) - G^2 / (H + l2)

keeps the best per node (each child needs a curvature of at least
``min_child_weight``) and gives a leaf the weight -G / (H + l2), shrunk by
``eta``.  Scores start at 0 (probability 0.5).  Least-squares trees put the
number of rows in place of H when they score splits, and start from the
log-odds of the training labels.

Several models can grow in lockstep over the same pass ("slots"): a row
lists the slots it trains.  Cross-validation uses one slot per fold, so ten
fold models cost the passes of one.  Scores of the trees grown since the last
materialisation are recomputed inside the pass; every ``materialize_every``
rounds they are folded into a stored score column and the rows are
checkpointed, which keeps both the per-row work and the lineage short.

Rows are kept in partitions of about ``partition_rows``, so that a small table
costs few tasks a pass and a large one occupies the cluster.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import TypeConverters
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.models.treeutil import TreeBuilder, apply_ensemble, predict_tree
from churnlens.operators.stages import StageEstimator, StageModel, param
from churnlens.session import checkpoint_dir


def quantile_cuts(df: DataFrame, d: int, bins: int, n_slots: int) -> list[list[list[float]]]:
    """Sorted distinct cut points per slot and feature, from the rows the slot trains on."""
    probs = [i / bins for i in range(1, bins)]
    row = df.agg(*[F.percentile_approx(F.when(F.col("slots")[s] == 1, F.col("x")[j]), probs, 10000)
                   .alias(f"c{s}_{j}") for s in range(n_slots) for j in range(d)]).first()
    return [[sorted({float(v) for v in row[f"c{s}_{j}"] or []}) for j in range(d)]
            for s in range(n_slots)]


def _stack(series: pd.Series, width: int) -> np.ndarray:
    if len(series) == 0:
        return np.zeros((0, width))
    return np.stack(series.to_numpy()).astype(float)


def node_of(tree: dict, x: np.ndarray) -> np.ndarray:
    """Index of the node each row reaches in a (partial) tree: its current leaf."""
    feature = np.asarray(tree["feature"])
    threshold = np.asarray(tree["threshold"], dtype=float)
    left, right = np.asarray(tree["left"]), np.asarray(tree["right"])
    idx = np.zeros(len(x), dtype=np.int64)
    active = feature[idx] >= 0
    rows = np.arange(len(x))
    while active.any():
        i = idx[active]
        go_left = x[rows[active], feature[i]] <= threshold[i]
        idx[active] = np.where(go_left, left[i], right[i])
        active = feature[idx] >= 0
    return idx


def _histograms(d: int, n_slots: int, cuts, pending, partial, open_nodes, n_bins: int):
    """One histogram a partition: (slot, node, feature, bin) sums of g, h and rows at open nodes."""

    def run(batches):
        sums = {s: np.zeros((3, len(nodes) * d * n_bins)) for s, nodes in enumerate(open_nodes) if nodes}
        for pdf in batches:
            x = _stack(pdf["x"], d)
            y = pdf["y"].to_numpy(dtype=float)
            member = _stack(pdf["slots"], n_slots).astype(bool)
            base = _stack(pdf["m"], n_slots)
            for s, total in sums.items():
                rows = member[:, s]
                xs, margin = x[rows], base[rows, s].copy()
                for tree in pending[s]:
                    margin += predict_tree(tree, xs)
                p = 1.0 / (1.0 + np.exp(-margin))
                lookup = np.full(len(partial[s]["feature"]), -1)
                lookup[open_nodes[s]] = np.arange(len(open_nodes[s]))
                local = lookup[node_of(partial[s], xs)]
                keep = local >= 0
                if not keep.any():
                    continue
                bins = np.column_stack([np.searchsorted(cuts[s][j], xs[keep, j], side="left")
                                        for j in range(d)])
                flat = ((local[keep, None] * d + np.arange(d)) * n_bins + bins).ravel()
                for k, v in enumerate((p - y[rows], p * (1.0 - p), np.ones(len(p)))):
                    total[k] += np.bincount(flat, np.repeat(v[keep], d), total.shape[1])
        for s, total in sums.items():
            cell = np.flatnonzero(total[2])
            node, rest = np.divmod(cell, d * n_bins)
            yield pd.DataFrame({"slot": s, "node": np.asarray(open_nodes[s])[node],
                                "feature": rest // n_bins, "bin": rest % n_bins,
                                "g": total[0, cell], "h": total[1, cell], "n": total[2, cell]})

    return run


def _fold_in(d: int, n_slots: int, pending):
    """Add the scores of pending trees to the stored score column."""

    def run(batches):
        for pdf in batches:
            x = _stack(pdf["x"], d)
            member = _stack(pdf["slots"], n_slots).astype(bool)
            m = _stack(pdf["m"], n_slots)
            for s in range(n_slots):
                rows = member[:, s]
                for tree in pending[s]:
                    if rows.any():
                        m[rows, s] += predict_tree(tree, x[rows])
            pdf = pdf.copy()
            pdf["m"] = list(m)
            yield pdf

    return run


def _best_split(hist: pd.DataFrame, d: int, n_bins: int, lam: float, least: float, weight: str):
    """Best split of one node from its histogram: feature, bin, gain and (G, H) of both children.

    ``weight`` names the column that divides squared gradients: ``h`` or ``n``.
    """
    sums = np.zeros((3, d, n_bins))
    for k, column in enumerate(("g", "h", weight)):
        sums[k, hist["feature"], hist["bin"]] = hist[column]
    left = np.cumsum(sums, axis=2)
    total = left[:, :1, -1:]
    right = total - left
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = sum(side[0] ** 2 / (side[2] + lam) for side in (left, right)) \
            - total[0] ** 2 / (total[2] + lam)
    gain[(left[2] < least) | (right[2] < least)] = -np.inf
    j, b = divmod(int(np.argmax(gain)), n_bins)
    return j, b, float(gain[j, b]), left[:2, j, b], right[:2, j, b]


def _leaf_weight(sums: np.ndarray, lam: float) -> float:
    """-G / (H + l2), or 0 where no curvature is left to divide by."""
    return float(-sums[0] / (sums[1] + lam)) if sums[1] + lam > 1e-12 else 0.0


def grow_rounds(settings: dict, cuts, starts, histogram, fold_in) -> list[list[dict]]:
    """Trees of every slot, one a round.

    ``histogram(pending, partial, open_nodes)`` returns the summed histograms of the open nodes and
    ``fold_in(pending)`` adds the trees not yet folded in to the stored scores.
    """
    n_slots, d, n_bins = len(starts), len(cuts[0]), settings["max_bins"]
    lam, eta = settings["l2"], settings["eta"]
    trees = [[] for _ in range(n_slots)]
    pending = [[] for _ in range(n_slots)]
    for rnd in range(settings["n_estimators"]):
        builders = [TreeBuilder() for _ in range(n_slots)]
        for b in builders:
            b.new_node()
        open_nodes = [[0] for _ in range(n_slots)]
        for level in range(settings["max_depth"]):
            if not any(open_nodes):
                break
            hist = histogram(pending, [b.to_dict() for b in builders], open_nodes)
            next_open = [[] for _ in range(n_slots)]
            for (s, node), part in hist.groupby(["slot", "node"]):
                s, node = int(s), int(node)
                j, b, gain, low, high = _best_split(part, d, n_bins, lam, settings["min_child_weight"],
                                                    settings["split_weight"])
                if gain > 1e-12 and b < len(cuts[s][j]):
                    children = builders[s].split(node, j, cuts[s][j][b])
                    for child, sums in zip(children, (low, high)):
                        builders[s].leaf(child, eta * _leaf_weight(sums, lam))
                    next_open[s] += children
                elif level == 0:
                    builders[s].leaf(node, eta * _leaf_weight(low + high, lam))
            open_nodes = next_open
        for s in range(n_slots):
            tree = builders[s].to_dict()
            trees[s].append(tree)
            pending[s].append(tree)
        if (rnd + 1) % settings["materialize_every"] == 0:
            fold_in(pending)
            pending = [[] for _ in range(n_slots)]
    return trees


class NewtonBoosting(StageEstimator):
    n_estimators = param("n_estimators", "number of rounds", TypeConverters.toInt)
    eta = param("eta", "shrinkage of every tree", TypeConverters.toFloat)
    max_depth = param("max_depth", "largest tree depth", TypeConverters.toInt)
    l2 = param("l2", "L2 penalty on leaf weights", TypeConverters.toFloat)
    min_child_weight = param("min_child_weight", "smallest curvature per child",
                             TypeConverters.toFloat)
    split_weight = "h"
    max_bins = param("max_bins", "histogram bins per feature", TypeConverters.toInt)
    materialize_every = param("materialize_every", "rounds between stored score updates",
                              TypeConverters.toInt)
    partition_rows = param("partition_rows", "rows of a partition", TypeConverters.toInt)

    def __init__(self, **kwargs):
        super().__init__(**kwargs)
        self._setDefault(n_estimators=100, eta=0.3, max_depth=6, l2=1.0, min_child_weight=1.0,
                         max_bins=256, materialize_every=10, partition_rows=20_000)

    def _fit(self, df: DataFrame) -> "NewtonBoostingModel":
        rows = df.select(vector_to_array("features").alias("x"),
                         F.col("label").cast("double").alias("y"),
                         F.array(F.lit(1.0)).alias("slots"))
        return self.fit_slots(rows, 1)[0]

    def starts(self, rows: DataFrame, n_slots: int) -> list[float]:
        """Score of every row before the first tree, per slot."""
        return [0.0] * n_slots

    def fit_slots(self, rows: DataFrame, n_slots: int) -> list["NewtonBoostingModel"]:
        """Grow ``n_slots`` models together; ``rows`` has x, y and a 0/1 ``slots`` array."""
        checkpoint_dir(rows.sparkSession)
        d = len(rows.select("x").first()[0])
        cuts = quantile_cuts(rows, d, self.value("max_bins"), n_slots)
        starts = self.starts(rows, n_slots)
        settings = {name: self.value(name) for name in (
            "n_estimators", "eta", "max_depth", "l2", "min_child_weight", "max_bins", "materialize_every")}
        settings["split_weight"] = self.split_weight
        rows = rows.withColumn("m", F.array(*[F.lit(v) for v in starts]))
        parts = 1 + rows.count() // self.value("partition_rows")
        trees = self._grow(rows.repartition(parts), parts, settings, cuts, starts)
        return [NewtonBoostingModel(trees=t, start=v) for t, v in zip(trees, starts)]

    @staticmethod
    def _grow(rows: DataFrame, parts: int, settings: dict, cuts, starts) -> list[list[dict]]:
        data, schema = rows.checkpoint(), rows.schema
        d, n_slots = len(cuts[0]), len(starts)
        keys, sums = ["slot", "node", "feature", "bin"], ["g", "h", "n"]

        def histogram(pending, partial, open_nodes):
            found = data.mapInPandas(
                _histograms(d, n_slots, cuts, pending, partial, open_nodes, settings["max_bins"]),
                "slot long, node long, feature long, bin long, g double, h double, n double")
            if parts <= 8:
                # So few histograms need no shuffle to be added up.
                return found.toPandas().groupby(keys, as_index=False).sum()
            return found.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums]).toPandas()

        def fold_in(pending):
            nonlocal data
            data = data.mapInPandas(_fold_in(d, n_slots, pending), schema).checkpoint()

        return grow_rounds(settings, cuts, starts, histogram, fold_in)


class GradientBoosting(NewtonBoosting):
    """Least-squares trees on the log-loss gradient, from the training log-odds.

    Splits minimise the squared error of the gradient with at least one row a
    side; a leaf takes one Newton step.  With one class only, the start is the
    log-odds of a share a hair from 0 or 1.
    """

    split_weight = "n"

    def __init__(self, **kwargs):
        super().__init__(**{"eta": 0.1, "max_depth": 3, "l2": 0.0, "min_child_weight": 1.0} | kwargs)

    def starts(self, rows: DataFrame, n_slots: int) -> list[float]:
        shares = rows.agg(*[F.avg(F.when(F.col("slots")[s] == 1, F.col("y"))) for s in range(n_slots)])
        p = np.clip([0.5 if v is None else v for v in shares.first()], 1e-7, 1 - 1e-7)
        return np.log(p / (1 - p)).tolist()


class NewtonBoostingModel(StageModel):
    trees = param("trees", "node arrays of every tree (leaf values already shrunk)")
    start = param("start", "score before the first tree", TypeConverters.toFloat)

    def __init__(self, **kwargs):
        super().__init__(**kwargs)
        self._setDefault(start=0.0)

    def _transform(self, df: DataFrame) -> DataFrame:
        margin = apply_ensemble(vector_to_array("features"), self.value("trees"), "sum",
                                base=self.value("start"))
        return (df.withColumn("_m", margin)
                .withColumn("probability", F.lit(1.0) / (1 + F.exp(-F.col("_m"))))
                .withColumn("prediction", (F.col("_m") > 0).cast("double")).drop("_m"))

    def decider(self) -> Callable:
        """A function from an array of rows to whether each is of class 1."""
        trees, start = self.value("trees"), self.value("start")
        return lambda x: start + sum(predict_tree(tree, x) for tree in trees) > 0
