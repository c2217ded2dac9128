"""Linear and kernel-approximated margin classifiers.

Logistic regression and the soft-margin machine minimise ``0.5 |w|^2 + C * sum
of losses``, the intercept not penalised, on the features as given.  One solver
serves both: Newton steps that add up slope and curvature in one pass over the
rows and try several step lengths in another.  The models of several "slots",
such as the folds of a cross-validation, take their steps in the same passes.

The radial kernel machine is approximated with random Fourier features (Rahimi
and Recht, 2007): ``z(x) = sqrt(2/D) cos(W x + b)`` with ``W ~ N(0, 2 gamma)``,
then a linear machine on ``z``, computed where the rows are.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import TypeConverters
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from churnlens.operators.stages import StageEstimator, StageModel, param

BLOCK = 4096
LENGTHS = 0.5 ** np.arange(16)


def slot_sums(rows: DataFrame, run: Callable, slots: list[int]) -> dict[int, np.ndarray]:
    """Per slot the sum over its rows of the equally long vectors ``run(x, y, slot)`` of all batches.

    They travel in blocks, so a vector may be long while no row is.
    """

    def partition(batches):
        total = {}
        for pdf in batches:
            x, y = np.stack(pdf["x"].to_numpy()), pdf["y"].to_numpy()
            member = np.stack(pdf["slots"].to_numpy()).astype(bool)
            for s in slots:
                if member[:, s].any():
                    total[s] = total.get(s, 0.0) + run(x[member[:, s]], y[member[:, s]], s)
        for s, v in total.items():
            for block in range(0, len(v), BLOCK):
                yield pd.DataFrame({"slot": [s], "block": [block], "v": [v[block:block + BLOCK]]})

    sums = (rows.mapInPandas(partition, "slot int, block int, v array<double>").groupBy("slot", "block")
            .agg(vector_to_array(Summarizer.sum(array_to_vector("v"))).alias("v")).orderBy("slot", "block").collect())
    return {s: np.concatenate([r["v"] for r in sums if r["slot"] == s]) for s in slots}


class Hinge:
    """max(0, gap) for ``gap`` = 1 - margin, rounded to a parabola over a corner of the given width.

    The corner shrinks from width to width; the last solution is carried on to
    width 0, the exact hinge.
    """

    widths = 10.0 ** np.arange(1, -6, -1)  # all rows are inside the first corner

    @staticmethod
    def value(margin: np.ndarray, width: float) -> np.ndarray:
        gap = 1 - margin
        inside = np.clip(gap, 0, width)
        return inside * inside / (2 * width) + np.maximum(gap - width, 0)

    @staticmethod
    def derivatives(margin: np.ndarray, width: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Slope and curvature by margin, and how the slope changes with the width."""
        gap = 1 - margin
        inside = (gap > 0) & (gap < width)
        return -np.clip(gap / width, 0, 1), inside / width, np.where(inside, gap / width**2, 0.0)


class LogLoss:
    widths = np.ones(1)

    @staticmethod
    def value(margin: np.ndarray, width: float) -> np.ndarray:
        return np.logaddexp(0, -margin)

    @staticmethod
    def derivatives(margin: np.ndarray, width: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(np.clip(margin, -700, 700)))
        return -p, p * (1 - p), np.zeros(len(margin))


def fit_margins(rows: DataFrame, n_slots: int, loss, C: float, lift: Callable | None = None,
                max_iter: int = 50) -> list[tuple[np.ndarray, float]]:
    """Weights and intercept of every slot; ``rows`` has x, y (0 or 1) and a 0/1 ``slots`` array.

    ``lift(x, slot)`` may replace the features.  A slot with one class only gets
    no weights and an endless intercept of that class's sign.
    """
    rows = rows.withColumn("y", 2 * F.col("y").cast("double") - 1).persist()
    lift = lift or (lambda x, slot: x)
    ranges = rows.agg(*[f(F.when(F.col("slots")[s] == 1, F.col("y"))) for s in range(n_slots)
                        for f in (F.count, F.min, F.max)]).first()
    counts, low, high = ranges[::3], ranges[1::3], ranges[2::3]
    found = [(np.zeros(0), np.inf if low[s] == 1 else -np.inf) for s in range(n_slots)]
    stage = {s: 0 for s in range(n_slots) if low[s] != high[s]}
    at, steps = {}, dict.fromkeys(stage, 0)

    def slopes(x, y, s):
        x1 = np.column_stack([lift(x, s), np.ones(len(x))])
        margin = y * (x1 @ at[s]) if s in at else np.zeros(len(x))
        slope, curve, drift = loss.derivatives(margin, loss.widths[stage[s]])
        return np.concatenate([(y * slope) @ x1, (y * drift) @ x1, ((x1.T * curve) @ x1).ravel()])

    while stage:
        sums, moves = slot_sums(rows, slopes, list(stage)), {}
        curves = {}
        for s, v in sums.items():
            size = int(np.sqrt(len(v) + 1)) - 1  # v holds size^2 + 2 size numbers
            at.setdefault(s, np.zeros(size))
            penalty = np.append(np.ones(size - 1), 0.0)
            curve = np.diag(penalty) + C * v[2 * size:].reshape(size, size)
            curve[-1, -1] += 1e-9 * C * counts[s]
            slope = penalty * at[s] + C * v[:size]
            curves[s] = curve, C * v[size:2 * size]
            move = -np.linalg.solve(curve, slope)
            if -slope @ move >= 1e-12 * C * counts[s] and steps[s] < max_iter:
                moves[s] = move

        def losses(x, y, s):
            x = lift(x, s)
            f, g = x @ at[s][:-1] + at[s][-1], x @ moves[s][:-1] + moves[s][-1]
            return np.array([loss.value(y * (f + t * g), loss.widths[stage[s]]).sum() for t in (0.0, *LENGTHS)])

        for s, v in (slot_sums(rows, losses, list(moves)) if moves else {}).items():
            points = at[s] + np.append(0.0, LENGTHS)[:, None] * moves[s]
            best = int(np.argmin(C * v + 0.5 * (points[:, :-1] ** 2).sum(axis=1)))
            if best:
                at[s], steps[s] = points[best], steps[s] + 1
            else:
                del moves[s]
        for s in [s for s in stage if s not in moves]:
            # While the same rows stay in the corner, the solution moves in a line with its width.
            width, (curve, drift) = loss.widths[stage[s]], curves[s]
            last = stage[s] + 1 == len(loss.widths)
            at[s] = at[s] + (width - (0.0 if last else loss.widths[stage[s] + 1])) * np.linalg.solve(curve, drift)
            stage[s], steps[s] = stage[s] + 1, 0
            if last:
                found[s] = at[s][:-1], float(at[s][-1])
                del stage[s]
    rows.unpersist()
    return found


class _MarginEstimator(StageEstimator):
    C = param("C", "weight of the losses against the penalty", TypeConverters.toFloat)

    def __init__(self, **kwargs):
        super().__init__(**kwargs)
        self._setDefault(C=1.0)

    def _fit(self, df: DataFrame):
        return self.fit_slots(df.select(vector_to_array("features").alias("x"), F.col("label").alias("y"),
                                        F.array(F.lit(1.0)).alias("slots")), 1)[0]


class PenalisedLogistic(_MarginEstimator):
    """L2-penalised logistic regression with inverse strength ``C`` on features as given."""

    def fit_slots(self, rows: DataFrame, n_slots: int) -> list["LogisticModel"]:
        return [LogisticModel(coef=w.tolist(), intercept=b)
                for w, b in fit_margins(rows, n_slots, LogLoss, self.value("C"))]


class SoftMarginLinearSVM(_MarginEstimator):
    """Linear soft-margin machine: 0.5 |w|^2 + C * sum of hinge losses."""

    def fit_slots(self, rows: DataFrame, n_slots: int) -> list["LinearMarginModel"]:
        return [LinearMarginModel(coef=w.tolist(), intercept=b)
                for w, b in fit_margins(rows, n_slots, Hinge, self.value("C"))]


class LinearMarginModel(StageModel):
    """``decision`` = w.x + b and ``prediction`` = decision > 0."""

    coef = param("coef", "weight of each feature")
    intercept = param("intercept", "intercept", TypeConverters.toFloat)

    def decider(self) -> Callable:
        """A function from an array of rows to whether each is of class 1."""
        w, b = np.array(self.value("coef")), self.value("intercept")
        return lambda x: x[:, :len(w)] @ w + b > 0

    def _decision(self):
        x = vector_to_array(F.col("features"))
        return sum((x[j] * w for j, w in enumerate(self.value("coef"))), F.lit(self.value("intercept")))

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn("decision", self._decision()).withColumn(
            "prediction", (F.col("decision") > 0).cast("double"))


class LogisticModel(LinearMarginModel):
    """``probability`` = sigmoid(w.x + b) and ``prediction`` = probability > 0.5."""

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn("probability", 1 / (1 + F.exp(-self._decision()))).withColumn(
            "prediction", (F.col("probability") > 0.5).cast("double"))


class RandomFourierSVM(_MarginEstimator):
    """Radial-kernel soft-margin machine approximated by random Fourier features.

    ``gamma`` defaults to 1 / (d * variance of all training cells).
    """

    n_components = param("n_components", "number of random features", TypeConverters.toInt)
    seed = param("seed", "random seed", TypeConverters.toInt)
    gamma = param("gamma", "kernel width (0: from the data)", TypeConverters.toFloat)

    def __init__(self, **kwargs):
        super().__init__(**kwargs)
        self._setDefault(n_components=300, seed=0, gamma=0.0)

    def fit_slots(self, rows: DataFrame, n_slots: int) -> list["RandomFourierSVMModel"]:
        d = len(rows.select("x").first()[0])
        gammas = [self.value("gamma")] * n_slots
        if not self.value("gamma"):
            cells = rows.select("slots", F.explode("x").alias("v")).agg(*[
                F.var_pop(F.when(F.col("slots")[s] == 1, F.col("v"))) for s in range(n_slots)]).first()
            gammas = [1 / (d * v) if v else 1.0 for v in cells]
        rng = np.random.default_rng(self.value("seed"))
        directions = rng.normal(size=(self.value("n_components"), d))
        offsets = rng.uniform(0.0, 2 * np.pi, size=self.value("n_components"))
        weights = [np.sqrt(2 * g) * directions for g in gammas]
        found = fit_margins(rows, n_slots, Hinge, self.value("C"), lambda x, s: fourier(x, weights[s], offsets))
        return [RandomFourierSVMModel(weights=w.tolist(), offsets=offsets.tolist(), gamma=g, coef=c.tolist(), intercept=b)
                for w, g, (c, b) in zip(weights, gammas, found)]


def fourier(x: np.ndarray, weights: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.sqrt(2.0 / len(offsets)) * np.cos(x @ weights.T + offsets)


class RandomFourierSVMModel(StageModel):
    """``decision`` = w.z(x) + b and ``prediction`` = decision > 0."""

    weights = param("weights", "random frequencies, one row per feature")
    offsets = param("offsets", "random phases")
    gamma = param("gamma", "kernel width", TypeConverters.toFloat)
    coef = param("coef", "linear weights on the random features")
    intercept = param("intercept", "intercept", TypeConverters.toFloat)

    def margins(self) -> Callable:
        w, o, c = (np.array(self.value(n)) for n in ("weights", "offsets", "coef"))
        b = self.value("intercept")
        return lambda x: fourier(x, w, o)[:, :len(c)] @ c + b

    def decider(self) -> Callable:
        """A function from an array of rows to whether each is of class 1."""
        margins = self.margins()
        return lambda x: margins(x) > 0

    def _transform(self, df: DataFrame) -> DataFrame:
        margins = self.margins()

        @F.pandas_udf(DoubleType())
        def decision(xs: pd.Series) -> pd.Series:
            return pd.Series(margins(np.stack(xs.to_numpy())) if len(xs) else [], dtype=float)

        return df.withColumn("decision", decision(vector_to_array(F.col("features")))).withColumn(
            "prediction", (F.col("decision") > 0).cast("double"))
