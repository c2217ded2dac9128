"""Gaussian generative classifiers fitted from per-class moments.

Gaussian naive Bayes, linear and quadratic discriminant analysis need only,
per class, the row count, the feature means and the scatter matrix.  One
distributed moments pass (grouped by the label) provides them; the d x d
algebra runs on the driver; scoring is a projection of built-in expressions
(linear for LDA, a sum of squares of d projections for QDA and naive Bayes).
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import TypeConverters
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.operators.moments import column_means, combine, grouped_moments
from churnlens.operators.stages import StageEstimator, StageModel, param

_FEATURES = param("features_col", "vector column of features", TypeConverters.toString)
_LABEL = param("label_col", "0/1 label column", TypeConverters.toString)


def _feature_exprs(df: DataFrame, col: str, d: int | None = None) -> tuple[list[Column], int]:
    arr = vector_to_array(F.col(col))
    if d is None:
        d = len(df.select(col).first()[0])
    return [arr[i] for i in range(d)], d


def _linear(xs: list[Column], coef, intercept: float) -> Column:
    expr = F.lit(float(intercept))
    for x, w in zip(xs, coef):
        if w != 0.0:
            expr = expr + x * F.lit(float(w))
    return expr


def class_moments(rows: DataFrame, n_slots: int) -> tuple[list[dict], int]:
    """Moments of both classes in every slot; ``rows`` has x, y and a 0/1 ``slots`` array.

    Rows with the same slots are added up once, and a slot adds up its groups.
    The fold models of a cross-validation thus need no pass of their own.
    """
    d = len(rows.select("x").first()[0])
    feats = [F.col("x")[i] for i in range(d)]
    kind = F.concat_ws(",", F.col("y").cast("int").cast("string"), F.col("slots").cast("array<int>").cast("array<string>"))
    groups = grouped_moments(rows.withColumn("kind", kind), feats, "kind", column_means(rows, feats))
    slots = [{} for _ in range(n_slots)]
    for key, moments in sorted(groups.items()):
        label, *member = map(int, key.split(","))
        for s in range(n_slots):
            if member[s]:
                slots[s].setdefault(label, []).append(moments)
    return [{label: combine(parts) for label, parts in found.items()} for found in slots], d


def _posterior(score0: Column, score1: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(score0 - score1))


class _GaussianBase(StageEstimator):
    features_col = _FEATURES
    label_col = _LABEL

    def __init__(self, **kwargs):
        super().__init__(**kwargs)
        self._setDefault(features_col="features", label_col="is_churn")

    def _fit(self, df: DataFrame):
        return self.fit_slots(df.select(vector_to_array(self.value("features_col")).alias("x"),
                                        F.col(self.value("label_col")).alias("y"),
                                        F.array(F.lit(1)).alias("slots")).where("y is not null"), 1)[0]

    def fit_slots(self, rows: DataFrame, n_slots: int) -> list:
        """The models of all slots from one pass; ``rows`` has x, y and a 0/1 ``slots`` array."""
        slots, d = class_moments(rows, n_slots)
        for groups in slots:
            if sorted(groups) != [0, 1]:
                raise ValueError(f"expected classes 0 and 1, found {sorted(groups)}")
        return [self.from_moments(groups, d) for groups in slots]


class _ScoreModel(StageModel):
    """Adds ``probability`` (posterior of class 1) and ``prediction`` from two class scores."""

    features_col = _FEATURES
    d = param("d", "number of features", TypeConverters.toInt)

    def class_scores(self, xs):
        raise NotImplementedError

    def decider(self) -> Callable:
        """A function from an array of rows to whether each is of class 1."""
        raise NotImplementedError

    def _transform(self, df: DataFrame) -> DataFrame:
        xs, _ = _feature_exprs(df, self.value("features_col"), self.value("d"))
        s0, s1 = self.class_scores(xs)
        return df.withColumns({"_s0": s0, "_s1": s1}).withColumns({
            "probability": _posterior(F.col("_s0"), F.col("_s1")),
            "prediction": (F.col("_s1") > F.col("_s0")).cast("double"),
        }).drop("_s0", "_s1")


class GaussianNaiveBayes(_GaussianBase):
    """Per-class means and population variances, each variance increased by
    ``var_smoothing`` times the largest population variance of any feature over all rows."""

    var_smoothing = param("var_smoothing", "share of the largest variance added",
                          TypeConverters.toFloat)

    def __init__(self, **kwargs):
        super().__init__(**kwargs)
        self._setDefault(var_smoothing=1e-9)

    def from_moments(self, groups: dict, d: int) -> "GaussianNaiveBayesModel":
        total = combine([groups[0], groups[1]])
        eps = self.value("var_smoothing") * float(np.max(np.diag(total.scatter()) / total.n))
        n = total.n
        params = {}
        for c in (0, 1):
            g = groups[c]
            params[c] = dict(prior=g.n / n, mean=g.mean.tolist(),
                             var=(np.diag(g.scatter()) / g.n + eps).tolist())
        return GaussianNaiveBayesModel(features_col=self.value("features_col"), d=d,
                                       classes=[params[0], params[1]], epsilon=eps)


class GaussianNaiveBayesModel(_ScoreModel):
    classes = param("classes", "prior, means and variances of classes 0 and 1")
    epsilon = param("epsilon", "variance added to every feature", TypeConverters.toFloat)

    def class_scores(self, xs):
        out = []
        for p in self.value("classes"):
            const = math.log(p["prior"]) - 0.5 * sum(math.log(2 * math.pi * v) for v in p["var"])
            expr = F.lit(const)
            for x, m, v in zip(xs, p["mean"], p["var"]):
                expr = expr - F.pow(x - F.lit(m), 2) / F.lit(2 * v)
            out.append(expr)
        return out[0], out[1]

    def decider(self) -> Callable:
        parts = [(math.log(p["prior"]) - 0.5 * np.log(2 * math.pi * np.array(p["var"])).sum(), np.array(p["mean"]),
                  2 * np.array(p["var"])) for p in self.value("classes")]

        def decide(x):
            clean, churned = (const - ((x - mean) ** 2 / spread).sum(axis=1) for const, mean, spread in parts)
            return churned > clean

        return decide


class LinearDiscriminant(_GaussianBase):
    """Gaussian classes sharing one covariance (pooled scatter / (n - 2)), observed priors."""

    def from_moments(self, groups: dict, d: int) -> "LinearDiscriminantModel":
        n = groups[0].n + groups[1].n
        pooled = (groups[0].scatter() + groups[1].scatter()) / (n - 2)
        inv = np.linalg.pinv(pooled)
        coefs, intercepts = [], []
        for c in (0, 1):
            m = groups[c].mean
            coefs.append((inv @ m).tolist())
            intercepts.append(float(-0.5 * m @ inv @ m + math.log(groups[c].n / n)))
        return LinearDiscriminantModel(features_col=self.value("features_col"), d=d,
                                       coefs=coefs, intercepts=intercepts)


class LinearDiscriminantModel(_ScoreModel):
    coefs = param("coefs", "linear score coefficients per class")
    intercepts = param("intercepts", "linear score intercepts per class")

    def class_scores(self, xs):
        c, b = self.value("coefs"), self.value("intercepts")
        return _linear(xs, c[0], b[0]), _linear(xs, c[1], b[1])


    def decider(self) -> Callable:
        (c0, c1), (b0, b1) = np.array(self.value("coefs")), self.value("intercepts")
        return lambda x: x @ c1 + b1 > x @ c0 + b0


class QuadraticDiscriminant(_GaussianBase):
    """One Gaussian per class (covariance divisor class rows - 1, no regularisation).

    The inverse is a pseudo-inverse and the log-determinant sums the logs of
    eigenvalues above ``tol`` times the largest, so singular covariances work.
    """

    tol = param("tol", "relative eigenvalue cut-off", TypeConverters.toFloat)

    def __init__(self, **kwargs):
        super().__init__(**kwargs)
        self._setDefault(tol=1e-12)

    def from_moments(self, groups: dict, d: int) -> "QuadraticDiscriminantModel":
        n = groups[0].n + groups[1].n
        classes = []
        for c in (0, 1):
            g = groups[c]
            cov = g.scatter() / (g.n - 1)
            values, vectors = np.linalg.eigh((cov + cov.T) / 2)
            keep = values > self.value("tol") * max(values.max(), 0.0)
            classes.append(dict(
                const=float(math.log(g.n / n) - 0.5 * np.sum(np.log(values[keep]))),
                mean=g.mean.tolist(),
                # Rows of directions scaled by 1/sqrt(eigenvalue): |W (x - m)|^2 is the
                # Mahalanobis distance under the pseudo-inverse.
                whiten=(vectors[:, keep].T / np.sqrt(values[keep])[:, None]).tolist()))
        return QuadraticDiscriminantModel(features_col=self.value("features_col"), d=d,
                                          classes=classes)


class QuadraticDiscriminantModel(_ScoreModel):
    classes = param("classes", "constant, mean and whitening rows per class")

    def class_scores(self, xs):
        out = []
        for p in self.value("classes"):
            centred = [x - F.lit(m) for x, m in zip(xs, p["mean"])]
            expr = F.lit(p["const"])
            for row in p["whiten"]:
                proj = _linear(centred, row, 0.0)
                expr = expr - F.lit(0.5) * proj * proj
            out.append(expr)
        return out[0], out[1]

    def decider(self) -> Callable:
        parts = [(p["const"], np.array(p["mean"]), np.array(p["whiten"])) for p in self.value("classes")]

        def decide(x):
            clean, churned = (const - 0.5 * (((x - mean) @ whiten.T) ** 2).sum(axis=1) for const, mean, whiten in parts)
            return churned > clean

        return decide
