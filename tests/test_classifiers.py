"""Margin and Gaussian classifiers against small independent solutions."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from churnlens.models.base import churn_scores
from churnlens.models.discriminant import GaussianNaiveBayes, LinearDiscriminant, QuadraticDiscriminant
from churnlens.models.linear import PenalisedLogistic, RandomFourierSVM, SoftMarginLinearSVM


def labelled(spark, x, y):
    df = spark.createDataFrame([(i, a, int(b)) for i, (a, b) in enumerate(zip(x.tolist(), y))],
                               "id int, x array<double>, is_churn int")
    return df.withColumn("features", array_to_vector("x")).withColumn("label", F.col("is_churn").cast("double"))


def sample(seed=3, n=240):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3)) * [1, 2, 0.5] + [0, 3, -1]
    return x, (x @ [1, -0.5, 1] + rng.normal(size=n) > -2).astype(int)


def values(model, df, column):
    return np.array([r[0] for r in churn_scores(model.transform(df), column).orderBy("id").select(column).collect()])


def gaussian_posterior(x, y, at, covariance):
    score = []
    for c in (0, 1):
        s = covariance(c)
        gap = at - x[y == c].mean(axis=0)
        score.append(np.log((y == c).mean()) - 0.5 * np.linalg.slogdet(s)[1]
                     - 0.5 * np.einsum("ij,jk,ik->i", gap, np.linalg.inv(s), gap))
    return 1 / (1 + np.exp(score[0] - score[1]))


def test_gaussian_classifiers_equal_their_formulas(spark):
    x, y = sample()
    df = labelled(spark, x, y)
    scatter = [np.cov(x[y == c].T, ddof=0) * (y == c).sum() for c in (0, 1)]
    forms = {GaussianNaiveBayes: lambda c: np.diag(x[y == c].var(axis=0) + 1e-9 * x.var(axis=0).max()),
             LinearDiscriminant: lambda c: (scatter[0] + scatter[1]) / (len(y) - 2),
             QuadraticDiscriminant: lambda c: scatter[c] / ((y == c).sum() - 1)}
    for kind, covariance in forms.items():
        want = gaussian_posterior(x, y, x, covariance)
        model = kind().fit(df)
        assert values(model, df, "probability") == pytest.approx(want, rel=1e-6, abs=1e-9)
        assert (model.decider()(x) == (want > 0.5)).all()


def test_logistic_regression_reaches_the_minimum(spark):
    x, y = sample()
    df = labelled(spark, x, y)
    model = PenalisedLogistic(C=1.0).fit(df)
    w, b, p = np.array(model.value("coef")), model.value("intercept"), values(model, df, "probability")
    assert p == pytest.approx(1 / (1 + np.exp(-(x @ w + b))))
    # At the minimum the penalty's slope balances that of the losses, and the intercept is free.
    assert w + x.T @ (p - y) == pytest.approx(0, abs=1e-5)
    assert (p - y).sum() == pytest.approx(0, abs=1e-5)


def test_one_class_is_always_answered(spark):
    df = labelled(spark, np.eye(3), [1, 1, 1])
    assert values(PenalisedLogistic().fit(df), df, "probability").tolist() == [1, 1, 1]


def test_radial_machine_separates_rings(spark):
    rng = np.random.default_rng(8)
    turn, far = rng.uniform(0, 2 * np.pi, 400), np.repeat([1.0, 3.0], 200) + 0.2 * rng.normal(size=400)
    x, y = np.column_stack([far * np.cos(turn), far * np.sin(turn)]), np.repeat([0, 1], 200)
    df = labelled(spark, x, y)
    right = {kind: ((values(kind().fit(df), df, "decision") > 0) == y).mean()
             for kind in (RandomFourierSVM, SoftMarginLinearSVM)}
    assert right[RandomFourierSVM] > 0.98 > 0.8 > right[SoftMarginLinearSVM]


@pytest.mark.parametrize("kind", [PenalisedLogistic, SoftMarginLinearSVM, RandomFourierSVM, GaussianNaiveBayes,
                                  LinearDiscriminant, QuadraticDiscriminant])
def test_models_fitted_together_equal_models_fitted_alone(spark, kind):
    x, y = sample()
    df = labelled(spark, x, y)
    rows = df.select("x", F.col("label").alias("y"),
                     F.array(F.lit(1.0), (F.col("id") < 150).cast("double")).alias("slots"))
    alone, together = kind().fit(df.where("id < 150")), kind().fit_slots(rows, 2)[1]
    column = "decision" if "SVM" in kind.__name__ else "probability"
    assert values(together, df, column) == pytest.approx(values(alone, df, column), rel=1e-4, abs=1e-6)
