"""The fourteen classifiers of the churn comparison, by name, with their settings."""

from __future__ import annotations

from pyspark.sql import DataFrame

from churnlens.models.base import churn_scores
from churnlens.models.boosting import GradientBoosting, NewtonBoosting
from churnlens.models.discriminant import (GaussianNaiveBayes, LinearDiscriminant,
                                           QuadraticDiscriminant)
from churnlens.models.forest import FullTrees, RealAdaBoost
from churnlens.models.linear import PenalisedLogistic, RandomFourierSVM, SoftMarginLinearSVM
from churnlens.models.neighbors import knn_vote

MODEL_NAMES = (
    "knn", "logistic_regression", "linear_discriminant", "quadratic_discriminant",
    "decision_tree", "gaussian_nb", "linear_svm", "rbf_svm", "bagging", "adaboost",
    "gradient_boosting", "random_forest", "extra_trees", "newton_boosting",
)

# Models whose score is a signed margin rather than a probability.
MARGIN_MODELS = ("linear_svm", "rbf_svm")

# Tuned settings of the forest and of bagging.
TUNED_FOREST = dict(n_trees=100, max_depth=20, max_features=15, min_samples_split=15,
                    min_samples_leaf=5, criterion="entropy")
TUNED_BAGGING = dict(n_estimators=10, max_samples=0.8, max_features=0.8)


def score_kind(name: str) -> str:
    return "decision" if name in MARGIN_MODELS else "probability"


def estimator(name: str, n_features: int, seed: int = 0, bagging: dict | None = None):
    """A fresh estimator for model ``name`` reading ``features`` and ``label``.

    ``bagging`` holds settings of tuned bagging; without it, bagging takes all rows and features.
    """
    if name == "logistic_regression":
        return PenalisedLogistic(C=1.0)
    if name == "linear_discriminant":
        return LinearDiscriminant(label_col="label")
    if name == "quadratic_discriminant":
        return QuadraticDiscriminant(label_col="label")
    if name == "gaussian_nb":
        return GaussianNaiveBayes(label_col="label")
    if name == "decision_tree":
        return FullTrees(seed=seed)
    if name == "linear_svm":
        return SoftMarginLinearSVM(C=1.0)
    if name == "rbf_svm":
        return RandomFourierSVM(C=1.0, seed=seed)
    if name == "bagging":
        return FullTrees(seed=seed, **(bagging or dict(n_estimators=10, max_samples=1.0)))
    if name == "adaboost":
        return RealAdaBoost(n_estimators=50, learning_rate=1.0, seed=seed)
    if name == "gradient_boosting":
        return GradientBoosting(n_estimators=100, eta=0.1, max_depth=3)
    if name == "random_forest":
        return FullTrees(n_estimators=100, max_samples=1.0, split_features="sqrt", seed=seed)
    if name == "extra_trees":
        return FullTrees(n_estimators=100, split_features="sqrt", random_cuts=True, seed=seed)
    if name == "newton_boosting":
        return NewtonBoosting(n_estimators=100, eta=0.3, max_depth=6, l2=1.0)
    raise ValueError(f"unknown model {name!r}")


def tuned_forest(params: dict, seed: int = 0) -> FullTrees:
    """The forest with the settings of one grid combination."""
    return FullTrees(n_estimators=params["n_trees"], max_samples=1.0, split_features=str(params["max_features"]),
                     max_depth=params["max_depth"], min_split=params["min_samples_split"],
                     min_leaf=params["min_samples_leaf"], criterion=params["criterion"], seed=seed)


def fit_predict(name: str, train: DataFrame, test: DataFrame, n_features: int,
                seed: int = 0, bagging: dict | None = None) -> DataFrame:
    """Fit model ``name`` on ``train`` and score ``test``.

    Both frames carry ``msno``, ``is_churn``, ``components`` and (from
    :func:`churnlens.models.base.with_features`) ``features``/``label``; the
    result has the test columns plus integer ``prediction`` and the score.
    """
    if name == "knn":
        out = knn_vote(train.select("msno", "is_churn", "components"),
                       test.drop("features", "label"), k=5)
        return out
    model = estimator(name, n_features, seed, bagging).fit(train)
    return churn_scores(model.transform(test), score_kind(name))
