"""Training, comparing, tuning, evaluating and applying the churn classifiers.

Training rows are the model-matrix rows of accounts outside the hash-based
hold-out set; folds come from the stratified fold assignment.  Every model is
seeded.  Cross-validation submits the fold fits from a small driver thread
pool, so independent Spark jobs share the cluster instead of running one
after another.
"""

from __future__ import annotations

import math
import os
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate
from statistics import mean, pstdev

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType)

from churnlens.models.base import churn_scores, with_features
from churnlens.models.forest import FullTrees, FullTreesModel
from churnlens.models.neighbors import approx_neighbours, knn_vote
from churnlens.models.registry import (MODEL_NAMES, TUNED_BAGGING, TUNED_FOREST, estimator, fit_predict, score_kind,
                                       tuned_forest)
from churnlens.operators.metrics import classification_metrics, confusion_counts, f1_from_counts, with_ratios
from churnlens.plans.features import FEATURE_COLUMNS, LABELLED_SOURCES, scoring_inputs
from churnlens.plans.preparation import KEY, LABEL, folds_of, stored_branch, stored_features, with_split
from churnlens.session import stored_once, work_dir
from churnlens.sources.readers import source_path

SEED = 0
FOLDS = 10
PARALLEL_FITS = 4


class ModelData:
    """Model matrix of one branch split into training and hold-out rows (cached)."""

    def __init__(self, spark: SparkSession, base_dir: str, branch: str = "minmax"):
        matrix = spark.read.parquet(os.path.join(stored_branch(spark, base_dir, branch), "matrix"))
        rows = self._rows = with_features(with_split(matrix)).cache()
        self.branch = branch
        self.train = rows.where(~F.col("is_test")).drop("is_test")
        self.test = rows.where(F.col("is_test")).drop("is_test")
        first = matrix.select("components").first()
        self.n_features = len(first[0]) if first else 0
        self._folds = None

    def folds(self) -> DataFrame:
        if self._folds is None:
            self._folds = folds_of(self.train, FOLDS).cache()
        return self._folds

    def release(self) -> None:
        """Give back the memory of the cached rows."""
        for cached in (self._folds, self._rows):
            if cached is not None:
                cached.unpersist()
        self._folds = None


def predictions(data: ModelData, name: str, seed: int = SEED) -> DataFrame:
    out = fit_predict(name, data.train, data.test, data.n_features, seed)
    return out.select(KEY, LABEL, "prediction", score_kind(name))


def _prediction_query(name: str):
    def query(spark: SparkSession, base_dir: str) -> DataFrame:
        return predictions(ModelData(spark, base_dir), name)
    query.__name__ = f"{name}_predictions"
    query.__doc__ = f"Hold-out churn predictions of the {name.replace('_', ' ')} classifier."
    return query


knn_churn_predictions = _prediction_query("knn")
logistic_churn_predictions = _prediction_query("logistic_regression")
lda_churn_predictions = _prediction_query("linear_discriminant")
qda_churn_predictions = _prediction_query("quadratic_discriminant")
gaussian_nb_churn_predictions = _prediction_query("gaussian_nb")
linear_svm_churn_predictions = _prediction_query("linear_svm")
rbf_svm_churn_predictions = _prediction_query("rbf_svm")
decision_tree_churn_predictions = _prediction_query("decision_tree")
adaboost_churn_predictions = _prediction_query("adaboost")
gradient_boosting_churn_predictions = _prediction_query("gradient_boosting")
random_forest_churn_predictions = _prediction_query("random_forest")
extra_trees_churn_predictions = _prediction_query("extra_trees")
newton_boosting_churn_predictions = _prediction_query("newton_boosting")


def knn_approx_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five approximate nearest training accounts of every hold-out account.

    Random-projection hashing on the model matrix limits each account's
    comparisons to the training rows that share one of its buckets, which
    trades some recall for work that stays proportional to the bucket size.
    """
    data = ModelData(spark, base_dir)
    return approx_neighbours(data.train.select(KEY, LABEL, "components"),
                             data.test.select(KEY, "components"), k=5, seed=SEED)


def bagging_churn_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hold-out predictions of bagged full-depth trees tuned to 80% of rows and features."""
    data = ModelData(spark, base_dir)
    out = fit_predict("bagging", data.train, data.test, data.n_features, SEED,
                      bagging=TUNED_BAGGING)
    return out.select(KEY, LABEL, "prediction", "probability")


# ---------------------------------------------------------------------------
# Cross-validation
# ---------------------------------------------------------------------------

def _held_out_scores(scored: DataFrame) -> list[tuple[int, int, float]]:
    """(fold, rows scored, F1 of class 1) of every fold, from held-out predictions."""
    counts = {c["fold"]: c for c in confusion_counts(scored, by=["fold"]).collect()}
    out = []
    for f in range(FOLDS):
        tp, fp, fn, tn = (counts[f][c] if f in counts else 0 for c in ("tp", "fp", "fn", "tn"))
        out.append((f, tp + fp + fn + tn, f1_from_counts(tp, fp, fn)))
    return out


def _decisions(folded: DataFrame, models: list) -> DataFrame:
    """Label and prediction of every row by the model of its own fold, in one pass."""
    deciders = [m.decider() for m in models]

    def run(batches):
        for pdf in batches:
            for f, part in pdf.groupby("fold"):
                yield part[["fold", LABEL]].assign(
                    prediction=deciders[f](np.stack(part["components"].to_numpy())).astype(int))

    return folded.select("fold", LABEL, "components").mapInPandas(run, f"fold int, {LABEL} int, prediction int")


def fold_scores(data: ModelData, name: str, model=None) -> list[tuple[int, int, float]]:
    """(fold, rows scored, F1 of class 1) for every fold, of a named model or of a given estimator.

    The models of all folds are fitted together: each pass over the rows serves
    those of every fold that trains on them.
    """
    folded = data.folds()
    if name == "knn":
        return _held_out_scores(knn_vote(folded, folded, k=5, group="fold"))
    slots = F.array(*[(F.col("fold") != f).cast("double") for f in range(FOLDS)])
    grown = (model or estimator(name, data.n_features, SEED)).fit_slots(
        folded.select(vector_to_array("features").alias("x"), F.col("label").alias("y"), slots.alias("slots")), FOLDS)
    if isinstance(grown, FullTreesModel):
        return _held_out_scores(churn_scores(grown.score_slots(folded, "fold"), "probability"))
    return _held_out_scores(_decisions(folded, grown))


def gaussian_nb_cross_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten-fold cross-validated churn F1 of Gaussian naive Bayes on the min-max matrix."""
    scores = fold_scores(ModelData(spark, base_dir), "gaussian_nb")
    schema = StructType([StructField("fold", IntegerType()), StructField("rows", LongType()),
                         StructField("f1", DoubleType())])
    return spark.createDataFrame(scores, schema)


def churn_model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and spread of ten-fold churn F1 of the fourteen classifiers on both matrices.

    The ten fold scores behind every row are written beside the result.
    Several models are fitted at a time, as the jobs of one rarely fill a cluster.
    """
    branches = [ModelData(spark, base_dir, branch) for branch in ("minmax", "standard")]
    runs = [(data, name) for name in reversed(MODEL_NAMES) for data in branches]
    for data in branches:
        data.folds().count()
    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        scores = list(pool.map(lambda run: fold_scores(*run), runs))
    for data in branches:
        data.release()
    rows = [(data.branch, name, float(mean(s[2] for s in found)), float(pstdev(s[2] for s in found)))
            for (data, name), found in zip(runs, scores)]
    detail = [(data.branch, name, *s) for (data, name), found in zip(runs, scores) for s in found]
    detail_schema = StructType([StructField("branch", StringType()),
                                StructField("model", StringType()),
                                StructField("fold", IntegerType()),
                                StructField("rows", LongType()), StructField("f1", DoubleType())])
    (spark.createDataFrame(detail, detail_schema).write.mode("overwrite")
     .parquet(work_dir(spark, "model_comparison_folds")))
    schema = StructType([StructField("branch", StringType()), StructField("model", StringType()),
                         StructField("mean_f1", DoubleType()),
                         StructField("std_f1", DoubleType())])
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------------------
# Tuning, evaluation, importance, scoring and persistence
# ---------------------------------------------------------------------------

FOREST_GRID = [dict(TUNED_FOREST)]
BAGGING_GRID = [dict(TUNED_BAGGING)]


def tuned(spark: SparkSession, base_dir: str, name: str, renew: bool = False) -> str:
    """Folder with the ``settings`` that a grid search chose and the ``model`` refitted on all training rows.

    The search runs once for given sources; everything that needs the tuned
    model loads it from here.  Ties go to the first combination of the grid.
    """
    grid, make = {"random_forest": (FOREST_GRID, tuned_forest),
                  "bagging": (BAGGING_GRID, lambda params, seed: FullTrees(seed=seed, **params))}[name]

    def build(path: str) -> None:
        data = ModelData(spark, base_dir)
        scores = [mean(s[2] for s in fold_scores(data, name, make(params, SEED))) for params in grid]
        best = scores.index(max(scores))
        make(grid[best], SEED).fit(data.train).write().save(os.path.join(path, "model"))
        row = {"model": name, **grid[best], "best_mean_f1": float(scores[best])}
        spark.createDataFrame([row]).write.parquet(os.path.join(path, "settings"))

    return stored_once(spark, f"tuned-{name}", [source_path(base_dir, s) for s in LABELLED_SOURCES], build, renew)


def churn_model_tuning(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cross-validated grid search of the random forest on the min-max matrix; best row."""
    settings = spark.read.parquet(os.path.join(tuned(spark, base_dir, "random_forest", renew=True), "settings"))
    return settings.select("model", *[F.col(c).cast("int") for c in (
        "max_depth", "max_features", "min_samples_split", "min_samples_leaf")], "criterion", "best_mean_f1")


def bagging_model_tuning(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cross-validated grid search of bagged trees on the min-max matrix; best row."""
    settings = spark.read.parquet(os.path.join(tuned(spark, base_dir, "bagging", renew=True), "settings"))
    return settings.select("model", F.col("n_estimators").cast("int"), "max_samples", "max_features", "best_mean_f1")


def model_settings_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cross-validated churn F1 of several settings of the two best models, to choose settings on evidence.

    ``is_best`` marks each model's highest mean, of equals the smaller settings.
    """
    data = ModelData(spark, base_dir)
    data.folds().count()
    runs = [("random_forest", (leaf, split), tuned_forest(
        {**TUNED_FOREST, "min_samples_leaf": leaf, "min_samples_split": split}, SEED))
        for leaf in (5, 15) for split in (5, 15)]
    runs += [("bagging", (samples, features), FullTrees(
        seed=SEED, **{**TUNED_BAGGING, "max_samples": samples, "max_features": features}))
        for samples in (0.8, 1.0) for features in (0.8, 1.0)]
    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        scores = list(pool.map(lambda run: [s[2] for s in fold_scores(data, run[0], run[2])], runs))
    data.release()
    best = {name: max(mean(f) for (n, _, _), f in zip(runs, scores) if n == name) for name in ("random_forest", "bagging")}
    rows = []
    for (name, settings, _), found in zip(runs, scores):
        is_best = mean(found) == best[name]
        if is_best:
            best[name] = None  # settings are in rising order, so the first one wins
        own = (*settings, None, None) if name == "random_forest" else (None, None, *settings)
        rows.append((name, *own, float(mean(found)), float(pstdev(found)), is_best))
    return spark.createDataFrame(rows, "model string, min_samples_leaf int, min_samples_split int, max_samples double, "
                                       "max_features double, mean_f1 double, std_f1 double, is_best boolean")


def stored_scorer(spark: SparkSession, base_dir: str) -> tuple[PipelineModel, FullTreesModel]:
    """The stored preparation chain and tuned forest."""
    return (PipelineModel.load(os.path.join(stored_branch(spark, base_dir, "minmax"), "chain")),
            FullTreesModel.load(os.path.join(tuned(spark, base_dir, "random_forest"), "model")))


def churn_holdout_evaluation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hold-out accuracy, precision, recall and churn F1 of the tuned forest."""
    forest = stored_scorer(spark, base_dir)[1]
    scored = churn_scores(forest.transform(ModelData(spark, base_dir).test), "probability").select(
        KEY, LABEL, "prediction", "probability")
    path = work_dir(spark, "holdout_predictions")
    scored.write.mode("overwrite").parquet(path)
    return classification_metrics(spark.read.parquet(path), "random_forest")


def churn_feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each principal component in the impurity that a tuned forest removes."""
    data = ModelData(spark, base_dir)
    found = tuned_forest(TUNED_FOREST, SEED).fit(data.train).importances(data.n_features)
    rows = [(f"pc_{i + 1}", float(v)) for i, v in enumerate(found / (found.sum() or 1.0))]
    return spark.createDataFrame(rows, "feature string, importance double")


def shuffled_copies(rows: DataFrame, columns: tuple[str, ...], tag: str) -> DataFrame:
    """One copy of all rows per column, named in ``tag``, in which that column's values are permuted.

    All rows stand in one random order, which follows from their contents; in
    the copy of column i, a row takes the value of the row i + 1 shares of the
    table further on.  Places are counted in buckets, so no task sees all rows.
    """
    order = F.xxhash64(F.lit("order"), *sorted(rows.columns))
    hashed = rows.withColumn("_h", order).withColumn("_b", F.shiftrightunsigned("_h", 54))
    sizes = sorted(hashed.groupBy("_b").count().collect())
    ends = list(accumulate(size for _, size in sizes))
    starts = rows.sparkSession.createDataFrame([(b, end - size) for (b, size), end in zip(sizes, ends)], "_b long, _start long")
    placed = (hashed.withColumn("_at", F.row_number().over(Window.partitionBy("_b").orderBy("_h")) - 1)
              .join(F.broadcast(starts), "_b").withColumn("_at", F.col("_start") + F.col("_at")).drop("_h", "_b", "_start"))
    n = ends[-1] if ends else 0
    steps = F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.lit(max(1, (i + 1) * n // (len(columns) + 1))).alias("s"))
                                for i, c in enumerate(columns)]))
    given = placed.select(F.col("_at").alias("_from"), *[F.col(c).alias(f"_{c}") for c in columns])
    copies = (placed.withColumn("_step", steps)
              .withColumn("_from", ((F.col("_at") + F.col("_step.s")) % max(n, 1))).join(given, "_from"))
    return copies.select(F.col("_step.c").alias(tag), *[c for c in rows.columns if c not in (tag, *columns)], *[
        F.when(F.col("_step.c") == c, F.col(f"_{c}")).otherwise(F.col(c)).alias(c) for c in columns])


def churn_driver_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much the tuned forest relies on each account feature.

    The hold-out rows are scored again with the values of one feature shuffled
    among them; the loss of churn F1 ranks the feature.
    """
    base = churn_holdout_evaluation(spark, base_dir).first()["f1"]
    # The copies are named in the key column, which the chain passes on.
    copies = shuffled_copies(_holdout_features(spark, base_dir), FEATURE_COLUMNS, KEY)
    scored = score_accounts(*stored_scorer(spark, base_dir), copies)
    shuffled = with_ratios(confusion_counts(scored, by=[KEY])).select(F.col(KEY).alias("feature"), "f1")
    drop = F.lit(base) - F.col("f1")
    place = F.row_number().over(Window.orderBy(drop.desc(), "feature"))  # over one row per feature
    return shuffled.select("feature", F.lit(base).alias("base_f1"), F.col("f1").alias("shuffled_f1"),
                           drop.alias("f1_drop"), place.alias("position"))


def holdout_metrics_gaussian_nb(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hold-out metrics and confusion counts of Gaussian naive Bayes."""
    return classification_metrics(gaussian_nb_churn_predictions(spark, base_dir), "gaussian_nb")


def holdout_metrics_by_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hold-out metrics of every classifier on the min-max matrix, side by side."""
    data = ModelData(spark, base_dir)

    def one(name):
        kw = {"bagging": TUNED_BAGGING} if name == "bagging" else {}
        scored = fit_predict(name, data.train, data.test, data.n_features, SEED, **kw)
        return classification_metrics(scored, name).first()

    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        rows = list(pool.map(one, MODEL_NAMES))
    schema = StructType([StructField("model", StringType()), StructField("accuracy", DoubleType()),
                         StructField("precision", DoubleType()),
                         StructField("recall", DoubleType()), StructField("f1", DoubleType()),
                         StructField("tp", LongType()), StructField("fp", LongType()),
                         StructField("fn", LongType()), StructField("tn", LongType())])
    return spark.createDataFrame([tuple(r) for r in rows], schema)


def score_accounts(chain: PipelineModel, forest, rows: DataFrame) -> DataFrame:
    """Prepare rows with a stored chain and score them with a stored forest."""
    if LABEL not in rows.columns:
        rows = rows.withColumn(LABEL, F.lit(None).cast("int"))
    matrix = with_features(chain.transform(rows))
    return churn_scores(forest.transform(matrix), "probability")


def churn_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churn probabilities of the accounts awaiting a score, from the stored chain, anchor and forest."""
    scored = score_accounts(*stored_scorer(spark, base_dir), scoring_inputs(spark, base_dir))
    path = work_dir(spark, "scores")
    scored.select(KEY, "probability", "prediction").write.parquet(path)
    return spark.read.parquet(path)


def _holdout_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hold-out rows of the feature table."""
    feats = stored_features(spark, base_dir)
    return with_split(feats).where(F.col("is_test")).drop("is_test")


def _row_identity() -> Column:
    """A content hash of a prepared row: its principal components are a fixed function of the
    feature row, so the same row gets the same hash under the saved and the reloaded chain."""
    return F.xxhash64(F.col("components"))


def _paired(df: DataFrame, prediction: str) -> DataFrame:
    """Number identical rows of one account so that copies pair up one to one."""
    w = Window.partitionBy(KEY, "_row").orderBy(prediction)
    return df.withColumn("_copy", F.row_number().over(w))


def churn_model_persistence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save chain and tuned forest, reload them in a new session, compare hold-out predictions."""
    chain, forest = stored_scorer(spark, base_dir)
    base = work_dir(spark, "churn_model")
    chain.write().save(os.path.join(base, "chain"))
    forest.write().save(os.path.join(base, "forest"))
    before = score_accounts(chain, forest, _holdout_features(spark, base_dir))
    before = before.select(KEY, LABEL, _row_identity().alias("_row"),
                           F.col("prediction").alias("prediction_before"))
    before_path = os.path.join(base, "before")
    before.write.mode("overwrite").parquet(before_path)

    fresh = spark.newSession()
    chain = PipelineModel.read().session(fresh).load(os.path.join(base, "chain"))
    forest = FullTreesModel.read().session(fresh).load(os.path.join(base, "forest"))
    after = score_accounts(chain, forest, _holdout_features(fresh, base_dir))
    after = after.select(KEY, _row_identity().alias("_row"),
                         F.col("prediction").alias("prediction_after"))
    left = _paired(fresh.read.parquet(before_path), "prediction_before")
    right = _paired(after, "prediction_after")
    return (left.join(right, [KEY, "_row", "_copy"], "full")
            .select(KEY, LABEL, "prediction_before", "prediction_after"))
