"""Fully grown trees against exact expectations, whole and split over passes."""

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from churnlens.models import forest as forest_module
from churnlens.models.boosting import NewtonBoosting
from churnlens.models.forest import entropy
from churnlens.models.forest import FullTrees, FullTreesModel, RealAdaBoost, times_drawn
from churnlens.models.treeutil import predict_tree
from churnlens.session import spread


def labelled(spark, x, y):
    rows = [(i, [float(v) for v in a], float(b)) for i, (a, b) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "id int, x array<double>, label double")
    return df.withColumn("features", array_to_vector(F.col("x")))


def scores(model, df):
    return [r[0] for r in model.transform(df).orderBy("id").select("probability").collect()]


@pytest.fixture(scope="module")
def noisy(spark):
    rng = np.random.default_rng(1)
    x = np.round(rng.normal(size=(400, 3)), 2)
    y = (x[:, 0] * x[:, 1] + 0.5 * rng.normal(size=400) > 0).astype(float)
    return x, y


@pytest.mark.parametrize("task_rows", [50_000, 110])
@pytest.mark.parametrize("random_cuts", [False, True])
def test_a_tree_separates_all_vectors_below_any_depth(spark, task_rows, random_cuts):
    # Labels alternate along one feature, so a tree of random cuts becomes deep.
    x, y = [[2.0**i, 1.0] for i in range(120)], [i % 2 for i in range(120)]
    df = labelled(spark, x, y)
    model = FullTrees(task_rows=task_rows, random_cuts=random_cuts).fit(df)
    assert scores(model, df) == y


def test_equal_vectors_share_their_churn(spark):
    df = labelled(spark, [[1], [1], [1], [1], [2]], [0, 0, 0, 1, 1])
    assert scores(FullTrees(task_rows=1).fit(df), df) == [0.25] * 4 + [1.0]


def test_the_first_cut_has_the_lowest_gini_impurity(spark):
    # Cutting feature 1 leaves one error, any cut of feature 0 at least two.
    x = [[0, 0], [3, 0], [1, 0], [4, 1], [2, 1], [5, 1]]
    model = FullTrees().fit(labelled(spark, x, [0, 0, 1, 1, 1, 1]))
    root = spark.read.parquet(model.value("nodes")).first()
    assert (root["feature"][0], root["threshold"][0]) == (1, 0.5)


@pytest.mark.parametrize("settings", [
    dict(), dict(exact_rows=30, max_bins=9), dict(random_cuts=True, split_features="sqrt"),
    dict(exact_rows=30, max_samples=1.0, split_features="2", max_depth=4, min_split=9, min_leaf=3, criterion="entropy")])
def test_passes_and_tasks_grow_the_same_trees(spark, noisy, settings):
    df = labelled(spark, *noisy)
    trees = [FullTrees(n_estimators=3, task_rows=rows, seed=4, **settings).fit(df) for rows in (10_000, 45)]
    if settings.get("exact_rows", 1000) < 45:
        # Nodes that passes split are larger than those that try every cut.
        assert scores(trees[0], df) == pytest.approx(scores(trees[1], df))
        assert trees[0].importances(3) == pytest.approx(trees[1].importances(3))
    elif settings.get("random_cuts"):
        assert scores(trees[0], df) == pytest.approx(scores(trees[1], df))
    assert len(trees[1].value("tops")[0]["feature"]) > 1 == len(trees[0].value("tops")[0]["feature"])


def test_limits_of_depth_and_size_hold(spark, noisy):
    df = labelled(spark, *noisy)
    model = FullTrees(max_depth=3, min_split=60, min_leaf=20, criterion="entropy").fit(df)
    tree = spark.read.parquet(model.value("nodes")).first()

    def walk(node, rows, depth):
        x, y = rows
        churned = float(y.sum())
        assert tree["value"][node] == pytest.approx(churned / len(y))
        if tree["feature"][node] < 0:
            return
        assert depth < 3 and len(y) >= 60
        low = x[:, tree["feature"][node]] <= tree["threshold"][node]
        assert min(low.sum(), (~low).sum()) >= 20
        parts = [entropy(np.float64(len(v)), np.float64(v.sum())) for v in (y, y[low], y[~low])]
        assert tree["gain"][node] == pytest.approx(parts[0] - parts[1] - parts[2])
        for child, part in ((tree["left"][node], low), (tree["right"][node], ~low)):
            walk(child, (x[part], y[part]), depth + 1)

    walk(0, noisy, 0)
    assert model.importances(3).sum() == pytest.approx(sum(tree["gain"]))


@pytest.mark.parametrize("task_rows", [50_000, 60])
def test_forests_learn_and_do_not_depend_on_the_layout(spark, noisy, task_rows):
    x, y = noisy
    df = labelled(spark, x, y)
    train, held = df.where("id < 300"), df.where("id >= 300")
    forest = FullTrees(n_estimators=20, max_samples=1.0, split_features="sqrt", task_rows=task_rows)
    got = scores(forest.fit(train), held)
    known = RandomForestClassifier(numTrees=20, maxDepth=20, featureSubsetStrategy="1", seed=1).fit(train)
    right = known.transform(held).where("prediction = label").count() / 100
    assert np.mean((np.array(got) > 0.5) == y[300:]) > right - 0.1
    assert scores(forest.fit(train.repartition(7, "label")), held) == pytest.approx(got)


def test_a_task_takes_as_many_vectors_as_its_memory_holds(spark, noisy, monkeypatch):
    df = labelled(spark, *noisy)
    n = df.select("x").distinct().count()
    for room, whole in ((n, True), (n - 1, False)):
        monkeypatch.setattr(forest_module, "TASK_BYTES", room * 8 * 6)
        assert (len(FullTrees().fit(df).value("tops")[0]["feature"]) == 1) == whole


def test_rows_to_score_travel_once_for_several_trees(spark, noisy, monkeypatch):
    df = labelled(spark, *noisy)
    model = FullTrees(n_estimators=100, max_samples=1.0, max_depth=3).fit(df)
    sent = []

    def seen(df, *keys):
        sent.append(sum(len(r["ids"]) // 8 for r in df.collect()) if "ids" in df.columns else 0)
        return df.repartition(8, *keys)

    monkeypatch.setattr(forest_module, "spread", seen)
    got = scores(model, df)
    assert sent[0] == 4 * df.select("x").distinct().count()
    nodes = spark.read.parquet(model.value("nodes")).collect()
    x = np.array(noisy[0])
    assert got == pytest.approx(np.mean([predict_tree(tree.asDict(), x) for tree in nodes], axis=0))


def test_models_grown_together_equal_models_grown_alone(spark, noisy):
    df = labelled(spark, *noisy)
    rows = df.select("x", F.col("label").alias("y"),
                     F.array(F.lit(1.0), (F.col("id") < 200).cast("double")).alias("slots"))
    for trees in (FullTrees(n_estimators=3, max_samples=0.8, max_features=0.8), RealAdaBoost(n_estimators=4)):
        alone = scores(trees.fit(df.where("id < 200")), df)
        both = trees.fit_slots(rows, 2).score_slots(df.withColumn("slot", F.lit(1)), "slot")
        assert [r[0] for r in both.orderBy("id").select("probability").collect()] == pytest.approx(alone)


def test_boosted_weights_follow_the_rounds(spark):
    # Three copies of one vector, one of them churned: the first round's share is 1/3 and its weights
    # make both classes weigh the same, so the second round's share is 1/2.
    df = labelled(spark, [[1], [1], [1]], [0, 0, 1])
    log_odds = (np.log(1 / 2) + np.log(1)) / 2
    assert scores(RealAdaBoost(n_estimators=2).fit(df), df) == pytest.approx([1 / (1 + np.exp(-log_odds))] * 3)


def test_many_rounds_keep_finite_weights(spark):
    df = labelled(spark, [[1], [1], [1], [2], [3]], [0, 0, 1, 1, 0])
    model = RealAdaBoost().fit(df)
    got = scores(model, df)
    assert model.value("trees") == [50]
    assert 0 < got[0] < 0.5 and got[3] > 0.99 and got[4] < 0.01


def test_boosting_ends_with_a_round_without_errors(spark):
    df = labelled(spark, [[1], [2], [3]], [0, 1, 0])
    assert RealAdaBoost().fit(df).value("trees") == [1]


def test_a_saved_model_keeps_its_trees(spark, noisy, tmp_path):
    df = labelled(spark, *noisy)
    model = FullTrees(n_estimators=2, max_samples=1.0).fit(df)
    model.save(str(tmp_path / "model"))
    assert scores(FullTreesModel.load(str(tmp_path / "model")), df) == scores(model, df)


def test_samples_hold_the_expected_number_of_copies():
    u = (np.arange(10_000) + 0.5) / 10_000
    for mean in (0.8, 30.0, 80.0, 450.0, 2000.0):
        drawn = times_drawn(np.full(10_000, mean), u)
        assert drawn.mean() == pytest.approx(mean, rel=0.01)
        assert drawn.var() == pytest.approx(mean, rel=0.02)


def test_boosting_does_not_depend_on_partitions(spark, noisy):
    df = labelled(spark, *noisy)
    both = [NewtonBoosting(n_estimators=3, materialize_every=2, partition_rows=n).fit(df) for n in (20, 20_000)]
    assert scores(both[0], df) == pytest.approx(scores(both[1], df))


def test_a_long_tail_costs_few_passes(spark):
    # Even cuts take a few vectors at a time off the end of such a feature.
    df = spark.range(25_000).select(
        "id", F.array(F.pow(F.lit(2.0), F.col("id") / 100)).alias("x"), (F.hash("id") % 2 == 0).cast("double").alias("label"))
    spark.sparkContext.setJobGroup("long tail", "one tree")
    try:
        FullTrees(max_depth=8).fit(df.withColumn("features", array_to_vector("x")))
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("long tail")) < 12
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_long_groups_seldom_share_a_task(spark):
    groups = spark.range(6000).selectExpr("cast(id % 60 as int) as model", "0 as node")
    held = spread(groups, "model", "node", groups=60).groupBy(F.spark_partition_id()).agg(F.countDistinct("model")).collect()
    assert sum(n for _, n in held) == 60 and max(n for _, n in held) <= 4
