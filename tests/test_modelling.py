import pytest

from churnlens.plans.modelling import ModelData, churn_model_persistence, fold_scores, predictions


def test_saved_and_reloaded_forest_agree_on_every_holdout_row(spark, odd_dir):
    pdf = churn_model_persistence(spark, odd_dir).toPandas()
    assert len(pdf) > 0
    # A full join: an unpaired copy of a row would show up as a NULL side.
    assert not pdf[["prediction_before", "prediction_after"]].isna().any().any()
    assert (pdf["prediction_before"] == pdf["prediction_after"]).all()


@pytest.fixture(scope="module")
def data(spark, odd_dir):
    return ModelData(spark, odd_dir)


@pytest.mark.parametrize("name", ["decision_tree", "adaboost", "extra_trees"])
def test_tree_models_score_every_holdout_row_once(data, name):
    got = predictions(data, name).toPandas()
    assert sorted(got["msno"]) == sorted(r[0] for r in data.test.select("msno").collect())
    assert got["probability"].between(0, 1).all()
    assert (got["prediction"] == (got["probability"] > 0.5)).all()


def test_folds_of_a_tree_score_every_training_row_once(data):
    scores = fold_scores(data, "decision_tree")
    assert [s[0] for s in scores] == list(range(10))
    assert sum(s[1] for s in scores) == data.train.count()
