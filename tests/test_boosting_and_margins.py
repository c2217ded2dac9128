"""Boosting and the linear machine against small independent solutions."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from churnlens.models.boosting import GradientBoosting
from churnlens.models.linear import SoftMarginLinearSVM


def labelled(spark, x, y):
    rows = [(i, [float(v) for v in a], float(b)) for i, (a, b) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "id int, x array<double>, label double")
    return df.withColumn("features", array_to_vector(F.col("x")))


def test_one_round_starts_from_the_log_odds_and_shrinks_its_tree(spark):
    x, y = [[0], [1], [2], [3], [4], [5], [6], [7]], [0, 0, 0, 0, 0, 0, 1, 1]
    df = labelled(spark, x, y)
    model = GradientBoosting(n_estimators=1, max_depth=1).fit(df)
    got = [r[0] for r in model.transform(df).orderBy("id").select("probability").collect()]
    # Share 1/4: the clean side has gradient 1/4 and curvature 3/16 a row, the other -3/4 and 3/16.
    start = np.log(1 / 3)
    low, high = start - 0.1 * (1 / 4) / (3 / 16), start + 0.1 * (3 / 4) / (3 / 16)
    assert got == pytest.approx([1 / (1 + np.exp(-low))] * 6 + [1 / (1 + np.exp(-high))] * 2)


def test_rows_outside_a_slot_do_not_change_its_model(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(60, 2))
    y = (x[:, 0] + 0.5 * rng.normal(size=60) > 0).astype(float)
    df = labelled(spark, x, y)
    alone = GradientBoosting(n_estimators=3).fit(df.where("id < 40"))
    rows = df.select("x", F.col("label").alias("y"),
                     F.array(F.lit(1.0), (F.col("id") < 40).cast("double")).alias("slots"))
    together = GradientBoosting(n_estimators=3).fit_slots(rows, 2)[1]
    scores = [[r[0] for r in m.transform(df).orderBy("id").select("probability").collect()]
              for m in (alone, together)]
    assert scores[0] == pytest.approx(scores[1])


def dual_solution(x, y, rounds=200_000):
    """Weights of the soft-margin machine (C = 1) by pairwise steps on its dual."""
    a, k = np.zeros(len(y)), x @ x.T
    slope = -y  # derivative of the dual by y * a, up to sign
    for _ in range(rounds):
        up = ((y > 0) & (a < 1)) | ((y < 0) & (a > 0))
        down = ((y > 0) & (a > 0)) | ((y < 0) & (a < 1))
        i = np.flatnonzero(up)[np.argmin(slope[up])]
        j = np.flatnonzero(down)[np.argmax(slope[down])]
        if slope[j] - slope[i] < 1e-10:
            break
        step = (slope[j] - slope[i]) / max(k[i, i] + k[j, j] - 2 * k[i, j], 1e-12)
        step = min(step, 1 - a[i] if y[i] > 0 else a[i], a[j] if y[j] > 0 else 1 - a[j])
        a[i] += y[i] * step
        a[j] -= y[j] * step
        a = np.clip(np.where(np.abs(a - np.round(a)) < 1e-14, np.round(a), a), 0, 1)
        slope = slope + step * (k[:, i] - k[:, j])
    return (a * y) @ x, -(slope[i] + slope[j]) / 2


def test_linear_machine_matches_its_dual_solution(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(150, 4)) * [1, 0.5, 2, 0.1]
    y = np.where(x @ [1, -1, 0.5, 2] + rng.normal(size=150) > 0.8, 1.0, -1.0)
    w, b = dual_solution(x, y)
    df = labelled(spark, x, (y + 1) / 2)
    got = SoftMarginLinearSVM().fit(df).transform(df).orderBy("id").select("decision").toPandas()
    assert got["decision"].to_numpy() == pytest.approx(x @ w + b, rel=1e-3, abs=1e-4)


def test_linear_machine_answers_the_only_class(spark):
    df = labelled(spark, [[1.0], [2.0]], [1, 1])
    assert [r[0] for r in SoftMarginLinearSVM().fit(df).transform(df).select("prediction").collect()] == [1, 1]
