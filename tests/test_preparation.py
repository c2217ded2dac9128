"""Encoding, scaling, correlation, selection and metrics against recomputation with NumPy and pandas."""

import math

import numpy as np
import pytest
from churnlens.plans import features, modelling, reduction
from churnlens.plans.preparation import CATEGORY_COLUMNS, MINMAX_ANOVA_COLUMNS, PRUNED_COLUMNS, stored_features
from churnlens.sources.ingest import set_aside_invalid


def table(df):
    """A result as one pandas column per feature, indicators included, in a fixed row order."""
    pdf = df.toPandas()
    if "indicators" in pdf:
        for name in sorted(pdf["indicators"].iloc[0]):
            pdf[name] = [m[name] for m in pdf["indicators"]]
        pdf = pdf.drop(columns="indicators")
    return pdf.sort_values(sorted(pdf.columns), ignore_index=True)


@pytest.fixture(scope="module")
def encoded(spark, odd_dir):
    return table(reduction.one_hot_categories(spark, odd_dir))


@pytest.fixture(scope="module")
def scaled(spark, odd_dir):
    return table(reduction.minmax_scaling(spark, odd_dir))


def test_indicators_equal_the_cleaned_categories(spark, odd_dir, encoded):
    clean = reduction.clean_features(spark, odd_dir).toPandas()
    for column in CATEGORY_COLUMNS:
        counts = clean[column].astype(int).astype(str).value_counts()
        names = [f"{column}_{level}" for level in sorted(counts.index)[1:]]
        assert [c for c in encoded if c.startswith(f"{column}_")] == names
        assert encoded[names].sum().tolist() == [counts[n.rsplit("_", 1)[1]] for n in names]


def test_standard_scaling_centres_and_divides(spark, odd_dir, encoded):
    got = table(reduction.standard_scaling(spark, odd_dir)).drop(columns=["msno", "is_churn"])
    raw = encoded[got.columns].astype(float)
    spread = raw.std(ddof=0)
    want = (raw - raw.mean()) / spread.where(spread > 0, 1)
    assert np.sort(got.to_numpy(), axis=0) == pytest.approx(np.sort(want.to_numpy(), axis=0), abs=1e-6)


def test_correlations_equal_numpy(spark, odd_dir, scaled):
    x = scaled.drop(columns=["msno", "is_churn"])
    with np.errstate(invalid="ignore", divide="ignore"):
        want = np.corrcoef(x.to_numpy(float), rowvar=False)
    place = {c: i for i, c in enumerate(x)}
    rows = reduction.feature_correlations(spark, odd_dir).collect()
    assert len(rows) == len(place) ** 2
    for a, b, r in rows:
        if r is None:
            assert x[a].nunique() == 1 or x[b].nunique() == 1
        else:
            assert r == pytest.approx(want[place[a], place[b]], abs=1e-7)
    pairs = reduction.correlated_pairs(spark, odd_dir).orderBy("rank").collect()
    assert len({frozenset((p["feature_a"], p["feature_b"])) for p in pairs}) == len(pairs) == len(place) * (len(place) - 1) // 2
    strength = [p["abs_corr"] for p in pairs if p["abs_corr"] is not None]
    assert strength == sorted(strength, reverse=True)
    assert all(p["corr"] is None or abs(p["corr"]) == p["abs_corr"] for p in pairs)


def test_four_columns_are_pruned_from_both_tables(spark, odd_dir, scaled):
    pdf = reduction.prune_correlated(spark, odd_dir).toPandas()
    assert set(pdf["branch"]) == {"minmax", "standard"} and len(pdf) == 2 * len(scaled)
    left = {*pdf.columns, *pdf["indicators"].iloc[0]} - {"branch", "indicators"}
    assert left == set(scaled.columns) - set(PRUNED_COLUMNS)


def test_selection_scores_equal_their_formulas(spark, odd_dir, scaled):
    y = scaled["is_churn"].to_numpy() == 1
    chi2 = {r["feature"]: r for r in reduction.chi2_scores(spark, odd_dir).collect()}
    for name, row in chi2.items():
        x = scaled[name].to_numpy(float)
        if x.sum() == 0:
            continue
        want = sum((x[side].sum() - x.sum() * side.mean()) ** 2 / (x.sum() * side.mean()) for side in (y, ~y))
        assert row["chi2"] == pytest.approx(want, rel=1e-6, abs=1e-9)
        assert row["p_value"] == pytest.approx(math.erfc(math.sqrt(want / 2)), rel=1e-5, abs=1e-12)
    anova = {(r["branch"], r["feature"]): r for r in reduction.anova_scores(spark, odd_dir).collect()}
    for name in MINMAX_ANOVA_COLUMNS:
        x = scaled[name].to_numpy(float)
        if x.min() == x.max():
            continue
        between = sum(side.sum() * (x[side].mean() - x.mean()) ** 2 for side in (y, ~y))
        within = sum(((x[side] - x[side].mean()) ** 2).sum() for side in (y, ~y))
        # Scaling changes no F value.
        for branch in ("minmax", "standard"):
            assert anova[branch, name]["f_value"] == pytest.approx(between / within * (len(x) - 2), rel=1e-6)
    kept = {(r["branch"], r["feature"]) for r in reduction.significant_features(spark, odd_dir).collect()}
    want = {("minmax", n) for n, r in chi2.items() if r["p_value"] is not None and r["p_value"] <= 0.05}
    want |= {k for k, r in anova.items() if r["p_value"] is not None and r["p_value"] <= 0.05}
    assert kept == want


def test_matrices_are_centred_where_they_were_fitted(spark, odd_dir):
    whole = np.array(reduction.model_matrix_minmax(spark, odd_dir).toPandas()["components"].tolist())
    assert whole.mean(axis=0) == pytest.approx(0, abs=1e-9)
    pdf = reduction.model_matrix_minmax_no_leak(spark, odd_dir).toPandas()
    x = np.array(pdf["components"].tolist())
    assert x[~pdf["is_test"]].mean(axis=0) == pytest.approx(0, abs=1e-9)
    assert np.abs(x.mean(axis=0)).max() > 1e-6


def test_approximate_quartiles_are_close(spark, odd_dir):
    exact, near = (f(spark, odd_dir).toPandas().set_index("column_name")
                   for f in (reduction.feature_summary, reduction.feature_summary_approx))
    rows = stored_features(spark, odd_dir).count()
    assert exact.drop(columns=["q25", "q50", "q75"]).equals(near.loc[exact.index].drop(columns=["q25", "q50", "q75"]))
    clean = reduction.clean_features(spark, odd_dir).toPandas()
    for name in exact.index:
        values = np.sort(clean[name].to_numpy(float))
        for q in ("q25", "q50", "q75"):
            low, high = np.searchsorted(values, near.loc[name, q]), np.searchsorted(values, near.loc[name, q], "right")
            assert low - 2 <= int(q[1:]) / 100 * rows <= high + 2


def test_shuffled_columns_keep_their_values(spark):
    rows = spark.createDataFrame([(f"a{i}", i % 2, i, 10 * i) for i in range(40)], "msno string, is_churn int, x int, y int")
    got = modelling.shuffled_copies(rows, ("x", "y"), "msno").toPandas()
    for name, other, scale in (("x", "y", 10), ("y", "x", 0.1)):
        part = got[got["msno"] == name]
        assert sorted(part[name]) == sorted(r[name] for r in rows.collect())
        assert (part[name] * scale != part[other]).all() and (part["is_churn"] == part[other] / max(1, 10 * (other == "y")) % 2).all()


def test_invalid_dates_are_set_aside(spark, odd_dir, tmp_path):
    set_aside_invalid(spark, odd_dir, ("listening_logs",), str(tmp_path))
    bad = spark.read.parquet(str(tmp_path / "listening_logs"))
    assert {r[0] for r in bad.select("failed_rule").distinct().collect()} <= {"invalid_date:date", "missing_key"}
    assert bad.where("date in (0, 20170230, 20170332, 20171300)").count() == bad.where("failed_rule like 'invalid%'").count() > 0
    assert features.activity_rollup_table(spark, odd_dir).where("date = 0").isEmpty()
