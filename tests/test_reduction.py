import numpy as np
import pytest

from churnlens.plans import reduction
from churnlens.plans import sql as oracle
from tests.oracle import assert_same_rows, duck

SQL_CASES = [
    ("mode_imputation", oracle.MODE_IMPUTATION_SQL),
    ("mean_imputation", oracle.MEAN_IMPUTATION_SQL),
    ("clean_features", oracle.CLEAN_FEATURES_SQL),
    ("holdout_split", oracle.HOLDOUT_SPLIT_SQL),
    ("stratified_folds", oracle.STRATIFIED_FOLDS_SQL),
    ("feature_summary", oracle.FEATURE_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_sql(spark, sf_dir, name, sql):
    assert_same_rows(getattr(reduction, name)(spark, sf_dir), duck(sf_dir, sql), rel=1e-7)


@pytest.mark.parametrize("name,sql", SQL_CASES[:3], ids=[c[0] for c in SQL_CASES[:3]])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, sql):
    assert_same_rows(getattr(reduction, name)(spark, odd_dir), duck(odd_dir, sql), rel=1e-7)


def test_minmax_laws(spark, sf_dir):
    pdf = reduction.minmax_scaling(spark, sf_dir).toPandas()
    cols = [c for c in pdf.columns if c not in ("msno", "is_churn", "indicators")]
    for c in cols:
        assert pdf[c].min() >= -1e-12 and pdf[c].max() <= 1 + 1e-12
        if pdf[c].nunique() > 1:
            assert abs(pdf[c].min()) < 1e-12 and abs(pdf[c].max() - 1) < 1e-12
    keys = {tuple(sorted(m)) for m in pdf["indicators"]}
    assert len(keys) == 1


def test_pca_matrix_laws(spark, sf_dir):
    pdf = reduction.model_matrix_standard(spark, sf_dir).toPandas()
    x = np.array(pdf["components"].tolist())
    assert np.allclose(x.mean(axis=0), 0, atol=1e-9)
    cov = np.cov(x, rowvar=False)
    off = cov - np.diag(np.diag(cov))
    assert np.abs(off).max() < 1e-8
    var = np.diag(cov)
    assert np.all(np.diff(var) <= 1e-9)


def test_explained_variance_laws(spark, sf_dir):
    pdf = reduction.pca_explained_variance(spark, sf_dir).toPandas()
    for _, g in pdf.groupby("branch"):
        g = g.sort_values("component")
        assert (g["ratio"] >= 0).all()
        assert np.all(np.diff(g["ratio"]) <= 1e-12)
        assert abs(g["cumulative"].iloc[-1] - 1.0) < 1e-9


def test_folds_are_balanced(spark, sf_dir):
    pdf = reduction.stratified_folds(spark, sf_dir).toPandas().drop_duplicates("msno")
    for _, g in pdf.groupby("is_churn"):
        sizes = g["fold"].value_counts().reindex(range(10), fill_value=0)
        assert sizes.max() - sizes.min() <= 1
