"""Collinearity review and univariate significance tests against a class label.

Correlations come from one moments pass (see :mod:`churnlens.operators.moments`);
chi-squared and ANOVA scores from one ``groupBy(label)`` aggregate over all
features.  Only per-feature numbers reach the driver, which turns them into
p-values and returns small result tables.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.param import TypeConverters
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, StringType, StructField, StructType)

from churnlens.functions.distributions import chi2_sf, f_sf
from churnlens.operators.moments import overall_moments
from churnlens.operators.stages import StageEstimator, StageModel, param

CORR_SCHEMA = StructType([StructField("feature_a", StringType()),
                          StructField("feature_b", StringType()),
                          StructField("corr", DoubleType())])


def correlation_matrix(df: DataFrame, cols: list[str]) -> np.ndarray:
    """Pearson r of every pair of columns; NaN where either column is constant."""
    feats = [F.col(c).cast("double") for c in cols]
    bounds = df.agg(*[F.min(f).alias(f"lo{i}") for i, f in enumerate(feats)],
                    *[F.max(f).alias(f"hi{i}") for i, f in enumerate(feats)]).first()
    constant = np.array([bounds[f"lo{i}"] == bounds[f"hi{i}"] for i in range(len(cols))])
    cov = overall_moments(df, feats).scatter()
    sd = np.sqrt(np.clip(np.diag(cov), 0, None))
    with np.errstate(divide="ignore", invalid="ignore"):
        corr = cov / np.outer(sd, sd)
    corr = np.clip(corr, -1.0, 1.0)
    corr[constant, :] = np.nan
    corr[:, constant] = np.nan
    for i in range(len(cols)):
        if not constant[i]:
            corr[i, i] = 1.0
    return corr


def correlation_table(spark: SparkSession, cols: list[str], corr: np.ndarray) -> DataFrame:
    """Long form (feature_a, feature_b, corr) of a correlation matrix, both orders."""
    rows = [(a, b, None if math.isnan(corr[i, j]) else float(corr[i, j]))
            for i, a in enumerate(cols) for j, b in enumerate(cols)]
    return spark.createDataFrame(rows, CORR_SCHEMA)


def prune_by_threshold(cols: list[str], corr: np.ndarray, threshold: float = 0.8) -> list[tuple]:
    """(column, whether it is kept, the kept column that replaces it, their correlation), in order.

    A column goes if its absolute correlation with an earlier kept one exceeds
    the threshold; columns that go remove no others, nor do constant ones.
    """
    kept, rows = [], []
    for i, name in enumerate(cols):
        over = [j for j in kept if abs(corr[i, j]) > threshold]
        if not over:
            kept.append(i)
        rows.append((name, not over, cols[over[0]] if over else None, float(corr[i, over[0]]) if over else None))
    return rows


def correlated_pairs_table(spark: SparkSession, cols: list[str], corr: np.ndarray) -> DataFrame:
    """Each unordered pair once (later column first), strongest |r| first, ranked from 1."""
    rows = []
    for i, a in enumerate(cols):
        for j in range(i):
            r = None if math.isnan(corr[i, j]) else float(corr[i, j])
            rows.append((a, cols[j], r, None if r is None else abs(r)))
    order = {c: i for i, c in enumerate(cols)}
    rows.sort(key=lambda t: (t[3] is None, -(t[3] or 0.0), t[0], t[1]))
    del order
    schema = StructType([StructField("feature_a", StringType()),
                         StructField("feature_b", StringType()),
                         StructField("corr", DoubleType()),
                         StructField("abs_corr", DoubleType()),
                         StructField("rank", IntegerType())])
    return spark.createDataFrame([(*r, k + 1) for k, r in enumerate(rows)], schema)


def chi2_statistics(df: DataFrame, cols: list[str], label: str) -> list[tuple]:
    """(feature, chi2, p_value) per non-negative feature, from per-class feature sums."""
    sums = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"),
                                 *[F.sum(F.col(c).cast("double")).alias(f"s{i}")
                                   for i, c in enumerate(cols)]).collect()
    n = sum(r["_n"] for r in sums)
    k = len(sums)
    out = []
    for i, c in enumerate(cols):
        observed = [r[f"s{i}"] or 0.0 for r in sums]
        total = sum(observed)
        if total == 0 or k < 2:
            out.append((c, None, None))
            continue
        stat = 0.0
        for r, o in zip(sums, observed):
            expected = r["_n"] / n * total
            stat += (o - expected) ** 2 / expected
        out.append((c, stat, chi2_sf(stat, k - 1)))
    return out


def anova_statistics(df: DataFrame, cols: list[str], label: str) -> list[tuple]:
    """(feature, F, p_value) of a one-way ANOVA of each feature across classes."""
    parts = df.groupBy(label).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)],
        *[F.var_pop(F.col(c).cast("double")).alias(f"v{i}") for i, c in enumerate(cols)],
    ).collect()
    n = sum(r["_n"] for r in parts)
    k = len(parts)
    out = []
    for i, c in enumerate(cols):
        grand = sum(r["_n"] * r[f"m{i}"] for r in parts) / n
        ssb = sum(r["_n"] * (r[f"m{i}"] - grand) ** 2 for r in parts)
        ssw = sum(r["_n"] * r[f"v{i}"] for r in parts)
        if ssw == 0 or k < 2 or n <= k:
            out.append((c, None, None))
            continue
        stat = (ssb / (k - 1)) / (ssw / (n - k))
        out.append((c, stat, f_sf(stat, k - 1, n - k)))
    return out


class SignificanceSelector(StageEstimator):
    """Keep features whose test p-value is at most ``alpha``.

    Chi-squared is used for the non-negative count-like features, ANOVA for
    the others; the kept list is the chi-squared survivors in column order
    followed by the ANOVA survivors.  Keeping no feature is an error.
    """

    chi2_cols = param("chi2_cols", "features tested by chi-squared", TypeConverters.toListString)
    anova_cols = param("anova_cols", "features tested by ANOVA", TypeConverters.toListString)
    label = param("label", "class label column", TypeConverters.toString)
    alpha = param("alpha", "largest p-value kept", TypeConverters.toFloat)
    keep = param("keep", "columns passed through untouched", TypeConverters.toListString)
    rest = param("rest", "test ('chi2' or 'anova') for every other non-kept column",
                 TypeConverters.toString)

    def __init__(self, **kwargs):
        super().__init__(**kwargs)
        self._setDefault(alpha=0.05, chi2_cols=[], anova_cols=[], keep=[], rest="")

    def _fit(self, df: DataFrame) -> "SignificanceSelectorModel":
        label, alpha = self.value("label"), self.value("alpha")
        chi_cols, anova_cols = list(self.value("chi2_cols")), list(self.value("anova_cols"))
        listed = set(chi_cols) | set(anova_cols) | set(self.value("keep")) | {label}
        others = [c for c in df.columns if c not in listed]
        if self.value("rest") == "chi2":
            chi_cols = [c for c in df.columns if c in set(chi_cols) or c in set(others)]
        elif self.value("rest") == "anova":
            anova_cols = [c for c in df.columns if c in set(anova_cols) or c in set(others)]
        chi = chi2_statistics(df, chi_cols, label) if chi_cols else []
        anova = anova_statistics(df, anova_cols, label) if anova_cols else []
        scores = [("chi2", f, s, p) for f, s, p in chi] + [("anova", f, s, p) for f, s, p in anova]
        selected = [f for _, f, _, p in scores if p is not None and p <= alpha]
        if not selected:
            raise ValueError("no feature passed the significance test")
        return SignificanceSelectorModel(selected=selected, keep=self.value("keep"),
                                         scores=[list(s) for s in scores])


class SignificanceSelectorModel(StageModel):
    selected = param("selected", "kept features in order", TypeConverters.toListString)
    keep = param("keep", "columns passed through untouched", TypeConverters.toListString)
    scores = param("scores", "(test, feature, statistic, p_value) per tested feature")

    def _transform(self, df: DataFrame) -> DataFrame:
        keep = [c for c in self.value("keep") if c in df.columns]
        return df.select(*keep, *self.value("selected"))
