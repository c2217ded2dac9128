"""Principal component analysis with centred, sign-fixed scores.

The covariance matrix is accumulated by one distributed moments pass; its
eigen-decomposition (d x d, d being the number of selected features) runs on
the driver.  Components are ordered by decreasing variance and each is signed
so that its loading of largest magnitude is positive, which makes scores
reproducible.  Projection is a list of built-in multiply-adds producing an
``ARRAY<DOUBLE>`` column, so scoring stays in whole-stage code generation.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.param import TypeConverters
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.operators.moments import column_means, grouped_moments
from churnlens.operators.stages import StageEstimator, StageModel, param


def sign_fixed_eigen(cov: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (descending, clipped at 0) and unit eigenvectors as columns, sign-fixed."""
    values, vectors = np.linalg.eigh((cov + cov.T) / 2.0)
    order = np.argsort(-values, kind="stable")
    values, vectors = values[order], vectors[:, order]
    for k in range(vectors.shape[1]):
        idx = int(np.argmax(np.abs(vectors[:, k])))
        if vectors[idx, k] < 0:
            vectors[:, k] = -vectors[:, k]
    return np.clip(values, 0.0, None), vectors


class PrincipalComponents(StageEstimator):
    """Project columns on the leading ``k`` (or fewer, if there are fewer columns) components."""

    cols = param("cols", "input columns", TypeConverters.toListString)
    k = param("k", "number of components", TypeConverters.toInt)
    output_col = param("output_col", "array column of scores", TypeConverters.toString)
    keep = param("keep", "columns passed through", TypeConverters.toListString)

    def __init__(self, **kwargs):
        super().__init__(**kwargs)
        self._setDefault(output_col="components", keep=[])

    def _fit(self, df: DataFrame) -> "PrincipalComponentsModel":
        if self.isDefined(self.getParam("cols")):
            cols = self.value("cols")
        else:
            cols = [c for c in df.columns if c not in set(self.value("keep"))]
        feats = [F.col(c).cast("double") for c in cols]
        means = column_means(df, feats)
        mom = grouped_moments(df, feats, shift=means)[None]
        values, vectors = sign_fixed_eigen(mom.covariance(ddof=1))
        total = values.sum()
        ratios = (values / total) if total > 0 else np.zeros_like(values)
        k = min(self.value("k"), len(cols))
        return PrincipalComponentsModel(
            cols=cols, means=[float(m) for m in mom.mean], loadings=vectors[:, :k].T.tolist(),
            variances=values.tolist(), ratios=ratios.tolist(),
            output_col=self.value("output_col"), keep=self.value("keep"))


class PrincipalComponentsModel(StageModel):
    cols = param("cols", "input columns", TypeConverters.toListString)
    means = param("means", "column means")
    loadings = param("loadings", "one unit vector per kept component")
    variances = param("variances", "all eigenvalues, descending")
    ratios = param("ratios", "share of variance of every component")
    output_col = param("output_col", "array column of scores", TypeConverters.toString)
    keep = param("keep", "columns passed through", TypeConverters.toListString)

    def scores_expr(self):
        centred = [F.col(c).cast("double") - F.lit(m)
                   for c, m in zip(self.value("cols"), self.value("means"))]
        comps = []
        for vec in self.value("loadings"):
            terms = [x * F.lit(float(w)) for x, w in zip(centred, vec) if w != 0.0]
            comps.append(sum(terms[1:], terms[0]) if terms else F.lit(0.0))
        return F.array(*comps)

    def _transform(self, df: DataFrame) -> DataFrame:
        keep = [c for c in self.value("keep") if c in df.columns]
        return df.select(*keep, self.scores_expr().alias(self.value("output_col")))
