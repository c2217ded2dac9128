"""First and second moments of many columns in one distributed pass.

Covariance, correlation, PCA and the discriminant classifiers all need the
same statistics: per group, the row count, the column sums and the sums of
cross products.  They are computed by one aggregate of built-in sums about a
shift vector (the column means from an earlier pass, which keeps the sums
numerically stable), so only d + d(d+1)/2 numbers per group reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Moments:
    n: int
    sums: np.ndarray        # sum of (x - shift)
    cross: np.ndarray       # sum of (x - shift)(x - shift)'
    shift: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return self.shift + self.sums / self.n

    def scatter(self) -> np.ndarray:
        """Sum of (x - mean)(x - mean)' over the rows."""
        return self.cross - np.outer(self.sums, self.sums) / self.n

    def covariance(self, ddof: int = 1) -> np.ndarray:
        return self.scatter() / (self.n - ddof)


def column_means(df: DataFrame, features: list[Column]) -> np.ndarray:
    row = df.agg(*[F.avg(f).alias(f"m{i}") for i, f in enumerate(features)]).first()
    return np.array([row[f"m{i}"] if row[f"m{i}"] is not None else 0.0
                     for i in range(len(features))], dtype=float)


def _partial_moments(d: int, shift: np.ndarray, has_group: bool):
    """Per-partition moments with NumPy: one pass over the Arrow batches of a partition."""

    def run(batches):
        import pandas as pd

        acc: dict = {}
        for pdf in batches:
            values = pdf[[f"f{i}" for i in range(d)]].to_numpy(dtype=float) - shift
            groups = pdf["g"].to_numpy() if has_group else np.zeros(len(pdf), dtype=np.int64)
            keep = ~np.isnan(values).any(axis=1)
            values, groups = values[keep], groups[keep]
            for g in np.unique(groups):
                x = values[groups == g]
                n, s, c = acc.get(g, (0, np.zeros(d), np.zeros((d, d))))
                acc[g] = (n + len(x), s + x.sum(axis=0), c + x.T @ x)
        for g, (n, s, c) in acc.items():
            idx = np.arange(1 + d + d * d)
            vals = np.concatenate([[float(n)], s, c.ravel()])
            yield pd.DataFrame({"g": np.repeat(g, len(idx)), "idx": idx, "value": vals})

    return run


def grouped_moments(df: DataFrame, features: list[Column], group: str | None = None,
                    shift: np.ndarray | None = None) -> dict:
    """Moments of the feature expressions per value of ``group`` (or overall, key None).

    Each partition accumulates its own count, sums and cross products with
    NumPy; the partial results are summed by a keyed Spark aggregate of
    1 + d + d^2 rows per group, so the data is read once and nothing but those
    numbers leaves the executors.  Rows with a missing feature are skipped.
    """
    d = len(features)
    if shift is None:
        shift = column_means(df, features)
    shift = np.asarray(shift, dtype=float)
    cols = [f.cast("double").alias(f"f{i}") for i, f in enumerate(features)]
    if group:
        frame = df.select(F.col(group).alias("g"), *cols)
        g_type = frame.schema["g"].dataType.simpleString()
    else:
        frame = df.select(*cols)
        g_type = "bigint"
    parts = frame.mapInPandas(_partial_moments(d, shift, bool(group)),
                              f"g {g_type}, idx int, value double")
    totals = parts.groupBy("g", "idx").agg(F.sum("value").alias("value")).collect()
    acc: dict = {}
    for row in totals:
        acc.setdefault(row["g"], np.zeros(1 + d + d * d))[row["idx"]] = row["value"]
    out = {}
    for g, vec in acc.items():
        key = g if group else None
        out[key] = Moments(int(round(vec[0])), vec[1:1 + d], vec[1 + d:].reshape(d, d), shift)
    if not out and not group:
        out[None] = Moments(0, np.zeros(d), np.zeros((d, d)), shift)
    return out


def overall_moments(df: DataFrame, features: list[Column]) -> Moments:
    return grouped_moments(df, features)[None]


def combine(parts: list[Moments]) -> Moments:
    """Moments of the union of row sets that share one shift."""
    return Moments(sum(p.n for p in parts), sum(p.sums for p in parts),
                   sum(p.cross for p in parts), parts[0].shift)
