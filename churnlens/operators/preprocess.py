"""Cleaning, encoding and scaling stages.

Each estimator computes all the statistics of all its columns in one
aggregate (one scan, partial aggregation on every partition, a single row to
the driver) and its model applies them as one projection of built-in
expressions, so transforming stays inside whole-stage code generation.

Semantics worth knowing:

* Mode filling takes the value held by most rows, ties to the smallest.
* Mean filling makes the column DOUBLE and keeps the mean fractional; NaN counts
  as missing.  A column without any value is an error naming it.
* Capping clamps to mean +- k population standard deviations computed once;
  a missing value stays missing.
* One-hot levels are the values written as integer text and sorted as text
  ('13' before '3'); the first level is dropped; unseen or missing values give
  all-zero indicators.
* Min-max maps a constant column to 0; standard scaling centres and divides by
  the population standard deviation, a constant column also giving 0.
"""

from __future__ import annotations

from pyspark.ml.param import TypeConverters
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.operators.stages import (StageEstimator, StageModel, StageTransformer, param)

_COLS = param("cols", "input columns", TypeConverters.toListString)


def _finite(column: str):
    c = F.col(column).cast("double")
    return F.when(~F.isnan(c), c)


class ModeImputer(StageEstimator):
    """Fill NULLs with each column's most frequent value (ties to the smallest)."""

    cols = _COLS

    def _fit(self, df: DataFrame) -> "ModeImputerModel":
        cols = self.value("cols")
        row = df.agg(*[F.mode(F.col(c), True).alias(c) for c in cols]).first()
        return ModeImputerModel(cols=cols, fill_values=[row[c] for c in cols])


class ModeImputerModel(StageModel):
    cols = _COLS
    fill_values = param("fill_values", "fill value per column (NULL when none)")

    def _transform(self, df: DataFrame) -> DataFrame:
        out = {}
        for c, v in zip(self.value("cols"), self.value("fill_values")):
            if v is not None:
                out[c] = F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType))
        return df.withColumns(out) if out else df


class MeanImputer(StageEstimator):
    """Make columns DOUBLE and fill NULL or NaN with the mean of the present values."""

    cols = _COLS

    def _fit(self, df: DataFrame) -> "MeanImputerModel":
        cols = self.value("cols")
        row = df.agg(*[F.avg(_finite(c)).alias(c) for c in cols]).first()
        empty = [c for c in cols if row[c] is None]
        if empty:
            raise ValueError(f"cannot fill by mean: no value at all in column(s) {empty}")
        return MeanImputerModel(cols=cols, means=[float(row[c]) for c in cols])


class MeanImputerModel(StageModel):
    cols = _COLS
    means = param("means", "mean per column")

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: F.coalesce(_finite(c), F.lit(m))
                               for c, m in zip(self.value("cols"), self.value("means"))})


class OutlierCapper(StageEstimator):
    """Clamp columns to mean +- k population standard deviations (bounds computed once)."""

    cols = _COLS
    k = param("k", "number of standard deviations", TypeConverters.toFloat)

    def __init__(self, **kwargs):
        super().__init__(**kwargs)
        self._setDefault(k=3.0)

    def _fit(self, df: DataFrame) -> "OutlierCapperModel":
        cols, k = self.value("cols"), self.value("k")
        aggs = []
        for i, c in enumerate(cols):
            aggs += [F.avg(_finite(c)).alias(f"m{i}"), F.stddev_pop(_finite(c)).alias(f"s{i}")]
        row = df.agg(*aggs).first()
        lower, upper = [], []
        for i, c in enumerate(cols):
            m, s = row[f"m{i}"], row[f"s{i}"]
            lower.append(None if m is None else m - k * s)
            upper.append(None if m is None else m + k * s)
        return OutlierCapperModel(cols=cols, lower=lower, upper=upper)


class OutlierCapperModel(StageModel):
    cols = _COLS
    lower = param("lower", "lower bound per column")
    upper = param("upper", "upper bound per column")

    def _transform(self, df: DataFrame) -> DataFrame:
        out = {}
        for c, lo, hi in zip(self.value("cols"), self.value("lower"), self.value("upper")):
            if lo is None:
                continue
            x = F.col(c)
            out[c] = F.when(x < lo, F.lit(lo)).when(x > hi, F.lit(hi)).otherwise(x)
        return df.withColumns(out) if out else df


def level_text(column: str):
    """A categorical value written as integer text: 9 -> '9', 9.0 -> '9'."""
    return F.col(column).cast("long").cast("string")


class TextOrderOneHot(StageEstimator):
    """0/1 indicator per level of integer-coded categories, dropping the first level in text order.

    Levels are collected to the driver, so their number is bounded by
    ``max_levels`` per column; a column with more levels is an error rather
    than a silently huge schema.
    """

    cols = _COLS
    max_levels = param("max_levels", "largest number of levels per column", TypeConverters.toInt)

    def __init__(self, **kwargs):
        super().__init__(**kwargs)
        self._setDefault(max_levels=1000)

    def _fit(self, df: DataFrame) -> "TextOrderOneHotModel":
        cols, limit = self.value("cols"), self.value("max_levels")
        pairs = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column"), level_text(c).alias("level")) for c in cols
        ])).alias("p")).select("p.*").where(F.col("level").isNotNull()).distinct()
        counts = {r["column"]: r["n"] for r in pairs.groupBy("column").count()
                  .withColumnRenamed("count", "n").collect()}
        too_many = {c: n for c, n in counts.items() if n > limit}
        if too_many:
            raise ValueError(f"too many levels to encode: {too_many} (limit {limit})")
        levels = {c: [] for c in cols}
        for r in pairs.collect():
            levels[r["column"]].append(r["level"])
        return TextOrderOneHotModel(cols=cols, levels={c: sorted(v) for c, v in levels.items()})


class TextOrderOneHotModel(StageModel):
    cols = _COLS
    levels = param("levels", "sorted level texts per column")

    def indicator_names(self) -> list[str]:
        levels = self.value("levels")
        return [f"{c}_{level}" for c in self.value("cols") for level in levels[c][1:]]

    def _transform(self, df: DataFrame) -> DataFrame:
        levels = self.value("levels")
        indicators = []
        for c in self.value("cols"):
            text = level_text(c)
            for level in levels[c][1:]:
                indicators.append(F.coalesce((text == F.lit(level)).cast("int"), F.lit(0))
                                  .alias(f"{c}_{level}"))
        kept = [x for x in df.columns if x not in self.value("cols")]
        return df.select(*kept, *indicators)


_EXCLUDE = param("exclude", "when cols is unset: every column except these",
                 TypeConverters.toListString)


def resolve_cols(stage, df: DataFrame) -> list[str]:
    """The stage's explicit columns, or every column of ``df`` not excluded."""
    if stage.isDefined(stage.getParam("cols")):
        return stage.value("cols")
    exclude = set(stage.value("exclude")) if stage.isDefined(stage.getParam("exclude")) else set()
    return [c for c in df.columns if c not in exclude]


class MinMaxScaling(StageEstimator):
    """(x - min) / (max - min) as DOUBLE; a constant column becomes 0."""

    cols = _COLS
    exclude = _EXCLUDE

    def _fit(self, df: DataFrame) -> "MinMaxScalingModel":
        cols = resolve_cols(self, df)
        aggs = []
        for i, c in enumerate(cols):
            aggs += [F.min(_finite(c)).alias(f"lo{i}"), F.max(_finite(c)).alias(f"hi{i}")]
        row = df.agg(*aggs).first()
        return MinMaxScalingModel(cols=cols, mins=[row[f"lo{i}"] for i in range(len(cols))],
                                  maxs=[row[f"hi{i}"] for i in range(len(cols))])


class MinMaxScalingModel(StageModel):
    cols = _COLS
    mins = param("mins", "minimum per column")
    maxs = param("maxs", "maximum per column")

    def _transform(self, df: DataFrame) -> DataFrame:
        out = {}
        for c, lo, hi in zip(self.value("cols"), self.value("mins"), self.value("maxs")):
            x = F.col(c).cast("double")
            if lo is None or hi is None or hi == lo:
                out[c] = F.when(x.isNotNull(), F.lit(0.0))
            else:
                out[c] = (x - F.lit(lo)) / F.lit(hi - lo)
        return df.withColumns(out)


class StandardScaling(StageEstimator):
    """(x - mean) / population std as DOUBLE; a constant column becomes 0."""

    cols = _COLS
    exclude = _EXCLUDE

    def _fit(self, df: DataFrame) -> "StandardScalingModel":
        cols = resolve_cols(self, df)
        aggs = []
        for i, c in enumerate(cols):
            aggs += [F.avg(_finite(c)).alias(f"m{i}"), F.stddev_pop(_finite(c)).alias(f"s{i}")]
        row = df.agg(*aggs).first()
        return StandardScalingModel(cols=cols, means=[row[f"m{i}"] for i in range(len(cols))],
                                    stds=[row[f"s{i}"] for i in range(len(cols))])


class StandardScalingModel(StageModel):
    cols = _COLS
    means = param("means", "mean per column")
    stds = param("stds", "population standard deviation per column")

    def _transform(self, df: DataFrame) -> DataFrame:
        out = {}
        for c, m, s in zip(self.value("cols"), self.value("means"), self.value("stds")):
            x = F.col(c).cast("double")
            if m is None or not s:
                out[c] = F.when(x.isNotNull(), F.lit(0.0))
            else:
                out[c] = (x - F.lit(m)) / F.lit(s)
        return df.withColumns(out)


class DropColumns(StageTransformer):
    """Remove the named columns; names that are absent are ignored."""

    cols = _COLS

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.drop(*[c for c in self.value("cols") if c in df.columns])


class SelectColumns(StageTransformer):
    """Keep the named columns, in the given order."""

    cols = _COLS

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.select(*self.value("cols"))
