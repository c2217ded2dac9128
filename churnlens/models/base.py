"""Shared conventions of the classifiers.

Every classifier is a ``pyspark.ml`` Estimator reading a ``features`` vector
column and an ``is_churn`` label, and its model adds ``prediction`` (0/1) and
a churn score: ``probability`` for probabilistic models, ``decision`` (signed
margin) for the support vector machines.  :func:`churn_scores` normalises the
output of any of them to two plain columns.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES, LABEL = "features", "is_churn"


def with_features(df: DataFrame, array_col: str = "components") -> DataFrame:
    """Add the ``features`` vector (from an ARRAY<DOUBLE> column) and a DOUBLE label copy."""
    out = df.withColumn(FEATURES, array_to_vector(F.col(array_col)))
    if LABEL in df.columns:
        out = out.withColumn("label", F.col(LABEL).cast("double"))
    return out


def churn_scores(scored: DataFrame, score: str) -> DataFrame:
    """Replace model outputs by integer ``prediction`` and a DOUBLE ``probability``/``decision``."""
    cols = scored.columns
    if score == "probability":
        if "probability" in cols and dict(scored.dtypes)["probability"] == "vector":
            value = vector_to_array(F.col("probability"))[1]
        else:
            value = F.col("probability")
    else:
        if "decision" in cols:
            value = F.col("decision")
        else:
            value = vector_to_array(F.col("rawPrediction"))[1]
    drop = [c for c in ("probability", "rawPrediction", "decision", "features", "label",
                        "prediction") if c in cols]
    return scored.withColumn("_score", value).withColumn(
        "_pred", F.col("prediction").cast("int")).drop(*drop).withColumnRenamed(
        "_pred", "prediction").withColumnRenamed("_score", score)
