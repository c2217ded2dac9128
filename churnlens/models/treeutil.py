"""Tree ensembles stored as flat node arrays, scored in Arrow batches.

A tree is five parallel arrays: split feature (-1 for a leaf), threshold
(go left when x <= threshold), left child, right child and leaf value.
Scoring walks all rows of a batch down a tree at once with NumPy indexing.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


class TreeBuilder:
    """Collects the nodes of one tree while it is grown level by level."""

    def __init__(self):
        self.feature, self.threshold, self.left, self.right, self.value, self.gain = [], [], [], [], [], []

    def new_node(self) -> int:
        for arr, v in ((self.feature, -1), (self.threshold, 0.0), (self.left, -1),
                       (self.right, -1), (self.value, 0.0), (self.gain, 0.0)):
            arr.append(v)
        return len(self.feature) - 1

    def split(self, node: int, feature: int, threshold: float, gain: float = 0.0) -> tuple[int, int]:
        left, right = self.new_node(), self.new_node()
        self.feature[node], self.threshold[node] = int(feature), float(threshold)
        self.left[node], self.right[node], self.gain[node] = left, right, float(gain)
        return left, right

    def leaf(self, node: int, value: float) -> None:
        self.feature[node], self.value[node] = -1, float(value)

    def to_dict(self) -> dict:
        return {"feature": self.feature, "threshold": self.threshold, "left": self.left,
                "right": self.right, "value": self.value, "gain": self.gain}


def predict_tree(tree: dict, x: np.ndarray) -> np.ndarray:
    feature = np.asarray(tree["feature"])
    threshold = np.asarray(tree["threshold"], dtype=float)
    left, right = np.asarray(tree["left"]), np.asarray(tree["right"])
    value = np.asarray(tree["value"], dtype=float)
    idx = np.zeros(len(x), dtype=np.int64)
    rows = np.arange(len(x))
    active = feature[idx] >= 0
    while active.any():
        f = feature[idx[active]]
        go_left = x[rows[active], f] <= threshold[idx[active]]
        idx[active] = np.where(go_left, left[idx[active]], right[idx[active]])
        active = feature[idx] >= 0
    return value[idx]


def ensemble_udf(trees: list[dict], combine: str, scale: float = 1.0, base: float = 0.0):
    """A pandas UDF from a feature array to the mean ('mean') or scaled sum ('sum') of trees."""

    @F.pandas_udf(DoubleType())
    def score(xs: pd.Series) -> pd.Series:
        if len(xs) == 0:
            return pd.Series([], dtype=float)
        x = np.stack(xs.to_numpy()).astype(float)
        total = np.zeros(len(x))
        for tree in trees:
            total += predict_tree(tree, x)
        if combine == "mean":
            total /= max(len(trees), 1)
        else:
            total = base + scale * total
        return pd.Series(total)

    return score


def apply_ensemble(features: Column, trees: list[dict], combine: str, scale: float = 1.0,
                   base: float = 0.0) -> Column:
    return ensemble_udf(trees, combine, scale, base)(features)
