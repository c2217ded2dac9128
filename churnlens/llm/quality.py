"""Quality rules: statistics of a text, judged by gradient-boosted trees.

The statistics are exact counts over the whole text, computed with numpy on
the joined bytes of many documents at once.  The trees are grown on a bounded
labelled sample and flattened into node arrays, so scoring is a few array
look-ups per tree for a whole batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from churnlens.llm.batches import labelled_texts, schema_with, text_bytes, text_slices

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
SYMBOL = np.zeros(256, bool)
SYMBOL[list(b"#*$%&|<>")] = True
BASE = np.uint64(0x9E3779B97F4A7C15)
BYTE_CODES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Features of the trees, each with the direction in which quality may move as it grows (0: either).
FEATURES = {"n_words": 0, "mean_word_chars": 0, "symbols_per_word": -1, "dup_line_share": -1,
            "repeat_word_share": -1, "distinct_word_share": 1, "upper_share": -1, "digit_share": 0,
            "exclamation_share": -1, "words_per_line": 0}


def _powers(n: int) -> np.ndarray:
    powers = np.full(n + 1, BASE, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers, out=powers)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key whether it occurs elsewhere, and whether it occurred before."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    again, before = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    before[order[1:]] = same
    again[order[1:]] = same
    again[order[:-1]] |= same
    return again, before


def text_statistics(column: pa.Array, window: int = 8) -> dict[str, np.ndarray]:
    """Counts for every text of a column; a null text counts as empty.

    Words are runs of bytes other than ASCII white space.  Equality of words,
    lines and windows is decided by 64-bit hashes within one document.
    """
    data, offsets = text_bytes(column)
    n_docs, size = len(offsets) - 1, len(data)

    def per_doc(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[edges])

    inside = ~SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    borders = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < size)]
    first[borders] = inside[borders]
    last[borders - 1] = inside[borders - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    words = np.searchsorted(starts, offsets)  # where each document's words begin
    owner = np.repeat(np.arange(n_docs), np.diff(words))

    powers = _powers(size)
    running = np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTE_CODES[data] * powers[:-1], dtype=np.uint64)))

    def hashes(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return _mixed((running[b] - running[a]) * powers[size - a] + (b - a).astype(np.uint64))

    document = _mixed(np.arange(1, n_docs + 1).astype(np.uint64))
    word = hashes(starts, ends)
    n = len(starts)
    repeated = np.zeros(n + 1, np.int64)
    if n >= window:
        rolled = np.zeros(n - window + 1, np.uint64)
        for k in range(window):
            rolled = rolled * BASE + word[k:n - window + 1 + k]
        whole = np.flatnonzero(owner[:n - window + 1] == owner[window - 1:])
        again, _ = _repeats(_mixed(rolled[whole]) ^ document[owner[whole]])
        found = whole[again]
        repeated[found] += 1
        np.subtract.at(repeated, found + window, 1)
    _, word_before = _repeats(word ^ document[owner])

    breaks = np.flatnonzero(data == 10)
    line_starts = np.union1d(offsets[:-1], breaks + 1)
    line_starts = line_starts[line_starts < size]
    nexts = np.append(line_starts[1:], size)
    line_ends = nexts - (data[nexts - 1] == 10) if size else nexts
    written = np.concatenate(([0], np.cumsum(inside)))
    written = written[line_ends] > written[line_starts] if size else np.zeros(0, bool)
    line_starts, line_ends = line_starts[written], line_ends[written]
    line_owner = np.searchsorted(offsets, line_starts, side="right") - 1
    _, line_before = _repeats(hashes(line_starts, line_ends) ^ document[line_owner])

    n_words = np.diff(words)
    counts = {"n_words": n_words, "word_chars": per_doc(inside & ((data & 0xC0) != 0x80), offsets),
              "n_symbols": per_doc(SYMBOL[data], offsets),
              "n_dup_lines": np.bincount(line_owner[line_before], minlength=n_docs),
              "n_repeat_words": per_doc(np.cumsum(repeated[:n]) > 0, words)}
    some, lines = np.maximum(n_words, 1), np.maximum(np.bincount(line_owner, minlength=n_docs), 1)
    chars = np.maximum(counts["word_chars"], 1)
    counts |= {"mean_word_chars": counts["word_chars"] / some, "symbols_per_word": counts["n_symbols"] / some,
               "dup_line_share": counts["n_dup_lines"] / lines, "repeat_word_share": counts["n_repeat_words"] / some,
               "distinct_word_share": 1 - np.bincount(owner[word_before], minlength=n_docs) / some,
               "upper_share": per_doc((data >= 65) & (data <= 90), offsets) / chars,
               "digit_share": per_doc((data >= 48) & (data <= 57), offsets) / chars,
               "exclamation_share": per_doc(data == 33, offsets) / chars, "words_per_line": n_words / lines}
    return counts


@dataclass
class Trees:
    """A boosted ensemble as node arrays of shape (trees, nodes); children follow from the place."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    start: float
    depth: int

    def probability(self, x: np.ndarray) -> np.ndarray:
        score, rows = np.full(len(x), self.start), np.arange(len(x))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            score += value[node]
        return 1 / (1 + np.exp(-score))


def fit_trees(x: np.ndarray, y: np.ndarray, directions: list[int], n_trees: int = 60, depth: int = 3,
              rate: float = 0.2, bins: int = 64, leaf_weight: float = 2.0,
              weights: np.ndarray | None = None) -> Trees:
    """Newton boosting on log loss with quantile bins.

    ``directions`` constrains a feature: with 1 the score never falls as the
    feature grows, with -1 it never rises.  Splits that break this are not
    taken, and the values below a constrained split stay on their side of its
    middle.  With one class only, every tree is flat.  Rows count by their
    ``weights``, by default equally.
    """
    cuts = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, bins + 1)[1:-1])) for j in range(x.shape[1])]
    binned = np.stack([np.searchsorted(c, x[:, j], side="left") for j, c in enumerate(cuts)], 1)
    weights = np.ones(len(y)) if weights is None else weights
    share = min(max(np.average(y, weights=weights), 1e-3), 1 - 1e-3)
    score = np.full(len(y), np.log(share / (1 - share)))
    start, nodes = float(score[0]), 2 ** (depth + 1) - 1
    feature = np.zeros((n_trees, nodes), np.int64)
    threshold, value = np.full((n_trees, nodes), np.inf), np.zeros((n_trees, nodes))
    for tree in range(n_trees):
        p = 1 / (1 + np.exp(-score))
        slope, curve = weights * (y - p), weights * p * (1 - p)
        place = np.zeros(len(y), np.int64)
        bounds = {0: (-np.inf, np.inf)}
        for node in range(nodes):
            low, high = bounds[node]
            own = np.flatnonzero(place == node)
            g, h = slope[own].sum(), curve[own].sum()
            value[tree, node] = np.clip(g / (h + leaf_weight), low, high)
            if 2 * node + 2 >= nodes:
                continue
            best = (1e-6, None)
            for j, cut in enumerate(cuts):
                if not len(cut) or not len(own):
                    continue
                left_g = np.cumsum(np.bincount(binned[own, j], slope[own], len(cut) + 1))[:-1]
                left_h = np.cumsum(np.bincount(binned[own, j], curve[own], len(cut) + 1))[:-1]
                left = np.clip(left_g / (left_h + leaf_weight), low, high)
                right = np.clip((g - left_g) / (h - left_h + leaf_weight), low, high)
                gain = (left_g * left - 0.5 * (left_h + leaf_weight) * left**2
                        + (g - left_g) * right - 0.5 * (h - left_h + leaf_weight) * right**2
                        - g * value[tree, node] + 0.5 * (h + leaf_weight) * value[tree, node]**2)
                gain[(left_h < 1) | (h - left_h < 1) | (directions[j] * (right - left) < 0)] = -1
                k = int(np.argmax(gain))
                if gain[k] > best[0]:
                    best = (gain[k], (j, k, (left[k] + right[k]) / 2))
            bounds[2 * node + 1] = bounds[2 * node + 2] = (low, high)
            if best[1]:
                j, k, middle = best[1]
                feature[tree, node], threshold[tree, node] = j, cuts[j][k]
                if directions[j]:
                    bounds[2 * node + (1 if directions[j] > 0 else 2)] = (low, middle)
                    bounds[2 * node + (2 if directions[j] > 0 else 1)] = (middle, high)
                place[own] = 2 * node + 1 + (binned[own, j] > k)
            else:
                place[own] = 2 * node + 1
        value[tree] *= rate
        score += value[tree, place]
    return Trees(feature, threshold, value, start, depth)


def features(counts: dict[str, np.ndarray]) -> np.ndarray:
    return np.stack([np.asarray(counts[name], float) for name in FEATURES], 1)


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = 2000, max_chars: int = 20_000) -> Trees:
    """Fit the trees on ``labels.quality``, on at most ``per_class`` texts of each class up to ``max_chars``.

    The sample may be balanced; weights restore the share of good texts among
    all labels.  Without a labelled text the trees call every text good.
    Texts are counted in tasks, so only their features reach the driver.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([pa.array(list(features(text_statistics(part["text"])))), part["label"]], ["x", "label"])

    sample = labelled_texts(docs, labels, "quality", per_class, max_chars)
    rows = sample.mapInArrow(measure, "x array<double>, label int").collect()
    x = np.array([r["x"] for r in rows]) if rows else features(text_statistics(pa.array([""])))
    y = np.array([float(r["label"]) for r in rows] or [1.0])
    shares = dict(labels.where("quality is not null").groupBy(F.col("quality").cast("int")).count().collect())
    weights = np.where(y > 0, shares.get(1, 1) / max(y.sum(), 1), shares.get(0, 1) / max((1 - y).sum(), 1))
    return fit_trees(x, y, list(FEATURES.values()), weights=weights * len(y) / weights.sum())


def judge_quality(docs: DataFrame, trees: Trees, threshold: float = 0.5, min_words: int = 20,
                  max_repeat_percent: int = 30) -> DataFrame:
    """Every document's columns with its counts, ``base_failed``, ``quality`` and ``kept``.

    A text under ``min_words`` words, or with more than ``max_repeat_percent``
    per cent of its words in repeated windows, fails the base rules.  Others
    are kept if the trees give them at least ``threshold``.  Null texts have no
    words.  Columns of the input that share a name with a result are replaced.
    """
    added = [*COUNTS, "base_failed", "quality", "kept"]
    docs = docs.drop(*added)
    model = docs.sparkSession.sparkContext.broadcast(trees)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            counts = text_statistics(part["text"])
            quality = model.value.probability(features(counts))
            failed = ((counts["n_words"] < min_words)
                      | (100 * counts["n_repeat_words"] > max_repeat_percent * counts["n_words"]))
            results = [*(counts[name].astype(np.int64) for name in COUNTS), failed, quality,
                       ~failed & (quality >= threshold)]
            yield pa.RecordBatch.from_arrays([*part.columns, *map(pa.array, results)],
                                             [*part.schema.names, *added])

    return docs.mapInArrow(judge, schema_with(docs, **dict.fromkeys(COUNTS, "long"), base_failed="boolean",
                                              quality="double", kept="boolean"))
