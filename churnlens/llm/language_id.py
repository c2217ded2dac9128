"""Language identification by a small convolutional network over bytes.

Filters of several widths slide over byte embeddings; each filter's maximum in
a fixed-length window feeds a softmax over languages.  The network is trained
in numpy on labelled windows.  As embedding and filter are both linear, they
are folded into tables of byte pairs for prediction.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, functions as F

from churnlens.llm.batches import schema_with, text_bytes, text_slices

LETTER = regex.compile(r"\p{L}")
WINDOW, WIDTHS, FILTERS, EMBEDDING = 256, (2, 4), 16, 8


@dataclass
class ByteNetwork:
    languages: list[str]
    embedding: np.ndarray  # byte, dimension
    filters: list[np.ndarray]  # for each width: place, dimension, filter
    weights: np.ndarray  # pooled filter, language
    bias: np.ndarray

    def pair_tables(self) -> list[list[np.ndarray]]:
        """For each width, one table per two places: row 256 * first + second byte."""
        found = []
        for kernel in self.filters:
            single = [self.embedding @ place for place in kernel]
            found.append([(single[k][:, None] + single[k + 1][None]).reshape(65536, -1).astype(np.float32)
                          for k in range(0, len(single), 2)])
        return found


def windows(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts cut into rows of ``WINDOW`` bytes, the owner of each row and its filled bytes."""
    data, offsets = text_bytes(pc.utf8_lower(pc.fill_null(column, "")))
    per_doc = -(-np.diff(offsets) // WINDOW)
    owner = np.repeat(np.arange(len(per_doc)), per_doc)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(per_doc) - per_doc, per_doc)
    start = offsets[owner] + number * WINDOW
    filled = np.minimum(offsets[owner + 1] - start, WINDOW)
    places = start[:, None] + np.arange(WINDOW)
    rows = np.concatenate((data, np.zeros(1, np.uint8)))[np.minimum(places, len(data))]
    rows[np.arange(WINDOW) >= filled[:, None]] = 0
    return rows, owner, filled


def pooled(rows: np.ndarray, tables: list[list[np.ndarray]]) -> np.ndarray:
    """The largest output of each filter in each window, cut off at zero."""
    pairs = rows[:, :-1].astype(np.int32) * 256 + rows[:, 1:]
    found = []
    for places in tables:
        n = pairs.shape[1] - 2 * (len(places) - 1)
        out = places[0][pairs[:, :n]]
        for k, table in enumerate(places[1:], 1):
            out += table[pairs[:, 2 * k:2 * k + n]]
        found.append(out.max(1))
    return np.maximum(np.concatenate(found, 1), 0)


def fit_network(rows: np.ndarray, labels: np.ndarray, languages: list[str], steps: int = 500,
                batch: int = 64, seed: int = 3) -> ByteNetwork:
    """Train on windows (bytes) and label numbers with Adam; classes are drawn equally often."""
    rng = np.random.default_rng(seed)
    shapes = [(256, EMBEDDING), *[(w, EMBEDDING, FILTERS) for w in WIDTHS],
              (len(WIDTHS) * FILTERS, len(languages)), (len(languages),)]
    values = [rng.normal(0, 0.3, s) if len(s) > 1 else np.zeros(s) for s in shapes]
    speed, square = ([np.zeros(s) for s in shapes] for _ in range(2))
    members = [np.flatnonzero(labels == k) for k in range(len(languages))]
    for step in range(1, steps + 1):
        picked = np.array([rng.choice(members[k]) for k in rng.integers(0, len(languages), batch)])
        x, y = rows[picked], labels[picked]
        embedding, kernels, weights, bias = values[0], values[1:-2], values[-2], values[-1]
        outs, tops = [], []
        for kernel in kernels:
            n = WINDOW - len(kernel) + 1
            out = sum((embedding @ place)[x[:, k:k + n]] for k, place in enumerate(kernel))
            tops.append(out.argmax(1))
            outs.append(out.max(1))
        features = np.maximum(np.concatenate(outs, 1), 0)
        logits = features @ weights + bias
        p = np.exp(logits - logits.max(1, keepdims=True))
        p /= p.sum(1, keepdims=True)
        p[np.arange(batch), y] -= 1
        p /= batch
        back = (p @ weights.T) * (features > 0)
        slopes = [np.zeros_like(embedding), *map(np.zeros_like, kernels), features.T @ p, p.sum(0)]
        for i, (kernel, top) in enumerate(zip(kernels, tops)):
            own = back[:, i * FILTERS:(i + 1) * FILTERS]
            for k, place in enumerate(kernel):
                byte = np.take_along_axis(x, top + k, 1)
                table = np.bincount((byte.astype(np.int64) * FILTERS + np.arange(FILTERS)).ravel(), own.ravel(),
                                    256 * FILTERS).reshape(256, FILTERS)
                slopes[0] += table @ place.T
                slopes[1 + i][k] = embedding.T @ table
        for i, slope in enumerate(slopes):
            speed[i] = 0.9 * speed[i] + 0.1 * slope
            square[i] = 0.99 * square[i] + 0.01 * slope**2
            values[i] = values[i] - 0.02 * speed[i] / (1 - 0.9**step) / (np.sqrt(square[i] / (1 - 0.99**step)) + 1e-8)
    return ByteNetwork(languages, values[0], values[1:-2], values[-2], values[-1])


def fit_language_id(docs: DataFrame, max_texts: int = 4000, max_chars: int = 20_000,
                    per_language: int = 100) -> ByteNetwork | None:
    """Train on about ``max_texts`` texts with a language, and on about ``per_language`` of each one that is rarer.

    Every language is learned, whatever its share: one with up to
    ``per_language`` texts gives all of them.  Texts are chosen by the hash of
    their id and read up to ``max_chars``.  ``docs`` has ``doc_id``, ``text``
    and ``lang`` and holds the rows to learn from only.  Null without any
    labelled text.
    """
    labelled = docs.select("doc_id", "text", "lang").where("lang is not null and doc_id is not null and text <> ''")
    sizes = dict(labelled.groupBy("lang").agg(F.approx_count_distinct("doc_id", 0.02)).collect())
    if not sizes:
        return None
    overall = max_texts / sum(sizes.values())
    # An estimated size may be a little high; small languages are taken whole all the same.
    shares = [(lang, max(overall, 1.0 if n <= 1.2 * per_language else per_language / n)) for lang, n in sizes.items()]
    chosen = docs.sparkSession.createDataFrame(shares, "lang string, share double")
    place = F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5
    rows = (labelled.join(F.broadcast(chosen), "lang").where(place <= F.col("share"))
            .orderBy(F.xxhash64("doc_id"), "doc_id", F.xxhash64("text"))
            .select(F.left("text", F.lit(max_chars)).alias("text"), "lang").collect())
    languages = sorted(sizes)
    cut, owner, _ = windows(pa.array([r["text"] for r in rows]))
    labels = np.array([languages.index(r["lang"]) for r in rows])
    return fit_network(cut, labels[owner], languages)


def identify_language(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """Every document's columns with ``lang_pred`` and ``lang_score``.

    The windows of a text vote by their mean log-probabilities, weighted by
    filled bytes.  A text that is null or has no letter is ``und`` with score
    0, as is every text without a network.
    """
    docs = docs.drop("lang_pred", "lang_score")
    held = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = held.value
        tables = net.pair_tables() if net else None
        for part in text_slices(batches, "text", 1 << 20):
            known = np.array([bool(net and t and LETTER.search(t)) for t in part["text"].to_pylist()])
            names, scores = np.full(len(known), "und", object), np.zeros(len(known))
            if known.any():
                rows, owner, filled = windows(part["text"])
                votes = np.zeros((len(known), len(net.languages)))
                for at in range(0, len(rows), 128):
                    logits = pooled(rows[at:at + 128], tables) @ net.weights + net.bias
                    logits -= logits.max(1, keepdims=True)
                    logits -= np.log(np.exp(logits).sum(1, keepdims=True))
                    np.add.at(votes, owner[at:at + 128], logits * filled[at:at + 128, None])
                votes /= np.maximum(np.bincount(owner, filled, len(known)), 1)[:, None]
                votes = np.exp(votes - votes.max(1, keepdims=True))
                votes /= votes.sum(1, keepdims=True)
                names[known] = np.array(net.languages, object)[votes.argmax(1)][known]
                scores[known] = votes.max(1)[known]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(names, pa.string()), pa.array(scores)],
                                             [*part.schema.names, "lang_pred", "lang_score"])

    return docs.mapInArrow(run, schema_with(docs, lang_pred="string", lang_score="double"))
