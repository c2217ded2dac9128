"""Toxic spans by a linear-chain conditional random field.

Documents carry the labels, so tokens are labelled first: in toxic documents,
words and stems seen in many more contexts there than in clean ones are toxic,
all other tokens are clean.  A two-state chain learns to tag them from the word and its
neighbours.  Forward-backward marginals give each token's probability, and a
logistic layer turns them into the document's score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from churnlens.llm.batches import labelled_sample, schema_with, text_slices

WORD = re.compile(r"[^\W\d_]+")
SPANS = "array<struct<start: int, end: int, probability: double>>"


def lowered(text: str | None) -> str:
    """Lower case without changing any offset; null is empty."""
    text = text or ""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def marginals(emission: np.ndarray, first: np.ndarray, transition: np.ndarray,
              pairs: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """P(state 1) of every token of many chains laid end to end.

    ``first`` marks the first token of each chain.  The tokens are cut into
    equal lanes that advance together; each lane carries both unit vectors, so
    the lanes can be joined afterwards and the result is exact for chains of any
    length.  With ``pairs`` also the summed probabilities of state pairs.
    """
    n = len(emission)
    if not n:
        return np.zeros(0), np.zeros((2, 2)) if pairs else None
    steps = max(1, int(np.sqrt(n) / 2))
    lanes = -(-n // steps)
    total = steps * lanes
    weight, fresh = np.ones(total), np.ones(total, bool)
    weight[:n], fresh[:n] = np.exp(np.clip(emission, -30, 30)), first
    weight, fresh = weight.reshape(lanes, steps).T.copy(), fresh.reshape(lanes, steps).T
    table = np.exp(np.clip(transition, -30, 30))
    a = [[np.where(fresh, 1.0, table[i, j]) for j in (0, 1)] for i in (0, 1)]

    def scan(order: range, backward: bool) -> np.ndarray:
        basis = np.empty((steps, 2, 2, lanes))  # step, unit vector, state, lane
        now = np.zeros((2, 2, lanes))
        now[0, 0] = now[1, 1] = 1
        for t in order:
            if backward:
                basis[t] = now
                low, high = now[:, 0], now[:, 1] * weight[t]
                now = np.stack((a[0][0][t] * low + a[0][1][t] * high, a[1][0][t] * low + a[1][1][t] * high), 1)
            else:
                low = now[:, 0] * a[0][0][t] + now[:, 1] * a[1][0][t]
                high = (now[:, 0] * a[0][1][t] + now[:, 1] * a[1][1][t]) * weight[t]
                now = np.stack((low, high), 1)
            now /= now.sum((0, 1))
            if not backward:
                basis[t] = now
        entry, carried = np.empty((2, lanes)), np.ones(2)
        for lane in reversed(range(lanes)) if backward else range(lanes):
            entry[:, lane] = carried
            carried = carried @ now[:, :, lane]
            carried = carried / carried.sum()
        return np.einsum("rl,trsl->tsl", entry, basis)

    ahead, behind = scan(range(steps), False), scan(range(steps - 1, -1, -1), True)
    joint = ahead * behind
    p = (joint[:, 1] / joint.sum(1)).T.reshape(-1)[:n]
    if not pairs:
        return p, None
    ahead, behind = (x.transpose(2, 0, 1).reshape(total, 2)[:n] for x in (ahead, behind))
    inner = np.flatnonzero(~first)
    both = ahead[inner - 1][:, :, None] * table * np.stack(
        (behind[inner, 0], behind[inner, 1] * np.exp(np.clip(emission[inner], -30, 30))), 1)[:, None, :]
    return p, (both / both.sum((1, 2), keepdims=True)).sum(0)


@dataclass
class ToxicityModel:
    """Weights of the chain and of the layer on top; word 0 stands for all unknown words."""

    words: dict[str, int] = field(default_factory=dict)
    own: np.ndarray = field(default_factory=lambda: np.zeros(1))
    before: np.ndarray = field(default_factory=lambda: np.zeros(1))
    after: np.ndarray = field(default_factory=lambda: np.zeros(1))
    transition: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    bias: float = -10.0
    layer: np.ndarray = field(default_factory=lambda: np.array([-5.0, 0.0, 0.0]))

    def emission(self, ids: np.ndarray, first: np.ndarray) -> np.ndarray:
        left, right = neighbours(ids, first)
        return self.bias + self.own[ids] + self.before[left] + self.after[right]

    def tag(self, texts: list[str], met: WordIds | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Marginals of all tokens, and the offsets of each text's tokens among them."""
        ids, offsets = token_ids(texts, WordIds(self.words) if met is None else met)
        first = chain_starts(offsets)
        return marginals(self.emission(ids, first), first, self.transition)[0], offsets

    def score(self, p: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-summary(p, offsets) @ self.layer))


def token_ids(texts: list[str], words: WordIds) -> tuple[np.ndarray, np.ndarray]:
    number, found, offsets = words.__getitem__, [], [0]
    for text in texts:
        found.extend(map(number, WORD.findall(text)))
        offsets.append(len(found))
    return np.array(found, np.int64), np.array(offsets)


def chain_starts(offsets: np.ndarray) -> np.ndarray:
    first = np.zeros(offsets[-1], bool)
    first[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    return first


def neighbours(ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    left, right = np.roll(ids, 1), np.roll(ids, -1)
    left[first] = 0
    right[np.roll(first, -1)] = 0
    return left, right


def summary(p: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per document: 1, the chance of any toxic token, and the logarithm of their expected number.

    Marginals under 5 % are the chain's background, which would add up in long texts.
    """
    p = np.where(p < 0.05, 0.0, p)

    def per_doc(x: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0.0], np.cumsum(x)))[offsets])

    any_ = -np.expm1(np.minimum(per_doc(np.log1p(-np.minimum(p, 1 - 1e-9))), 0))
    return np.stack((np.ones(len(offsets) - 1), any_, np.log1p(np.maximum(per_doc(p), 0))), 1)


def stems(word: str) -> list[str]:
    """The beginnings of a longer word, marked so that they are no words themselves."""
    return [word[:k] + "~" for k in (4, 5, 6) if len(word) > k]


class WordIds(dict):
    """Numbers of the words met so far: that of a known stem, else the word's own, else 0."""

    def __init__(self, words: dict[str, int], limit: int = 200_000):
        super().__init__()
        self.words, self.limit = words, limit

    def __missing__(self, word: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        self[word] = found = next((self.words[x] for x in (*stems(word), word) if x in self.words), 0)
        return found


def label_tokens(texts: list[list[str]], toxic: list[int], ratio: float = 10.0, endings: int = 5) -> set[str]:
    """Words and stems that ``ratio`` times more toxic documents than clean ones use in a new context.

    A context is the pair of neighbouring words; copies of a document repeat
    its contexts and so add nothing.  The excess must be too large for chance
    among all words tried.  A stem counts if it has at least ``endings`` and no
    single word makes up half of it.
    """
    seen: set[tuple] = set()
    found, forms = (Counter(), Counter()), Counter()
    for words, label in zip(texts, toxic):
        new = set(zip(["", *words], words, [*words[1:], ""])) - seen
        seen |= new
        new_words = {w for _, w, _ in new}
        found[label].update(new_words | {x for w in new_words for x in stems(w)})
    main: dict[str, int] = {}
    for word in set().union(*texts):
        for stem in stems(word):
            forms[stem] += 1
            main[stem] = max(main.get(stem, 0), found[1][word])
    n_toxic = sum(toxic)
    share = (len(toxic) - n_toxic + 1) / (n_toxic + 1)
    least = np.log(10 * (len(found[1]) + 1)) / np.log((len(toxic) + 1) / n_toxic)
    return {w for w, n in found[1].items() if n >= least and n * share >= ratio * (found[0][w] + 0.5)
            and (not w.endswith("~") or forms[w] >= endings and 2 * main[w] < n)}


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 1000, max_chars: int = 6000,
                 rounds: int = 40) -> ToxicityModel:
    """Fit on ``labels.toxic``, on at most ``per_class`` texts of each class up to ``max_chars``.

    Both tables hold the rows to learn from only.  Without toxic or without
    clean rows, the model finds nothing toxic.
    """
    rows = labelled_sample(docs, labels, "toxic", per_class, max_chars)
    shares = dict(labels.where("toxic is not null").groupBy(F.col("toxic").cast("int")).count().collect())
    toxic = [r["label"] for r in rows]
    if len(set(toxic)) < 2:
        return ToxicityModel()
    texts = [lowered(r["text"]) for r in rows]
    split = [WORD.findall(t) for t in texts]
    bad = label_tokens(split, toxic)
    counts = Counter(w for words in split for w in set(words))
    known = bad | {w for w, n in counts.items() if n >= 3}
    model = ToxicityModel(words={w: i + 1 for i, w in enumerate(sorted(known))})
    ids, offsets = token_ids(texts, WordIds(model.words))
    first, size = chain_starts(offsets), len(model.words) + 1
    y = (np.isin(ids, [model.words[w] for w in bad])
         & np.repeat(np.array(toxic, bool), np.diff(offsets))).astype(float)
    left, right = neighbours(ids, first)
    inner = np.flatnonzero(~first)
    seen_pairs = np.bincount((2 * y[inner - 1] + y[inner]).astype(int), minlength=4).reshape(2, 2)

    weights = np.zeros(3 * size + 5)
    weights[-1] = -4.0
    speed, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, rounds + 1):
        model.own, model.before, model.after = weights[:3 * size].reshape(3, size)
        model.transition, model.bias = weights[-5:-1].reshape(2, 2), weights[-1]
        p, pairs = marginals(model.emission(ids, first), first, model.transition, pairs=True)
        miss = y - p
        slope = np.concatenate([np.bincount(x, miss, size) for x in (ids, left, right)]
                               + [(seen_pairs - pairs).ravel(), [miss.sum()]])
        slope[:-1] -= 0.5 * weights[:-1]
        speed = 0.9 * speed + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        weights = weights + 0.3 * (speed / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    x = summary(p, offsets)
    # The sample may be balanced; the weights restore the share of toxic rows among all labels.
    label = np.array(toxic, float)
    weight = np.where(label > 0, shares.get(1, 1) / label.sum(), shares.get(0, 1) / (1 - label).sum())
    weight *= len(label) / weight.sum()
    layer = np.zeros(3)
    for _ in range(30):
        q = 1 / (1 + np.exp(-x @ layer))
        curve = (x * (weight * q * (1 - q))[:, None]).T @ x + np.diag([1e-3, 1.0, 1.0])
        layer += np.linalg.solve(curve, x.T @ (weight * (label - q)) - np.array([1e-3, 1.0, 1.0]) * layer)
    model.layer = layer
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3,
                   span_threshold: float = 0.5) -> DataFrame:
    """Every document's columns with ``toxicity``, ``toxic`` and ``toxic_spans``.

    Spans are the character offsets of tokens whose marginal reaches
    ``span_threshold``.  Null and empty texts get the score of a text without
    toxic words.  Input columns with a result's name are replaced.
    """
    docs = docs.drop("toxicity", "toxic", "toxic_spans")
    held = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = WordIds(held.value.words)
        for part in text_slices(batches, "text"):
            texts = [lowered(t) for t in part["text"].to_pylist()]
            p, offsets = held.value.tag(texts, met)
            scores = held.value.score(p, offsets)
            hits, spans = np.flatnonzero(p >= span_threshold), [[] for _ in texts]
            for doc in np.unique(np.searchsorted(offsets, hits, side="right") - 1):
                own = p[offsets[doc]:offsets[doc + 1]]
                spans[doc] = [{"start": m.start(), "end": m.end(), "probability": float(q)}
                              for m, q in zip(WORD.finditer(texts[doc]), own) if q >= span_threshold]
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(scores), pa.array(scores >= threshold), pa.array(spans, kind)],
                [*part.schema.names, "toxicity", "toxic", "toxic_spans"])

    return docs.mapInArrow(run, schema_with(docs, toxicity="double", toxic="boolean", toxic_spans=SPANS))
