"""Classifiers and the language model, on small made-up texts."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from churnlens.llm import language_id, pitman_yor, quality, toxicity

DOCS = "doc_id long, text string, extra string"
ODD = [None, "", " \n\t ", "...", "word", "x " * 5000]


def brute_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    covered = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def test_text_statistics_equal_brute_force():
    rng = random.Random(1)
    texts = [*ODD, *("".join(rng.choice("ab \n#é") for _ in range(rng.randint(0, 150))) for _ in range(200)),
             *(" ".join(rng.choice("ab") for _ in range(rng.randint(0, 60))) for _ in range(100))]
    counts = quality.text_statistics(pa.array(texts))
    assert list(zip(*(counts[name].tolist() for name in quality.COUNTS))) == [brute_counts(t) for t in texts]


def test_trees_learn_and_keep_their_directions():
    rng = np.random.default_rng(0)
    x = rng.uniform(size=(2000, 2))
    y = ((x[:, 0] > 0.5) ^ (rng.uniform(size=2000) < 0.1)).astype(float)
    trees = quality.fit_trees(x, y, [1, 0])
    grid = np.stack((np.linspace(0, 1, 200), np.full(200, 0.3)), 1)
    p = trees.probability(grid)
    assert (np.diff(p) >= 0).all() and p[0] < 0.3 and p[-1] > 0.7
    falling = quality.fit_trees(x, y, [-1, 0]).probability(grid)
    assert (np.diff(falling) <= 0).all()


def test_quality_rules_separate_junk_and_bear_odd_rows(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(f"w{rng.randrange(500)}" + ("###" if i % 2 else "") for _ in range(60)), "k") for i in range(200)]
    docs = spark.createDataFrame(rows + [(1000 + i, t, None) for i, t in enumerate(ODD)], DOCS)
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(0, 100)], "doc_id long, quality int")
    judged = {r["doc_id"]: r for r in quality.judge_quality(docs, quality.fit_quality(docs, labels)).collect()}
    assert all(judged[i]["kept"] == (i % 2 == 0) for i in range(200))
    assert all(judged[1000 + i]["base_failed"] for i in range(len(ODD)))
    assert judged[0]["extra"] == "k"
    empty = quality.judge_quality(docs.limit(0), quality.fit_quality(docs.limit(0), labels))
    assert empty.count() == 0


def test_quality_keeps_the_share_of_good_labels_in_a_balanced_sample(spark):
    text = " ".join(f"w{k}" for k in range(40))
    docs = spark.createDataFrame([(i, text, None) for i in range(200)], DOCS)
    labels = spark.createDataFrame([(i, int(i % 10 > 0)) for i in range(200)], "doc_id long, quality int")
    trees = quality.fit_quality(docs, labels, per_class=20)
    assert quality.judge_quality(docs, trees).first()["quality"] == pytest.approx(0.9, abs=0.01)


def test_labelled_texts_are_counted_in_tasks(spark, monkeypatch):
    counted, driver = quality.text_statistics, os.getpid()

    def elsewhere(column):
        assert os.getpid() != driver
        return counted(column)

    monkeypatch.setattr(quality, "text_statistics", elsewhere)
    docs = spark.createDataFrame([(i, "word " * (1 + 50 * (i % 2)), None) for i in range(40)], DOCS)
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int")
    low, high = quality.fit_quality(docs, labels).probability(quality.features(counted(pa.array(["word", "word " * 51]))))
    assert low < 0.1 and high > 0.9


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(4)
    emission, transition = rng.normal(size=9), rng.normal(size=(2, 2))
    first = np.zeros(9, bool)
    first[[0, 4]] = True
    expected = []
    for a, b in ((0, 4), (4, 9)):
        weights, sums = 0.0, np.zeros(b - a)
        for code in range(2 ** (b - a)):
            tags = [(code >> k) & 1 for k in range(b - a)]
            w = math.exp(sum(emission[a + k] * t for k, t in enumerate(tags))
                         + sum(transition[s, t] for s, t in zip(tags, tags[1:])))
            weights, sums = weights + w, sums + w * np.array(tags)
        expected.extend(sums / weights)
    got, pairs = toxicity.marginals(emission, first, transition, pairs=True)
    assert np.allclose(got, expected)
    assert pairs.sum() == pytest.approx(7)


def test_toxic_words_are_found_with_their_offsets(spark):
    rng = random.Random(3)

    def text(toxic):
        words = [f"word{rng.choice('abcdefgh')}{rng.choice('abcdefgh')}" for _ in range(30)]
        if toxic:
            for _ in range(3):
                words.insert(rng.randrange(30), "Insultus,")  # a made-up insult
        return " ".join(words)

    rows = [(i, text(i % 4 == 0), "e") for i in range(400)]
    docs = spark.createDataFrame(rows + [(1000 + i, t, None) for i, t in enumerate(ODD)], DOCS)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    scored = {r["doc_id"]: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert all(scored[i]["toxic"] == (i % 4 == 0) for i in range(400))
    found = {rows[200][1][s["start"]:s["end"]] for s in scored[200]["toxic_spans"]}
    assert found == {"Insultus"}
    assert not any(scored[1000 + i]["toxic"] for i in range(len(ODD)))
    untaught = toxicity.fit_toxicity(docs, labels.limit(0))
    assert toxicity.score_toxicity(docs, untaught).where("toxic").count() == 0


def test_languages_are_told_apart_on_held_out_texts(spark):
    # Two made-up languages with letters of their own.
    rng = random.Random(5)
    sounds = {"xa": ["ka", "zu", "ki", "vo"], "yb": ["él", "mé", "ñe", "lo"]}
    rows = [(i, " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(20)), lang)
            for i in range(200) for lang in [("xa", "yb")[i % 2]]]
    docs = spark.createDataFrame(rows + [(1000 + i, t, None) for i, t in enumerate(ODD)], "doc_id long, text string, lang string")
    network = language_id.fit_language_id(docs.where("doc_id < 100"))
    said = {r["doc_id"]: r for r in language_id.identify_language(docs, network).collect()}
    assert all(said[i]["lang_pred"] == rows[i][2] for i in range(100, 200))
    assert [said[1000 + i]["lang_pred"] == "und" for i in range(len(ODD))] == [True, True, True, True, False, False]
    assert language_id.identify_language(docs, None).where("lang_pred <> 'und'").count() == 0


def test_rare_languages_are_learned_from_a_bounded_sample(spark):
    # Made-up languages: two common ones, one with three texts, and one with long texts only.
    rng = random.Random(8)
    sounds = {"xa": ["ka", "zu", "ki"], "yb": ["él", "mé", "ñe"], "zc": ["þø", "øð", "åþ"], "wd": ["жи", "шу", "ба"]}
    langs = ["zc"] * 3 + ["wd"] * 3 + ["xa", "yb"] * 500
    rows = [(i, " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(90 if lang == "wd" else 20)), lang)
            for i, lang in enumerate(langs)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = language_id.fit_language_id(docs, max_texts=40, max_chars=400)
    assert network.languages == ["wd", "xa", "yb", "zc"]
    said = {r["doc_id"]: r["lang_pred"] for r in language_id.identify_language(docs.where("doc_id < 50"), network).collect()}
    assert all(said[i] == langs[i] for i in range(50))


def test_language_model_is_a_distribution_and_counts_exactly(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choice(["of", "The", "a", f"n{rng.randrange(40)}"]) for _ in range(rng.randrange(40))), "e")
            for i in range(150)] + [(500 + i, t, None) for i, t in enumerate(ODD[:4])]
    docs = spark.createDataFrame(rows, DOCS)
    model = pitman_yor.fit_model(docs)
    words, seen = model.words.collect(), {(r["context"], r["key"]): r["score"] for r in model.pairs.collect()}
    texts = [["", *(text or "").lower().split(), ""] for _, text, _ in rows]
    assert len(words) == len({w for text in texts for w in text})
    assert len(seen) == len({pair for text in texts for pair in zip(text, text[1:])})
    for context in words:
        total = np.dot(context["opens"], model.unknown) / len(model.unknown)
        for word in words:
            score = seen.get((context["key"], word["key"]))
            total += 10**score if score is not None else np.dot(context["opens"], word["parent"]) / len(model.unknown)
        assert total == pytest.approx(1)

    counts = Counter(w for _, text, _ in rows for w in [*(text or "").lower().split(), ""])
    n, distinct = sum(counts.values()), len(counts)
    new = spark.createDataFrame(rows + [(900, "of unseen words", None)], DOCS)
    for share in (2e-5, 0.05):  # words scored in place, and words joined
        for r in pitman_yor.score_texts(new, model, share).collect():
            text = dict((i, t) for i, t, _ in rows).get(r["doc_id"], "of unseen words")
            own = [*(text or "").lower().split(), ""]
            assert (r["n_tokens"], r["n_known"]) == (len(own), sum(w in counts for w in own))
            assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (n + distinct + 1)) for w in own))
            assert r["score"] < 0
    assert model.n_tokens == n and model.n_distinct == distinct
    nothing = pitman_yor.fit_model(docs.limit(0))
    assert pitman_yor.score_texts(docs, nothing).where("n_known > 0").count() == 0


def test_rare_words_are_contexts_too(spark):
    rows = [(i, " ".join(f"a{k} b{k}" for k in random.Random(i).sample(range(300), 100)), None) for i in range(30)]
    model = pitman_yor.fit_model(spark.createDataFrame(rows, DOCS))
    new = spark.createDataFrame([(1, "a7 b7", None), (2, "a7 b8", None)], DOCS)
    for share in (2e-5, 0.05):
        score = {r["doc_id"]: r["score"] for r in pitman_yor.score_texts(new, model, share).collect()}
        assert score[1] > score[2] + 1
