import hashlib
import random

import pytest

from churnlens.llm.word_runs import collapse_runs, keep_first_period, periodic_runs, run_report


def every_run(words, min_words=6, min_repeats=4):
    """Brute force: each maximal stretch of each lag, unless a smaller lag has the same stretch."""
    found = {}
    for lag in range(1, len(words)):
        i = lag
        while i < len(words):
            if words[i] != words[i - lag]:
                i += 1
                continue
            end = i
            while end < len(words) and words[end] == words[end - lag]:
                end += 1
            if end - i + lag >= max(min_words, min_repeats * lag):
                found.setdefault((i - lag, end - i + lag), lag)
            i = end
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("letters", [1, 2, 3, 8])
def test_runs_equal_brute_force(letters):
    rng = random.Random(letters)
    for _ in range(1500):
        words = []
        while len(words) < rng.randrange(150):
            phrase = [rng.randrange(letters) for _ in range(rng.randrange(1, 12))]
            words += (phrase * rng.choice([1, 1, 3, 4, 6]))[:-rng.randrange(1, 3)]
        assert periodic_runs(words) == every_run(words)
        dropped = {i for s, n, p in every_run(words) for i in range(s + p, s + n)}
        assert keep_first_period(words, periodic_runs(words)) == [w for i, w in enumerate(words) if i not in dropped]


def test_long_repetitive_texts_take_few_steps():
    assert periodic_runs(["a"] * 300_000) == [(0, 300_000, 1)]
    block = ["a"] * 20_000 + ["b"]
    found = periodic_runs(block * 5)
    assert (0, 100_005, 20_001) in found and len(found) == 6


def test_odd_texts(spark):
    rows = [(1, None, 7), (2, "", 7), (3, " \n ", 7), (4, "la " * 6, 7), (4, "la " * 6, 7), (5, "x y x y x y", None),
            (None, "so it is " * 4 + "ü", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = {r["doc_id"]: r for r in run_report(docs).collect()}
    assert run_report(docs).count() == len(rows)
    empty = hashlib.sha256(b"").hexdigest()
    for i in (1, 2, 3):
        assert found[i][1:] == (0, None, None, None, None, empty, empty)
    assert found[4][1:6] == (1, 0, 6, 1, 6000)
    assert found[4]["runs_sha256"] == hashlib.sha256(b"0,6,1\n").hexdigest()
    assert found[5]["n_runs"] == 0
    assert found[None]["collapsed_sha256"] == hashlib.sha256("so it is ü".encode()).hexdigest()
    assert collapse_runs(docs.limit(0)).count() == 0
    assert collapse_runs(docs.withColumn("collapsed", docs.doc_id)).columns == ["doc_id", "runs", "collapsed"]
