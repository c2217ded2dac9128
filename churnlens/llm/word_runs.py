"""Runs of words that repeat with a period, such as a phrase written four times in a row.

A run is a stretch of consecutive words in which words ``period`` apart are
equal, which no neighbouring word extends, and which is at least ``min_words``
words and ``min_repeats`` periods long.  ``period`` is the smallest one.

Texts are read once, word by word.  A lag is active while each new word equals
the word that far back; earlier occurrences of a word name the lags that it can
open, and a lag that breaks emits its run at once.  A run of lag p matches for
more than three p words on end, so lags from P to 2P - 1 need to be opened at
multiples of P only, and only where the last 2P words match already.  Of the
lags that pass, all but one are multiples of a lag that is active.  A text of n
words thus costs at most n log n steps, even if it is one word repeated.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from churnlens.llm.batches import schema_with, text_slices

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
PRIME, BASE = (1 << 61) - 1, 0x1F3D5B79A2C4E68


def periodic_runs(words: Sequence, min_words: int = 6, min_repeats: int = 4) -> list[tuple[int, int, int]]:
    """All runs of a list of words as (start, length, period), by start, then period.

    ``min_repeats`` is 4 or more.
    """
    if min_repeats < 4:
        raise ValueError("min_repeats must be 4 or more")
    runs, places, sums = [], {}, []
    begins: dict[int, int] = {}  # active lag: first word of its stretch

    def close(lags: list[int], end: int) -> None:
        starts = set()
        for lag in sorted(lags):
            start = begins.pop(lag)
            # An equal stretch of a larger lag repeats a multiple of the period.
            if end - start >= max(min_words, min_repeats * lag) and start not in starts:
                starts.add(start)
                runs.append((start, end - start, lag))

    def same(i: int, lag: int, size: int) -> bool:
        """Whether the ``size`` words up to word i equal those ``lag`` before, by their hashes."""
        if words[i - 1] != words[i - 1 - lag]:
            return False
        if not sums:
            sums.extend(accumulate(words, lambda total, word: (total * BASE + hash(word)) % PRIME, initial=0))
        i, scale = i + 1, pow(BASE, size, PRIME)
        return (sums[i] - sums[i - lag] - (sums[i - size] - sums[i - lag - size]) * scale) % PRIME == 0

    for i, word in enumerate(words):
        if begins:
            broken = [lag for lag in begins if words[i - lag] != word]
            if broken:
                close(broken, i)
        earlier = places.get(word)
        if earlier is None:
            places[word] = [i]
            continue
        size, last = 1 << ((i - earlier[-1]).bit_length() - 1), i & -i
        while size <= last and 3 * size <= i + 1:
            # Where a stretch of no larger lag reaches back over all these, they can only be its multiples.
            if not any(p <= 2 * size and start <= i - 4 * size for p, start in begins.items()):
                for at in range(bisect_left(earlier, i - 2 * size + 1), bisect_right(earlier, i - size)):
                    lag = i - earlier[at]
                    if lag in begins or i + 1 < lag + 2 * size or not same(i, lag, 2 * size):
                        continue
                    if any(lag % p == 0 and start + lag <= i for p, start in begins.items()):
                        continue
                    start = i - lag
                    while start and words[start - 1] == words[start - 1 + lag]:
                        start -= 1
                    begins[lag] = start
            size *= 2
        earlier.append(i)
    close(list(begins), len(words))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def keep_first_period(words: Sequence, runs: list[tuple[int, int, int]]) -> list:
    """The words that no run holds after its first period."""
    kept, at = [], 0
    for start, end in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[at:max(at, start)]
        at = max(at, end)
    return kept + words[at:]


def collapse_runs(docs: DataFrame, min_words: int = 6, min_repeats: int = 4) -> DataFrame:
    """Replace column ``text`` by ``runs`` and by ``collapsed``, the text with each run cut to one period.

    Words are split at ASCII white space and joined by one space.  ``runs`` is
    an array of (start, length, period), counted in words.  A null or blank text
    has no runs and collapses to an empty one.  Other columns are passed on;
    input columns called ``runs`` or ``collapsed`` are replaced.
    """
    kept = [c for c in docs.columns if c not in ("text", "runs", "collapsed")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            found, collapsed = [], []
            for text in part["text"].to_pylist():
                words = text.encode().split() if text else []
                found.append(periodic_runs(words, min_words, min_repeats))
                collapsed.append(b" ".join(keep_first_period(words, found[-1])))
            runs = pa.array([[dict(zip(("start", "length", "period"), r)) for r in rs] for rs in found], pa.list_(RUN))
            yield pa.RecordBatch.from_arrays(
                [*(part[c] for c in kept), runs, pa.array(collapsed, pa.binary()).cast(pa.string())],
                [*kept, "runs", "collapsed"])

    source = docs.select(*kept, "text")
    return source.mapInArrow(run, schema_with(
        source.drop("text"), runs="array<struct<start:bigint,length:bigint,period:bigint>>", collapsed="string"))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, its most repeated run, and digests of all runs and of the collapsed text.

    The most repeated run has the greatest ``length / period``; of equals, the
    first, then that of the smallest period.
    """
    def better(best, run):
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]),
                      run).otherwise(best)

    found = collapse_runs(docs.select("doc_id", "text"))
    none = F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (found.withColumn("best", F.aggregate("runs", none, better))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.*",
                    F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
