"""A hierarchical Pitman-Yor language model of a corpus.

The context of a word is the word before it, or the start of the text.  Each
context is a restaurant that serves words; a new table's dish comes from one
parent restaurant that all contexts share, and its new dishes are uniform over
the vocabulary and one unknown word.

Gibbs sampling reseats the customers of every pair of context and word.  Pairs
and words are Spark tables, so neither the vocabulary nor the pairs have to fit
in one place.  A pair that occurs once always has one table and is not sampled.
Every draw is seeded by its rows, which are sorted, so a task that runs again
draws the same.  Predictive probabilities are averaged over samples.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from churnlens.llm.batches import schema_with, set_apart, store, text_slices

STRENGTH = 1.0
END = b""  # the token that ends a text and is the context of its first word; no word is empty


def seat(customers: np.ndarray, new_table: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables filled when the customers of each dish sit down in turn.

    ``new_table`` weighs opening a table.  Beyond 50 customers, groups of 2 %
    of those seated choose by the same odds, so a dish costs steps in
    proportion to the logarithm of its customers.
    """
    tables = (customers > 0).astype(float)
    seated, waiting = tables.copy(), np.flatnonzero(customers > 1)
    while len(waiting):
        s = seated[waiting]
        group = np.minimum(customers[waiting] - s, np.maximum(1, np.floor(s * 0.02)))
        odds = new_table[waiting] / (new_table[waiting] + s - discount * tables[waiting])
        tables[waiting] += rng.binomial(group.astype(np.int64), np.clip(odds, 0, 1))
        seated[waiting] += group
        waiting = waiting[seated[waiting] < customers[waiting]]
    return tables


@dataclass
class LanguageModel:
    pairs: DataFrame  # context, key, n, word_n and score (log10 probability) of every pair of the corpus
    words: DataFrame  # key, n, opens (a customer's odds to open a table after this word) and parent, both by sample
    n_tokens: int
    n_distinct: int
    unknown: list[float]  # probability of the unknown word in the parent, by sample

    def unseen(self, opens: Column, parent: Column) -> Column:
        """Probability of a word after a context it never followed; null for an unknown context or word."""
        parent = F.coalesce(parent, F.array(*map(F.lit, self.unknown)))
        opens = F.coalesce(opens, F.array(*[F.lit(1.0)] * len(self.unknown)))
        return sum((opens[i] * parent[i] for i in range(len(self.unknown))), F.lit(0.0)) / len(self.unknown)


def tokens(texts: Iterable[str | None]) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of some texts, and for every token its word's number, that of the word before and its text.

    Words are split at ASCII white space after lower-casing A-Z; every text,
    null ones too, closes with ``END``.
    """
    numbers: dict[bytes, int] = {END: 0}
    found, ends = [], []
    add = numbers.setdefault
    for text in texts:
        if text:
            found.extend([add(w, len(numbers)) for w in text.encode().lower().split()])
        found.append(0)
        ends.append(len(found))
    ids = np.array(found, np.int64)
    return list(numbers), ids, np.concatenate(([0], ids))[:-1], np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))


def word_keys(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)).view(np.int64)


def count_pairs(docs: DataFrame) -> DataFrame:
    """``context``, ``key`` and ``n`` of every pair of neighbouring words of the corpus."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", 16 << 20):
            words, ids, context, _ = tokens(part["text"].to_pylist())
            keys = word_keys(words)
            pairs, n = np.unique(context * len(words) + ids, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[pairs // len(words)]), pa.array(keys[pairs % len(words)]), pa.array(n)], ["context", "key", "n"])

    counted = docs.select("text").mapInArrow(run, "context long, key long, n long")
    return counted.groupBy("context", "key").agg(F.sum("n").alias("n"))


def seat_rows(df: DataFrame, customers: str, discount: float, seeds: list[int], *order: str) -> DataFrame:
    """The table with ``tables``, those that the ``customers`` of each row fill, in place of ``weight``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rng = np.random.default_rng([*seeds, *(batch[c][0].as_py() & 0xFFFFFFFFFFFFFFFF for c in order)])
                n, weight = (batch[c].to_numpy(zero_copy_only=False).astype(float) for c in (customers, "weight"))
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(seat(n, weight, discount, rng))],
                                                 [*kept, "tables"])

    kept = [c for c in df.columns if c != "weight"]
    return df.sortWithinPartitions(*order).mapInArrow(run, schema_with(df.drop("weight"), tables="double"))


def fit_model(docs: DataFrame, burn_in: int = 1, samples: int = 2, seed: int = 5) -> LanguageModel:
    """Learn from every row of ``docs`` (column ``text``; null: empty).

    From an empty table the model knows the unknown word only.
    """
    pairs = store(count_pairs(docs), "word-pairs")
    once, twice = F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
    served = pairs.groupBy("key").agg(F.sum("n").alias("n"), F.count("*").cast("double").alias("served"), once.alias("served_once"))
    opened = pairs.groupBy(F.col("context").alias("key")).agg(F.count("*").cast("double").alias("opened"), once.alias("opened_once"))
    # Every token is the context of the next one, so a word's count is also that of its restaurant's customers.
    none = F.array().cast("array<double>")
    words = store(served.join(opened, "key").select("*", F.lit(1.0).alias("above"), none.alias("opens"), none.alias("parent")), "words")

    def discount(ones: int, twos: int) -> float:
        return float(np.clip(ones / max(ones + 2 * twos, 1), 0.1, 0.95))

    low = discount(*pairs.agg(once, twice).first())
    n_tokens, n_distinct, single, double = words.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("served") == 1), F.count_if(F.col("served") == 2)).first()
    high = discount(single, double)

    def parent_totals() -> tuple[float, float]:
        """Customers of the parent restaurant, and the weight there of one new dish."""
        customers, tables = words.agg(*(F.coalesce(F.sum(c), F.lit(0.0)) for c in ("served", "above"))).first()
        return STRENGTH + customers, (STRENGTH + high * tables) / (n_distinct + 1)

    def dish() -> Column:
        return (F.col("served") - high * F.col("above") + fresh) / customers

    opening = STRENGTH + low * F.col("opened")
    seats = pairs.where("n > 1").withColumn("seated", F.lit(0.0))
    (customers, fresh), unknown = parent_totals(), []
    for sweep in range(burn_in + samples):
        weighed = (seats.join(words.select(F.col("key").alias("context"), opening.alias("opening")), "context")
                   .join(words.select("key", dish().alias("dish")), "key")
                   .select("context", "key", "n", "seated", (F.col("opening") * F.col("dish")).alias("weight")))
        drawn = store(seat_rows(weighed, "n", low, [seed, sweep], "context", "key"), "seats")
        moved = (words.drop("served", "opened", "above")
                 .join(drawn.groupBy("key").agg(F.sum("tables").alias("served")), "key", "left")
                 .join(drawn.groupBy(F.col("context").alias("key")).agg(F.sum("tables").alias("opened")), "key", "left")
                 .withColumns({c: F.col(f"{c}_once") + F.coalesce(c, F.lit(0.0)) for c in ("served", "opened")})
                 .withColumn("weight", F.lit(fresh)))
        words = store(seat_rows(moved, "served", high, [seed, sweep], "key").withColumnRenamed("tables", "above"), "words")
        customers, fresh = parent_totals()
        seats = drawn.drop("tables")
        if sweep >= burn_in:
            seats = drawn.withColumn("seated", F.col("seated") + F.col("tables")).drop("tables")
            words = words.withColumns({"opens": F.array_append("opens", opening / (STRENGTH + F.col("n"))),
                                       "parent": F.array_append("parent", dish())})
            unknown.append(fresh / customers)

    words = words.select("key", "n", "opens", "parent")
    model = LanguageModel(pairs, words, n_tokens, n_distinct, unknown)
    before = words.select(F.col("key").alias("context"), F.col("n").alias("context_n"), "opens")
    own = (F.col("n") - low * F.col("seated") / samples) / (STRENGTH + F.col("context_n"))
    model.pairs = store(
        pairs.where("n = 1").withColumn("seated", F.lit(float(samples))).unionByName(seats)
        .join(before, "context").join(words.select("key", F.col("n").alias("word_n"), "parent"), "key")
        .select("context", "key", "n", "word_n", F.log10(own + model.unseen(F.col("opens"), F.col("parent"))).alias("score")),
        "pair-scores")
    return model


def mixed(contexts: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """One number for each pair of keys, to look pairs up by."""
    return contexts * np.int64(0x1E3779B97F4A7C15) ^ keys


def score_texts(docs: DataFrame, model: LanguageModel, frequent_share: float = 2e-5) -> DataFrame:
    """Every document's columns but ``text``, with its log10 probability under the model and under add-one unigrams.

    Results: ``n_tokens``, ``n_known``, ``base_score``, ``score``,
    ``perplexity`` (per token).  Pairs with at least ``frequent_share`` of all
    training tokens, of which there are at most ``1 / frequent_share``, are
    scored where the text is; all others are joined with the table of pairs,
    and those never seen with the table of words.
    """
    spark, results = docs.sparkSession, ("n_tokens", "n_known", "base_score", "score", "perplexity")
    docs, restore = set_apart(docs.drop(*results), "text")
    total = float(np.log10(model.n_tokens + model.n_distinct + 1))
    rows = model.pairs.where(F.col("n") >= max(1, frequent_share * model.n_tokens)).toArrow()
    common = [rows[c].to_numpy() for c in ("context", "key", "word_n", "score")]
    order = np.argsort(mixed(*common[:2]))
    held = spark.sparkContext.broadcast([c[order] for c in common])
    kept = [c for c in docs.columns if c != "text"]
    kind = pa.struct([("context", pa.int64()), ("key", pa.int64()), ("times", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, after, word_n, score = held.value
        codes, base = mixed(before, after), np.log10(word_n + 1.0) - total
        number = TaskContext.get().partitionId() << 40
        for part in text_slices(batches, "text"):
            n_docs = part.num_rows
            words, ids, context, doc = tokens(part["text"].to_pylist())
            keys, width = word_keys(words), len(words)
            pairs, times = np.unique((doc * width + context) * width + ids, return_counts=True)
            whose, first, second = pairs // width // width, keys[pairs // width % width], keys[pairs % width]
            here = np.zeros(len(pairs), bool)
            if len(codes):
                place = np.minimum(np.searchsorted(codes, mixed(first, second)), len(codes) - 1)
                here = (before[place] == first) & (after[place] == second)
                own, known = (np.bincount(whose[here], times[here] * c[place[here]], n_docs) for c in (score, base))
            else:
                own = known = np.zeros(n_docs)
            rest = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(whose[~here], np.arange(n_docs + 1)).astype(np.int32)),
                pa.StructArray.from_arrays([pa.array(first[~here]), pa.array(second[~here]),
                                            pa.array(times[~here].astype(np.int32))], fields=list(kind)))
            numbers = np.arange(number, number + n_docs)
            number += n_docs
            yield pa.RecordBatch.from_arrays(
                [*(part[c] for c in kept), pa.array(numbers), pa.array(np.bincount(doc, minlength=n_docs)),
                 pa.array(np.bincount(whose[here], times[here], n_docs).astype(np.int64)), pa.array(known), pa.array(own), rest],
                [*kept, "doc_number", "n_tokens", "n_common", "common_base", "common_score", "rest"])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema if f.name != "text")
    counted = store(docs.select(*kept, "text").mapInArrow(
        run, f"{fields}doc_number long, n_tokens long, n_common long, common_base double, common_score double, "
             "rest array<struct<context: long, key: long, times: int>>"), "scored-words")
    rare = counted.select("doc_number", F.explode("rest").alias("r")).select("doc_number", "r.*")
    missing = F.col("score").isNull()
    met = store(rare.join(model.pairs.drop("n"), ["context", "key"], "left").select(
        "doc_number", "times", "word_n", "score", *(F.when(missing, F.col(c)).alias(c) for c in ("context", "key"))), "met-pairs")
    unseen = (met.where(missing).select("doc_number", "times", "context", "key")
              .join(model.words.select(F.col("key").alias("context"), "opens"), "context", "left")
              .join(model.words.select("key", F.col("n").alias("word_n"), "parent"), "key", "left")
              .withColumn("score", F.log10(model.unseen(F.col("opens"), F.col("parent")))))
    columns = "doc_number", "times", "word_n", "score"
    sums = met.where(~missing).select(*columns).unionByName(unseen.select(*columns)).groupBy("doc_number").agg(
        F.sum(F.when(F.col("word_n").isNotNull(), F.col("times")).otherwise(0)).alias("known"),
        F.sum(F.col("times") * (F.log10(F.coalesce("word_n", F.lit(0)) + 1) - F.lit(total))).alias("base"),
        F.sum(F.col("times") * F.col("score")).alias("own"))
    score = F.col("common_score") + F.coalesce("own", F.lit(0.0))
    scored = counted.drop("rest").join(sums, "doc_number", "left").select(
        *kept, F.lit(None).alias("text"), "n_tokens", (F.col("n_common") + F.coalesce("known", F.lit(0))).alias("n_known"),
        (F.col("common_base") + F.coalesce("base", F.lit(0.0))).alias("base_score"), score.alias("score"),
        F.pow(F.lit(10.0), -score / F.col("n_tokens")).alias("perplexity"))
    return restore(scored, *results).drop("text")
