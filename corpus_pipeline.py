"""From raw documents to token ids: the stages of a training corpus in order.

Each stage takes the documents its predecessor kept and returns documents with
the same columns and values, whatever further columns they have; the last one
replaces their text by token ids.  Null and empty texts pass the first stage and
fail the quality rules.  Of repeated rows one stays.  An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.llm import byte_bpe, postings, quality, simhash, toxicity
from churnlens.llm.batches import set_apart, store
from churnlens.llm.jobs import rank_file, table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model does not call toxic."""
    packed, restore = set_apart(docs, "doc_id", "text")
    model = toxicity.fit_toxicity(packed, table(spark, folder, "labels"))
    return restore(toxicity.score_toxicity(packed, model).where("not toxic"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    packed, restore = set_apart(docs, "doc_id", "text")
    model = quality.fit_quality(packed, table(spark, folder, "labels"))
    return restore(quality.judge_quality(packed, model).where("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    packed, restore = set_apart(docs, "doc_id", "text")
    return restore(simhash.keep_one(packed))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that repeat no benchmark passage."""
    packed, restore = set_apart(docs, "doc_id", "text")
    return restore(postings.contamination(packed, table(spark, folder, "benchmark")).where("not contaminated"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, in ``ids`` in place of its text."""
    packed, restore = set_apart(docs.drop("ids"), "doc_id", "text")
    encoded = byte_bpe.encode_texts(packed, byte_bpe.ByteBPE(byte_bpe.read_ranks(rank_file())))
    return restore(encoded, "ids").drop("text")


STAGES = [("toxicity", drop_toxic), ("quality", drop_low_quality), ("near_duplicates", drop_near_duplicates),
          ("decontamination", drop_contaminated), ("tokens", encode)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` under a folder, writing each stage's result before the next begins."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, folder), f"corpus-{name}")
    return docs
