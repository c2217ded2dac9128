"""Jobs that apply one operator each to the corpus tables under a folder.

``job(spark, folder)`` reads ``documents``, ``labels``, ``pages``, ``benchmark``
or ``embeddings`` (``.parquet``) and returns one row per document, page or vector.  Jobs
that learn hold out the rows their docstrings name, so that results can be
judged on texts the model has not seen.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from churnlens.llm import (byte_bpe, html_text, language_id, pitman_yor, postings, quality, simhash,
                           toxicity, vector_graph)
from churnlens.llm.batches import crc_remainder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return html_text.extract_text(table(spark, folder, "pages"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a quarter, by CRC-32 of the id, is held out from learning."""
    docs, held_out = table(spark, folder, "documents").select("doc_id", "text"), crc_remainder("doc_id", 4) == 2
    labels = table(spark, folder, "labels").where(~held_out)
    model = toxicity.fit_toxicity(docs, labels)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        F.col("toxic").cast("int").alias("predicted"), F.size("toxic_spans").alias("n_toxic_words"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = quality.fit_quality(docs, table(spark, folder, "labels"))
    return quality.judge_quality(docs, model).select("doc_id", *quality.COUNTS, "base_failed", "kept", "quality")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter, by CRC-32 of the id, is held out from learning."""
    docs, held_out = table(spark, folder, "documents").select("doc_id", "text", "lang"), crc_remainder("doc_id", 4) == 2
    network = language_id.fit_language_id(docs.where(~held_out))
    return language_id.identify_language(docs.drop("lang"), network).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id of its group."""
    found = simhash.near_duplicates(table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", simhash.hex_print(F.col("fingerprint")).alias("fingerprint"), "component_id")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat a benchmark text, a digest of the texts' ids, and texts met out of order."""
    found = postings.contamination(table(spark, folder, "documents").select("doc_id", "text"),
                                   table(spark, folder, "benchmark"), slack=5)
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "n_near")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of every document; a seventh, by CRC-32 of the id, is held out from learning."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    docs = docs.withColumn("held_out", crc_remainder("doc_id", 7) == 2)
    model = pitman_yor.fit_model(docs.where(~F.col("held_out")))
    return pitman_yor.score_texts(docs, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score", "score", "perplexity")


def rank_file(folder: str | None = None) -> str:
    """Path of the byte-level rank file in a tokenizer folder, by default that of ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the bytes they decode to."""
    bpe = byte_bpe.ByteBPE(byte_bpe.read_ranks(rank_file()))
    encoded = byte_bpe.encode_texts(table(spark, folder, "documents").select("doc_id", "text"), bpe).drop("text")
    decoded = byte_bpe.decode_ids(byte_bpe.ids_digest(encoded), bpe)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids_sha256",
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links of every vector to near duplicates, and the smallest id of its group."""
    return vector_graph.near_duplicate_vectors(table(spark, folder, "embeddings"))
