"""Ingest: validate raw sources, keep valid rows, quarantine the rest.

A row is quarantined when its account key is missing or empty, or when a date
column holds a value that is not a real calendar day.  Nothing else is
changed: repeated rows, impossible ages and wild numbers pass through.  Each
source is scanned once and written once, partitioned by status, so the clean
table and the quarantine come out of the same pass; a rerun overwrites both.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.dates import is_valid_yyyymmdd
from churnlens.sources.readers import read_source
from churnlens.sources.schemas import DATE_COLUMNS, SCHEMAS, SOURCE_NAMES

CLEAN = "clean"
QUARANTINE = "quarantine"


def failed_rule(name: str, key: str = "msno") -> Column:
    """The first rule a row of source ``name`` breaks, or NULL for a valid row."""
    rule = F.when(F.col(key).isNull() | (F.col(key) == ""), F.lit("missing_key"))
    for c in DATE_COLUMNS[name]:
        rule = rule.when(F.col(c).isNotNull() & ~is_valid_yyyymmdd(c), F.lit(f"invalid_date:{c}"))
    return rule


def ingest_source(df: DataFrame, name: str, out_dir: str) -> None:
    """Write the valid and quarantined rows of one source under ``out_dir/name``."""
    flagged = df.withColumn("failed_rule", failed_rule(name)).withColumn(
        "status", F.when(F.col("failed_rule").isNull(), F.lit(CLEAN)).otherwise(F.lit(QUARANTINE)))
    (flagged.write.mode("overwrite").partitionBy("status")
     .parquet(os.path.join(out_dir, name)))


def set_aside_invalid(spark: SparkSession, base_dir: str, names: tuple[str, ...], out_dir: str) -> None:
    """Write the rows of sources that break a rule, with that rule, under ``out_dir/<source>``."""
    for name in names:
        (read_source(spark, base_dir, name).withColumn("failed_rule", failed_rule(name))
         .where("failed_rule is not null").write.mode("overwrite").parquet(os.path.join(out_dir, name)))


def read_clean(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The clean table of one source, with exactly its declared columns."""
    path = os.path.join(out_dir, name, f"status={CLEAN}")
    return spark.read.parquet(path).select(*[f.name for f in SCHEMAS[name].fields])


def read_quarantine(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Quarantined rows of one source with the rule each one broke; no rows if none did."""
    written = spark.read.parquet(os.path.join(out_dir, name))
    return written.where(F.col("status") == QUARANTINE).drop("status")


def ingest_counts(spark: SparkSession, out_dir: str, names=SOURCE_NAMES) -> DataFrame:
    """rows_read, rows_kept and rows_quarantined per source, from the written outputs."""
    parts = []
    for name in names:
        written = spark.read.parquet(os.path.join(out_dir, name))
        parts.append(written.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).cast("long").alias("rows_read"),
            F.count_if(F.col("status") == CLEAN).cast("long").alias("rows_kept"),
            F.count_if(F.col("status") == QUARANTINE).cast("long").alias("rows_quarantined")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def ingest_sources(spark: SparkSession, base_dir: str, out_dir: str,
                   names=SOURCE_NAMES) -> DataFrame:
    """Read each source with its declared schema, split it, and report the counts."""
    for name in names:
        ingest_source(read_source(spark, base_dir, name), name, out_dir)
    return ingest_counts(spark, out_dir, names)
