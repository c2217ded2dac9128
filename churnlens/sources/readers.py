"""Readers for the raw sources, always with a declared schema."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from churnlens.sources.schemas import SCHEMAS, SOURCE_NAMES


def source_path(base_dir: str, name: str) -> str:
    """Location of source ``name`` under ``base_dir`` (one Parquet file or folder)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_source(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw source from Parquet with its declared schema.

    Only the columns a plan uses are read: the scan is lazy and Catalyst prunes
    the rest and pushes filters into the Parquet reader.
    """
    if name not in SCHEMAS:
        raise ValueError(f"unknown source {name!r}; expected one of {sorted(SCHEMAS)}")
    return spark.read.schema(SCHEMAS[name]).parquet(source_path(base_dir, name))


def read_stream(spark: SparkSession, source: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """The files of a folder (or glob) as a stream, in batches of so many files or else of up to 1 GB.

    A batch has a fixed cost in tasks and state, so the number of batches
    should follow the data and not how many files it comes in.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", 1 << 30)
    return spark.readStream.schema(schema).option(*limit).parquet(source)


def read_sources(spark: SparkSession, base_dir: str, names=None) -> dict[str, DataFrame]:
    """Read several raw sources at once, keyed by name."""
    return {name: read_source(spark, base_dir, name) for name in (names or SOURCE_NAMES)}


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files with a header row into declared types.

    Columns are found by their names in the header, so their order does not
    matter as long as the files of one folder agree; columns that the schema
    does not name are left out.  Quotes inside quoted fields are doubled, and such
    fields may hold line breaks, which leaves each file to one task.  An empty
    field is missing, quoted or not, and so is a NaN; everything else stays as it
    is.  A value that does not fit its type is an error.
    """
    options = dict(header=True, multiLine=True, quote='"', escape='"', encoding="UTF-8", mode="FAILFAST",
                   ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    names = spark.read.options(**options).csv(path).columns
    absent = [f.name for f in schema.fields if f.name not in names]
    if absent:
        raise ValueError(f"{path} has no column {', '.join(absent)}")
    texts = StructType([StructField(name, StringType()) for name in names])
    rows = spark.read.options(**options, enforceSchema=False).schema(texts).csv(path)

    def typed(f: StructField) -> Column:
        value = F.when(F.col(f.name) != "", F.col(f.name)).cast(f.dataType)
        return (F.when(~F.isnan(value), value) if isinstance(f.dataType, DoubleType) else value).alias(f.name)

    return rows.select(*map(typed, schema.fields))


def value_counts_by_column(df: DataFrame) -> DataFrame:
    """Per column its type, rows, missing values and exact number of different values."""
    cells = F.explode(F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString().upper())
                                         .alias("data_type"), F.col(f.name).cast("string").alias("value"))
                                for f in df.schema.fields]))
    counted = df.select(cells.alias("c")).groupBy("c.column_name", "c.data_type", "c.value").agg(F.count("*").alias("n"))
    return counted.groupBy("column_name", "data_type").agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("missing"),
        F.count("value").alias("distinct_values"))


def load_csv_sources(spark: SparkSession, csv_dir: str, out_dir: str, names=SOURCE_NAMES) -> DataFrame:
    """Write one typed Parquet table per source from ``csv_dir/<source>.csv``, and profile their columns.

    The tables lie where :func:`read_source` finds them under ``out_dir``.
    """
    profiles = []
    for name in names:
        read_csv(spark, os.path.join(csv_dir, f"{name}.csv"), SCHEMAS[name]).write.parquet(source_path(out_dir, name))
        profiles.append(value_counts_by_column(read_source(spark, out_dir, name))
                        .select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, profiles)
