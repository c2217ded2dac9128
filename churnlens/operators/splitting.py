"""Reproducible hold-out splits and stratified cross-validation folds.

Both depend only on a hash of the account key, never on partitioning or row
order, and every row of one account lands on the same side and in the same
fold.  Stratified ranks are computed without sending a class to one task: the
accounts are bucketed by the leading bits of their hash (buckets preserve the
hash order), ranked inside each bucket, and shifted by offsets taken from a
small table of bucket totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.hashing import TWO_32, unit_hash_int


def holdout_flag(df: DataFrame, key: str = "msno", test_size: float = 0.3, seed: int = 0,
                 out: str = "is_test") -> DataFrame:
    """Add ``is_test``: true when u('<seed>:<key>') < test_size."""
    return df.withColumn(out, unit_hash_int(seed, key) < F.lit(test_size * TWO_32))


def stratified_fold(df: DataFrame, key: str = "msno", label: str = "is_churn", k: int = 10,
                    seed: int = 0, buckets: int = 1024, out: str = "fold") -> DataFrame:
    """Add ``fold``: per class, the account's rank by (hash, key) modulo ``k``.

    Per class, every fold holds the floor or the ceiling of (class accounts / k)
    accounts.
    """
    accounts = (df.select(key, label).where(F.col(key).isNotNull()).distinct()
                .withColumn("_h", unit_hash_int(seed, key))
                .withColumn("_b", F.floor(F.col("_h") * F.lit(buckets) / F.lit(TWO_32))
                            .cast("int")))
    totals = accounts.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_cnt").over(
        Window.partitionBy(label).orderBy("_b")
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("_cnt")
    ranked = (accounts.join(F.broadcast(offsets), [label, "_b"])
              .withColumn("_rank", F.col("_off") - 1 + F.row_number().over(
                  Window.partitionBy(label, "_b").orderBy("_h", key)))
              .select(key, label, (F.col("_rank") % k).cast("int").alias(out)))
    return df.join(ranked, [key, label], "left")
