"""Per-account roll-ups of the fact tables.

Both roll-ups are one ``groupBy(msno)`` with built-in aggregates.  Spark runs
them as a partial aggregate on each input partition, a shuffle of at most one
row per account and partition, and a final merge, so even an account holding a
large share of all rows (a shared account) is collapsed before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.dates import is_valid_yyyymmdd
from churnlens.sources.schemas import PLAY_COUNTERS


def group_mode(column: str) -> Column:
    """Most frequent non-null value of a group, ties broken by the smallest value.

    ``mode(..., deterministic=True)`` keeps one counter per distinct value in
    the aggregation buffer and merges partial buffers, so its memory is bounded
    by the number of distinct values, not by the group's size.
    """
    return F.mode(F.col(column), True).alias(column)


def payment_rollup(payments: DataFrame, key: str = "msno") -> DataFrame:
    """One row per account: modal method and flags, largest plan values, first and last dates.

    Every payment row counts, repeated rows included; dates are compared as
    ``yyyyMMdd`` integers.  A column whose values are all missing for the
    account is NULL.
    """
    return payments.where(F.col(key).isNotNull()).groupBy(key).agg(*payment_aggregates())


def payment_aggregates() -> list[Column]:
    """The aggregates of the payment roll-up, in table order."""
    return [
        group_mode("payment_method_id"),
        F.max("payment_plan_days").alias("payment_plan_days"),
        F.max("plan_list_price").alias("plan_list_price"),
        F.max("actual_amount_paid").alias("actual_amount_paid"),
        group_mode("is_auto_renew"),
        F.min("transaction_date").alias("transaction_date"),
        F.max("membership_expire_date").alias("membership_expire_date"),
        group_mode("is_cancel"),
    ]


def finite_or_null(column: str) -> Column:
    """The value, with NaN turned into NULL so that it is skipped like a missing value."""
    c = F.col(column)
    return F.when(~F.isnan(c), c)


def activity_sums(logs: DataFrame, keys: list[str]) -> DataFrame:
    """Additive listening totals per group: counters, plays and seconds.

    Invalid dates must be removed by the caller.  Missing counters count 0;
    missing or NaN seconds are skipped, and a group without any seconds sums
    to 0.
    """
    return logs.groupBy(*keys).agg(*activity_aggregates(latest="date" not in keys))


def activity_aggregates(latest: bool = True) -> list[Column]:
    """The aggregates behind :func:`activity_sums`; ``latest`` adds the last day."""
    counters = [F.sum(F.coalesce(F.col(c), F.lit(0))).alias(c) for c in PLAY_COUNTERS]
    return [
        *([F.max("date").alias("date")] if latest else []),
        F.max("num_unq").alias("num_unq"),
        F.coalesce(F.sum(finite_or_null("total_secs")), F.lit(0.0)).alias("total_secs"),
        F.count(F.lit(1)).alias("rows"),
        *counters,
    ]


def play_shares(df: DataFrame) -> DataFrame:
    """Add the shares of partly and fully played songs; NULL when nothing was played."""
    plays = sum((F.col(c) for c in PLAY_COUNTERS[1:]), F.col(PLAY_COUNTERS[0]))
    return df.withColumns({
        "percent_25": F.try_divide(F.col("num_25").cast("double"), plays),
        "percent_50": F.try_divide(F.col("num_50").cast("double"), plays),
        "percent_100": F.try_divide((F.col("num_985") + F.col("num_100")).cast("double"), plays),
    })


def valid_log_rows(logs: DataFrame) -> DataFrame:
    """Listening rows whose date names a real calendar day."""
    return logs.where(is_valid_yyyymmdd("date"))


def activity_rollup(logs: DataFrame, key: str = "msno") -> DataFrame:
    """One row per account: latest day, most distinct songs, total seconds and play shares.

    Rows with an invalid date are excluded; every other row counts, repeated
    and late rows included.  ``num_75`` enters the denominator but has no
    share of its own, so the shares need not sum to 1.
    """
    sums = activity_sums(valid_log_rows(logs).where(F.col(key).isNotNull()), [key])
    return play_shares(sums).select(
        key, "date", "num_unq", "total_secs", "percent_25", "percent_50", "percent_100")
