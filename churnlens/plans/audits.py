"""Data-quality audits and descriptive reports over the raw sources.

These are the checks an analyst runs before modelling: duplicate keys,
invalid dates, label coverage, the age field, missing values, daily listening
totals and churn rates by segment.  Each is one or a few scans with built-in
aggregates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.functions.dates import is_valid_yyyymmdd, yyyymmdd_to_date
from churnlens.operators.profiling import column_profile, duplicate_key_counts, population_stability, tenths
from churnlens.operators.rollups import activity_rollup, activity_sums, payment_rollup
from churnlens.plans.features import (FEATURE_COLUMNS, join_accounts, labelled_features, scoring_inputs,
                                      stored_features)
from churnlens.plans.preparation import CATEGORY_COLUMNS
from churnlens.sources.readers import read_source
from churnlens.sources.schemas import DATE_COLUMNS, PLAY_COUNTERS, SOURCE_NAMES


def source_duplicate_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per raw source: rows, distinct account keys and rows repeating an earlier key."""
    parts = [duplicate_key_counts(read_source(spark, base_dir, name).select("msno"), "msno", name)
             for name in SOURCE_NAMES]
    return reduce(DataFrame.unionByName, parts)


def invalid_dates(df: DataFrame, table_name: str, columns, key: str = "msno") -> DataFrame:
    """One row per source row and date column holding a non-null value that is not a calendar day."""
    parts = [df.where(F.col(c).isNotNull() & ~is_valid_yyyymmdd(c)).select(
        F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
        F.col(key).alias("msno"), F.col(c).cast("long").alias("value")) for c in columns]
    return reduce(DataFrame.unionByName, parts)


def invalid_date_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every date value in the raw sources that is not a real calendar day."""
    parts = [invalid_dates(read_source(spark, base_dir, name), name, cols)
             for name, cols in DATE_COLUMNS.items() if cols]
    return reduce(DataFrame.unionByName, parts)


def label_coverage_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many labelled accounts lack a profile, a payment or listening, or never played."""
    labels = read_source(spark, base_dir, "churn_labels").select("msno").distinct()
    members = (read_source(spark, base_dir, "member_profiles").select("msno").distinct()
               .withColumn("has_member", F.lit(True)))
    payments = (read_source(spark, base_dir, "payments").select("msno").distinct()
                .withColumn("has_payment", F.lit(True)))
    logs = read_source(spark, base_dir, "listening_logs")
    plays = sum((F.col(c) for c in PLAY_COUNTERS[1:]), F.col(PLAY_COUNTERS[0]))
    listened = (activity_sums(logs.where(is_valid_yyyymmdd("date")), ["msno"])
                .select("msno", (plays == 0).alias("zero_plays"))
                .withColumn("has_log", F.lit(True)))
    joined = (labels.join(members, "msno", "left").join(payments, "msno", "left")
              .join(listened, "msno", "left"))
    return joined.agg(
        F.count(F.lit(1)).cast("long").alias("labelled_accounts"),
        F.count_if(F.col("has_member").isNull()).cast("long").alias("no_member_row"),
        F.count_if(F.col("has_payment").isNull()).cast("long").alias("no_payment"),
        F.count_if(F.col("has_log").isNull()).cast("long").alias("no_log"),
        F.count_if(F.coalesce(F.col("zero_plays"), F.lit(False))).cast("long").alias("zero_plays"),
    )


def age_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each stated age occurs among labelled accounts' member rows."""
    labels = read_source(spark, base_dir, "churn_labels").select("msno")
    members = read_source(spark, base_dir, "member_profiles").select("msno", "bd")
    return (labels.join(members, "msno").where(F.col("bd").isNotNull())
            .groupBy("bd").agg(F.count(F.lit(1)).alias("rows"))
            .orderBy(F.desc("rows"), "bd"))


def date_maxima(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest valid value of each date column of the joined labelled table."""
    src = {name: read_source(spark, base_dir, name)
           for name in ("churn_labels", "member_profiles", "payments", "listening_logs")}
    joined = join_accounts(src["churn_labels"], src["member_profiles"],
                           payment_rollup(src["payments"]), activity_rollup(src["listening_logs"]))
    columns = ("registration_init_time", "transaction_date", "membership_expire_date", "date")
    one = joined.agg(*[F.max(yyyymmdd_to_date(c)).alias(c) for c in columns])
    return one.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("latest")) for c in columns
    ])).alias("r")).select("r.*")


def feature_missing_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type and number of missing values of each column of the feature table, before filling."""
    features, _ = labelled_features(spark, base_dir)
    return column_profile(features)


def listening_daily_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per valid listening day: distinct accounts, rows, songs played and seconds."""
    logs = read_source(spark, base_dir, "listening_logs")
    return daily_totals(logs.where(is_valid_yyyymmdd("date")))


def daily_totals(valid_logs: DataFrame) -> DataFrame:
    """Daily totals from rows already known to have valid dates.

    Distinct accounts are counted exactly in two steps: first per (day,
    account), which also pre-aggregates a heavy account's many rows, then per
    day.
    """
    per_account = activity_sums(valid_logs, ["date", "msno"])
    plays = sum((F.col(c) for c in PLAY_COUNTERS[1:]), F.col(PLAY_COUNTERS[0]))
    return (per_account.groupBy("date").agg(
        F.count(F.lit(1)).cast("long").alias("accounts"),
        F.sum("rows").cast("long").alias("rows"),
        F.sum(plays).cast("long").alias("plays"),
        F.sum("total_secs").alias("total_secs"))
        .select(yyyymmdd_to_date("date").alias("date"), "accounts", "rows", "plays",
                "total_secs"))


def churn_rate_by(features: DataFrame, *columns: str) -> DataFrame:
    """Rows, churned rows and churn rate per value of the given columns (NULL is a value)."""
    return (features.groupBy(*columns).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(F.col("is_churn") == 1).cast("long").alias("churned"))
        .withColumn("churn_rate", F.col("churned") / F.col("rows"))
        .orderBy(*columns))


def churn_rate_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churn rate of labelled accounts by city code."""
    return churn_rate_by(labelled_features(spark, base_dir)[0], "city")


def churn_rate_by_registration_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churn rate of labelled accounts by registration channel."""
    return churn_rate_by(labelled_features(spark, base_dir)[0], "registered_via")


def churn_rate_by_plan_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churn rate of labelled accounts by longest plan length in days."""
    return churn_rate_by(labelled_features(spark, base_dir)[0], "payment_plan_days")


def churn_rate_by_payment_method(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churn rate of labelled accounts by most frequent payment method."""
    return churn_rate_by(labelled_features(spark, base_dir)[0], "payment_method_id")


def churn_rate_by_renewal_and_cancel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churn rate of labelled accounts by their modal auto-renewal and cancellation flags."""
    return churn_rate_by(labelled_features(spark, base_dir)[0], "is_auto_renew", "is_cancel")


def ingest_raw_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the five sources with declared schemas into clean tables and a quarantine."""
    from churnlens.session import work_dir
    from churnlens.sources.ingest import ingest_sources

    return ingest_sources(spark, base_dir, work_dir(spark, "ingest"))


def churn_rate_by_listening_decile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churn rate per decile of total listening seconds and of days since the last play.

    Decile 1 holds the least listening or the most recent plays; equal values
    share a decile, and accounts without a value form a group of their own.
    """
    rows, _ = stored_features(spark, base_dir)
    measures = ["total_secs", "last_play_day"]
    parts = []
    for measure, starts in tenths(rows, measures, by_end=False).items():
        value, n = F.col(measure).cast("double"), rows.where(F.col(measure).isNotNull()).count()
        parts.append(rows.select(F.lit(measure).alias("measure"), value.alias("value"), "is_churn", F.size(F.filter(
            F.array(*map(F.lit, starts)).cast("array<double>"), lambda start: start <= value)).alias("group"),
            F.lit(n).alias("n")))
    grouped = (parts[0].unionByName(parts[1]).withColumn("group", F.when(F.col("value").isNotNull(), F.col("group")))
               .groupBy("measure", "group", "n").agg(
        F.min("value").alias("lowest_value"), F.count("*").alias("rows"),
        F.count_if(F.col("is_churn") == 1).alias("churned")))
    # A group's decile follows from the rows of the groups before it.
    before = F.coalesce(F.sum("rows").over(Window.partitionBy("measure", F.col("group").isNull()).orderBy("group")
                                           .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    decile = F.when(F.col("group").isNotNull(), (1 + F.floor(10 * before / F.col("n"))).cast("int"))
    return grouped.select("measure", decile.alias("decile"), "lowest_value", "rows", "churned",
                          (F.col("churned") / F.col("rows")).alias("churn_rate"))


def feature_drift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Population stability of every feature between labelled accounts and those awaiting a score."""
    found = population_stability(stored_features(spark, base_dir)[0], scoring_inputs(spark, base_dir),
                                 list(CATEGORY_COLUMNS), [c for c in FEATURE_COLUMNS if c not in CATEGORY_COLUMNS])
    return found.select("feature", "psi", F.col("expected_missing").alias("labelled_missing"),
                        F.col("actual_missing").alias("scoring_missing"))
