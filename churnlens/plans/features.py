"""Account feature tables: one row per labelled (or to-be-scored) account.

The table starts from the accounts, left-joins every member row of the
account, its payment roll-up and its listening roll-up, and turns the four
date columns into whole days before a shared anchor date.  The anchor is the
latest valid membership expiry among the labelled accounts; it is fitted once
on the labelled table and stored, so scoring batches measure against the same
day.

At scale all three joins are on ``msno``.  The roll-ups come out of their
aggregation already hash-partitioned by ``msno``, so the sort-merge joins only
shuffle the label and member sides; adaptive execution turns a side that turns
out small at run time into a broadcast.
"""

from __future__ import annotations

import datetime as _dt
import json
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.dates import days_to_anchor, yyyymmdd_to_date
from churnlens.operators.rollups import activity_rollup, payment_rollup
from churnlens.session import stored_once, work_dir
from churnlens.sources.ingest import set_aside_invalid
from churnlens.sources.readers import read_source, source_path

# Member attributes kept in the feature table (bd and gender are left out:
# more than half of them are missing or wrong).
MEMBER_COLUMNS = ("city", "registered_via", "registration_init_time")

# The date columns and the day-offset features derived from them.
DAY_FEATURES = (
    ("registration_init_time", "registration_day"),
    ("transaction_date", "transaction_day"),
    ("membership_expire_date", "membership_expire_day"),
    ("date", "last_play_day"),
)

# The 17 features in table order.
FEATURE_COLUMNS = (
    "city", "registered_via", "payment_method_id", "payment_plan_days", "plan_list_price",
    "actual_amount_paid", "is_auto_renew", "is_cancel", "num_unq", "total_secs", "percent_25",
    "percent_50", "percent_100", "registration_day", "transaction_day",
    "membership_expire_day", "last_play_day",
)


@dataclass(frozen=True)
class AnchorDate:
    """The day all day-offset features are measured against."""

    anchor_date: _dt.date | None
    accounts: int

    def to_json(self) -> str:
        return json.dumps({
            "anchor_date": self.anchor_date.isoformat() if self.anchor_date else None,
            "accounts": self.accounts,
        })

    @staticmethod
    def from_json(text: str) -> "AnchorDate":
        data = json.loads(text)
        day = _dt.date.fromisoformat(data["anchor_date"]) if data["anchor_date"] else None
        return AnchorDate(day, int(data["accounts"]))


def anchor_frame(labels: DataFrame, payments_by_account: DataFrame, key: str = "msno") -> DataFrame:
    """One row: the latest valid expiry over labelled accounts' payment roll-ups, and their count."""
    labelled = labels.select(key).where(F.col(key).isNotNull()).distinct()
    joined = payments_by_account.join(labelled, key, "left_semi")
    return joined.agg(
        F.max(yyyymmdd_to_date("membership_expire_date")).alias("anchor_date"),
        F.count(F.lit(1)).alias("accounts"),
    )


def fit_anchor(labels: DataFrame, payments_by_account: DataFrame) -> AnchorDate:
    """Compute the anchor once (one small aggregate job) so it can be stored and reused."""
    row = anchor_frame(labels, payments_by_account).first()
    return AnchorDate(row["anchor_date"], int(row["accounts"]))


def join_accounts(base: DataFrame, members: DataFrame, payments_by_account: DataFrame,
                  activity_by_account: DataFrame, label: str | None = "is_churn",
                  key: str = "msno") -> DataFrame:
    """Accounts with every member row and their roll-ups, raw dates kept."""
    head = [key] + ([label] if label else [])
    accounts = base.select(*head)
    member_rows = members.select(key, *MEMBER_COLUMNS).where(F.col(key).isNotNull())
    return (accounts.join(member_rows, key, "left")
            .join(payments_by_account, key, "left")
            .join(activity_by_account, key, "left"))


def assemble_features(base: DataFrame, members: DataFrame, payments_by_account: DataFrame,
                      activity_by_account: DataFrame, anchor: AnchorDate,
                      label: str | None = "is_churn", key: str = "msno") -> DataFrame:
    """Join accounts to member rows and roll-ups and derive the day offsets.

    ``n`` member rows of an account give ``n`` output rows; an account without
    one gets NULL member columns.  Nothing is filled or capped here.
    """
    head = [key] + ([label] if label else [])
    joined = join_accounts(base, members, payments_by_account, activity_by_account, label, key)
    day_columns = {out: days_to_anchor(src, anchor.anchor_date) if anchor.anchor_date
                   else F.lit(None).cast("int") for src, out in DAY_FEATURES}
    return joined.withColumns(day_columns).select(*head, *FEATURE_COLUMNS)


def build_account_features(labels: DataFrame, members: DataFrame, payments: DataFrame,
                           logs: DataFrame, anchor: AnchorDate | None = None
                           ) -> tuple[DataFrame, AnchorDate]:
    """The modelling table of labelled accounts, with its (fitted or given) anchor."""
    pay = payment_rollup(payments)
    act = activity_rollup(logs)
    if anchor is None:
        anchor = fit_anchor(labels, pay)
    return assemble_features(labels, members, pay, act, anchor), anchor


def build_scoring_features(requests: DataFrame, members: DataFrame, payments: DataFrame,
                           logs: DataFrame, anchor: AnchorDate) -> DataFrame:
    """The same features for accounts awaiting a score, against the labelled table's anchor."""
    pay = payment_rollup(payments)
    act = activity_rollup(logs)
    return assemble_features(requests, members, pay, act, anchor, label=None)


def save_feature_table(features: DataFrame, anchor: AnchorDate, path: str) -> None:
    """Write the feature table and store its anchor date beside it."""
    features.write.mode("overwrite").parquet(os.path.join(path, "rows"))
    spark = features.sparkSession
    (spark.createDataFrame([(anchor.to_json(),)], "value string")
     .coalesce(1).write.mode("overwrite").text(os.path.join(path, "anchor")))


def load_feature_table(spark: SparkSession, path: str) -> tuple[DataFrame, AnchorDate]:
    """Read a table written by :func:`save_feature_table` with its anchor."""
    rows = spark.read.parquet(os.path.join(path, "rows"))
    text = spark.read.text(os.path.join(path, "anchor")).first()["value"]
    return rows, AnchorDate.from_json(text)


def labelled_inputs(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {name: read_source(spark, base_dir, name)
            for name in ("churn_labels", "member_profiles", "payments", "listening_logs")}


def labelled_features(spark: SparkSession, base_dir: str) -> tuple[DataFrame, AnchorDate]:
    """Account features of the labelled accounts under ``base_dir`` (not written)."""
    src = labelled_inputs(spark, base_dir)
    return build_account_features(src["churn_labels"], src["member_profiles"],
                                  src["payments"], src["listening_logs"])


# ---------------------------------------------------------------------------
# Result tables
# ---------------------------------------------------------------------------

def account_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Modelling table: each labelled account with its label, member rows, roll-ups and day offsets.

    The table is written with its anchor date and read back, which also cuts
    the lineage for every later step.  Source rows with an invalid date are
    written beside it, in ``quarantine``.
    """
    features, anchor = labelled_features(spark, base_dir)
    path = work_dir(spark, "account_features")
    set_aside_invalid(spark, base_dir, ("member_profiles", "payments", "listening_logs"), os.path.join(path, "quarantine"))
    save_feature_table(features, anchor, path)
    rows, _ = load_feature_table(spark, path)
    return rows


LABELLED_SOURCES = ("churn_labels", "member_profiles", "payments", "listening_logs")


def stored_features(spark: SparkSession, base_dir: str) -> tuple[DataFrame, AnchorDate]:
    """The labelled feature table and its anchor date, worked out once for given sources."""
    folder = stored_once(spark, "features", [source_path(base_dir, s) for s in LABELLED_SOURCES],
                         lambda path: save_feature_table(*labelled_features(spark, base_dir), path))
    return load_feature_table(spark, folder)


def scoring_inputs(spark: SparkSession, base_dir: str, payments: DataFrame | None = None,
                   logs: DataFrame | None = None) -> DataFrame:
    """Features of the accounts awaiting a score, against the stored anchor of the labelled table."""
    _, anchor = stored_features(spark, base_dir)
    return build_scoring_features(
        read_source(spark, base_dir, "score_requests"), read_source(spark, base_dir, "member_profiles"),
        read_source(spark, base_dir, "payments") if payments is None else payments,
        read_source(spark, base_dir, "listening_logs") if logs is None else logs, anchor)


def scoring_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Features of the accounts awaiting a score, against the stored labelled anchor."""
    path = work_dir(spark, "scoring_features")
    save_feature_table(scoring_inputs(spark, base_dir), stored_features(spark, base_dir)[1], path)
    return load_feature_table(spark, path)[0]


def feature_anchor_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """The anchor date of the labelled table and how many labelled accounts have payments."""
    labels = read_source(spark, base_dir, "churn_labels")
    pay = payment_rollup(read_source(spark, base_dir, "payments"))
    return anchor_frame(labels, pay)


def payment_rollup_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments rolled up to one row per account."""
    return payment_rollup(read_source(spark, base_dir, "payments"))


def activity_rollup_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily listening rolled up to one row per account; log rows with an invalid date are set aside."""
    set_aside_invalid(spark, base_dir, ("listening_logs",), work_dir(spark, "activity_quarantine"))
    return activity_rollup(read_source(spark, base_dir, "listening_logs"))
