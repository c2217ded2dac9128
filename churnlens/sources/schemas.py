"""Declared schemas of the five raw sources and of rows that arrive later.

Dates are ``yyyyMMdd`` integers, not date types; ``msno`` is the account key.
Every column is nullable because the sources arrive dirty.
"""

from __future__ import annotations

from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CHURN_LABELS = _schema(("msno", StringType()), ("is_churn", IntegerType()))

SCORE_REQUESTS = _schema(("msno", StringType()), ("is_churn", IntegerType()))

MEMBER_PROFILES = _schema(
    ("msno", StringType()), ("city", LongType()), ("bd", LongType()), ("gender", StringType()),
    ("registered_via", LongType()), ("registration_init_time", LongType()))

PAYMENTS = _schema(
    ("msno", StringType()), ("payment_method_id", LongType()), ("payment_plan_days", LongType()),
    ("plan_list_price", LongType()), ("actual_amount_paid", LongType()),
    ("is_auto_renew", IntegerType()), ("transaction_date", LongType()),
    ("membership_expire_date", LongType()), ("is_cancel", IntegerType()))

LISTENING_LOGS = _schema(
    ("msno", StringType()), ("date", LongType()), ("num_25", LongType()), ("num_50", LongType()),
    ("num_75", LongType()), ("num_985", LongType()), ("num_100", LongType()),
    ("num_unq", LongType()), ("total_secs", DoubleType()))

SCHEMAS: dict[str, StructType] = {
    "churn_labels": CHURN_LABELS,
    "score_requests": SCORE_REQUESTS,
    "member_profiles": MEMBER_PROFILES,
    "payments": PAYMENTS,
    "listening_logs": LISTENING_LOGS,
}

SOURCE_NAMES = tuple(SCHEMAS)

# Rows that arrive after the sources above, in the same form.
SCHEMAS |= {"new_payments": PAYMENTS, "new_listening_logs": LISTENING_LOGS}

# Columns holding yyyyMMdd dates, per source.
DATE_COLUMNS: dict[str, tuple[str, ...]] = {
    "churn_labels": (),
    "score_requests": (),
    "member_profiles": ("registration_init_time",),
    "payments": ("transaction_date", "membership_expire_date"),
    "listening_logs": ("date",),
}

# The five play counters of a listening row, by share of the song played.
PLAY_COUNTERS = ("num_25", "num_50", "num_75", "num_985", "num_100")
