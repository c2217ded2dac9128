"""DuckDB statements that state what the tabular queries return.

They are written independently of the Spark plans (window functions for
modes, ``try_strptime`` for calendar checks) and serve as test oracles over
the same raw tables registered as views under their source names.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def _read(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def valid_date_sql(column: str) -> str:
    """DATE named by a yyyyMMdd integer column, NULL when missing or not a calendar day."""
    return (f"(CASE WHEN {column} BETWEEN 10000101 AND 99991231 "
            f"THEN CAST(try_strptime(CAST({column} AS VARCHAR), '%Y%m%d') AS DATE) END)")


PAYMENT_ROLLUP_SQL = _read("payment_rollup")
ACTIVITY_ROLLUP_SQL = _read("activity_rollup")


def _features_sql(base: str, with_label: bool) -> str:
    label = "b.is_churn, " if with_label else ""
    label_out = "CAST(is_churn AS INTEGER) AS is_churn, " if with_label else ""
    return f"""
WITH pay AS ({PAYMENT_ROLLUP_SQL}),
act AS ({ACTIVITY_ROLLUP_SQL}),
anchor AS (
  SELECT max({valid_date_sql('membership_expire_date')}) AS d
  FROM pay WHERE msno IN (SELECT msno FROM churn_labels)),
joined AS (
  SELECT b.msno, {label}m.city, m.registered_via, m.registration_init_time,
         pay.payment_method_id, pay.payment_plan_days, pay.plan_list_price,
         pay.actual_amount_paid, pay.is_auto_renew, pay.is_cancel, pay.transaction_date,
         pay.membership_expire_date, act.num_unq, act.total_secs, act.percent_25,
         act.percent_50, act.percent_100, act.date
  FROM {base} b
  LEFT JOIN member_profiles m ON m.msno = b.msno
  LEFT JOIN pay ON pay.msno = b.msno
  LEFT JOIN act ON act.msno = b.msno)
SELECT msno, {label_out}CAST(city AS BIGINT) AS city, CAST(registered_via AS BIGINT) AS registered_via,
       payment_method_id, payment_plan_days, plan_list_price, actual_amount_paid, is_auto_renew,
       is_cancel, num_unq, total_secs, percent_25, percent_50, percent_100,
       CAST(date_diff('day', {valid_date_sql('registration_init_time')}, anchor.d) AS INTEGER) AS registration_day,
       CAST(date_diff('day', {valid_date_sql('transaction_date')}, anchor.d) AS INTEGER) AS transaction_day,
       CAST(date_diff('day', {valid_date_sql('membership_expire_date')}, anchor.d) AS INTEGER) AS membership_expire_day,
       CAST(date_diff('day', {valid_date_sql('date')}, anchor.d) AS INTEGER) AS last_play_day
FROM joined CROSS JOIN anchor
"""


ACCOUNT_FEATURES_SQL = _features_sql("churn_labels", with_label=True)
SCORING_FEATURES_SQL = _features_sql("score_requests", with_label=False)

FEATURE_ANCHOR_DATE_SQL = f"""
WITH pay AS ({PAYMENT_ROLLUP_SQL})
SELECT max({valid_date_sql('membership_expire_date')}) AS anchor_date,
       CAST(count(*) AS BIGINT) AS accounts
FROM pay WHERE msno IN (SELECT msno FROM churn_labels)
"""


def _valid(column: str) -> str:
    return f"({valid_date_sql(column)} IS NOT NULL)"


SOURCE_DUPLICATE_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST(count(DISTINCT msno) + max(CASE WHEN msno IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_keys, "
    f"CAST(count(*) - count(DISTINCT msno) - max(CASE WHEN msno IS NULL THEN 1 ELSE 0 END) AS BIGINT) "
    f"AS duplicate_key_rows FROM {t}"
    for t in ("churn_labels", "score_requests", "member_profiles", "payments", "listening_logs"))

INVALID_DATE_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, msno, CAST({c} AS BIGINT) AS value "
    f"FROM {t} WHERE {c} IS NOT NULL AND NOT {_valid(c)}"
    for t, c in (("member_profiles", "registration_init_time"), ("payments", "transaction_date"),
                 ("payments", "membership_expire_date"), ("listening_logs", "date")))

LABEL_COVERAGE_AUDIT_SQL = f"""
WITH labelled AS (SELECT DISTINCT msno FROM churn_labels),
logs AS (
  SELECT msno, sum(coalesce(num_25, 0) + coalesce(num_50, 0) + coalesce(num_75, 0)
                   + coalesce(num_985, 0) + coalesce(num_100, 0)) AS plays
  FROM listening_logs WHERE {_valid('date')} GROUP BY msno)
SELECT CAST(count(*) AS BIGINT) AS labelled_accounts,
       CAST(count(*) FILTER (WHERE msno NOT IN (SELECT msno FROM member_profiles)) AS BIGINT) AS no_member_row,
       CAST(count(*) FILTER (WHERE msno NOT IN (SELECT msno FROM payments)) AS BIGINT) AS no_payment,
       CAST(count(*) FILTER (WHERE msno NOT IN (SELECT msno FROM logs)) AS BIGINT) AS no_log,
       CAST(count(*) FILTER (WHERE msno IN (SELECT msno FROM logs WHERE plays = 0)) AS BIGINT) AS zero_plays
FROM labelled
"""

AGE_VALUE_COUNTS_SQL = """
SELECT m.bd AS bd, CAST(count(*) AS BIGINT) AS rows
FROM churn_labels l JOIN member_profiles m ON m.msno = l.msno
WHERE m.bd IS NOT NULL GROUP BY m.bd
"""

DATE_MAXIMA_SQL = f"""
WITH pay AS ({PAYMENT_ROLLUP_SQL}),
act AS ({ACTIVITY_ROLLUP_SQL}),
joined AS (
  SELECT m.registration_init_time, pay.transaction_date, pay.membership_expire_date, act.date
  FROM churn_labels b
  LEFT JOIN member_profiles m ON m.msno = b.msno
  LEFT JOIN pay ON pay.msno = b.msno
  LEFT JOIN act ON act.msno = b.msno)
SELECT 'registration_init_time' AS column_name, max({valid_date_sql('registration_init_time')}) AS latest FROM joined
UNION ALL SELECT 'transaction_date', max({valid_date_sql('transaction_date')}) FROM joined
UNION ALL SELECT 'membership_expire_date', max({valid_date_sql('membership_expire_date')}) FROM joined
UNION ALL SELECT 'date', max({valid_date_sql('date')}) FROM joined
"""

LISTENING_DAILY_TOTALS_SQL = f"""
SELECT {valid_date_sql('date')} AS date, CAST(count(DISTINCT msno) AS BIGINT) AS accounts,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(sum(coalesce(num_25, 0) + coalesce(num_50, 0) + coalesce(num_75, 0)
                + coalesce(num_985, 0) + coalesce(num_100, 0)) AS BIGINT) AS plays,
       coalesce(sum(CASE WHEN NOT isnan(total_secs) THEN total_secs END), 0.0) AS total_secs
FROM listening_logs WHERE {_valid('date')} GROUP BY date
"""


def _churn_rate_sql(*columns: str) -> str:
    cols = ", ".join(columns)
    return f"""
WITH f AS ({ACCOUNT_FEATURES_SQL})
SELECT {cols}, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE is_churn = 1) AS BIGINT) AS churned,
       CAST(count(*) FILTER (WHERE is_churn = 1) AS DOUBLE) / count(*) AS churn_rate
FROM f GROUP BY {cols}
"""


CHURN_RATE_BY_CITY_SQL = _churn_rate_sql("city")
CHURN_RATE_BY_REGISTRATION_CHANNEL_SQL = _churn_rate_sql("registered_via")
CHURN_RATE_BY_PLAN_DAYS_SQL = _churn_rate_sql("payment_plan_days")
CHURN_RATE_BY_PAYMENT_METHOD_SQL = _churn_rate_sql("payment_method_id")
CHURN_RATE_BY_RENEWAL_AND_CANCEL_SQL = _churn_rate_sql("is_auto_renew", "is_cancel")

_FEATURE_TYPES = (
    ("msno", "STRING"), ("is_churn", "INT"), ("city", "BIGINT"), ("registered_via", "BIGINT"),
    ("payment_method_id", "BIGINT"), ("payment_plan_days", "BIGINT"),
    ("plan_list_price", "BIGINT"), ("actual_amount_paid", "BIGINT"), ("is_auto_renew", "INT"),
    ("is_cancel", "INT"), ("num_unq", "BIGINT"), ("total_secs", "DOUBLE"),
    ("percent_25", "DOUBLE"), ("percent_50", "DOUBLE"), ("percent_100", "DOUBLE"),
    ("registration_day", "INT"), ("transaction_day", "INT"), ("membership_expire_day", "INT"),
    ("last_play_day", "INT"))

FEATURE_MISSING_PROFILE_SQL = f"WITH f AS ({ACCOUNT_FEATURES_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, CAST(count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if t == "DOUBLE" else "") + ") AS BIGINT) AS missing FROM f"
    for c, t in _FEATURE_TYPES)


def _quarantine_condition(table: str) -> str:
    dates = {"member_profiles": ["registration_init_time"],
             "payments": ["transaction_date", "membership_expire_date"],
             "listening_logs": ["date"]}.get(table, [])
    parts = ["msno IS NULL", "msno = ''"] + [f"({c} IS NOT NULL AND NOT {_valid(c)})" for c in dates]
    return " OR ".join(parts)


INGEST_RAW_SOURCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows_read, "
    f"CAST(count(*) FILTER (WHERE NOT coalesce({_quarantine_condition(t)}, false)) AS BIGINT) AS rows_kept, "
    f"CAST(count(*) FILTER (WHERE coalesce({_quarantine_condition(t)}, false)) AS BIGINT) AS rows_quarantined "
    f"FROM {t}"
    for t in ("churn_labels", "score_requests", "member_profiles", "payments", "listening_logs"))


# ---------------------------------------------------------------------------
# Cleaning chain, split and folds
# ---------------------------------------------------------------------------

_MODE_COLS = ("city", "registered_via", "payment_method_id", "payment_plan_days",
              "is_auto_renew", "is_cancel")
_MEAN_COLS = ("plan_list_price", "actual_amount_paid", "num_unq", "total_secs", "percent_25",
              "percent_50", "percent_100", "registration_day", "transaction_day",
              "membership_expire_day", "last_play_day")


def _mode_filled_sql() -> str:
    selects = ", ".join(
        f"coalesce(f.{c}, (SELECT v FROM (SELECT {c} AS v, count(*) AS n FROM f "
        f"WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY n DESC, v LIMIT 1))) AS {c}"
        for c in _MODE_COLS)
    rest = ", ".join(f"f.{c}" for c in _MEAN_COLS)
    return f"SELECT f.msno, f.is_churn, {selects}, {rest} FROM f"


def _mean_filled_sql() -> str:
    mode = ", ".join(f"m.{c}" for c in _MODE_COLS)
    means = ", ".join(
        f"coalesce(CASE WHEN NOT isnan(CAST(m.{c} AS DOUBLE)) THEN CAST(m.{c} AS DOUBLE) END, "
        f"(SELECT avg(CASE WHEN NOT isnan(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) END) FROM m)) AS {c}"
        for c in _MEAN_COLS)
    return f"SELECT m.msno, m.is_churn, {mode}, {means} FROM m"


def _capped_sql() -> str:
    mode = ", ".join(f"e.{c}" for c in _MODE_COLS)
    caps = ", ".join(
        f"CASE WHEN e.{c} < b.m_{c} - 3 * b.s_{c} THEN b.m_{c} - 3 * b.s_{c} "
        f"WHEN e.{c} > b.m_{c} + 3 * b.s_{c} THEN b.m_{c} + 3 * b.s_{c} ELSE e.{c} END AS {c}"
        for c in _MEAN_COLS)
    bounds = ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in _MEAN_COLS)
    return (f"SELECT e.msno, e.is_churn, {mode}, {caps} FROM e "
            f"CROSS JOIN (SELECT {bounds} FROM e) b")


MODE_IMPUTATION_SQL = f"WITH f AS ({ACCOUNT_FEATURES_SQL})\n{_mode_filled_sql()}"
MEAN_IMPUTATION_SQL = (f"WITH f AS ({ACCOUNT_FEATURES_SQL}),\nm AS ({_mode_filled_sql()})\n"
                       f"{_mean_filled_sql()}")
CLEAN_FEATURES_SQL = (f"WITH f AS ({ACCOUNT_FEATURES_SQL}),\nm AS ({_mode_filled_sql()}),\n"
                      f"e AS ({_mean_filled_sql()})\n{_capped_sql()}")
OUTLIER_CAPPING_SQL = CLEAN_FEATURES_SQL


def _hash_sql(expr: str) -> str:
    return f"CAST(concat('0x', substr(md5({expr}), 1, 8)) AS BIGINT)"


HOLDOUT_SPLIT_SQL = f"""
WITH f AS ({ACCOUNT_FEATURES_SQL})
SELECT msno, is_churn, {_hash_sql("concat('0:', msno)")} / 4294967296.0 < 0.3 AS is_test FROM f
"""

STRATIFIED_FOLDS_SQL = f"""
WITH f AS ({ACCOUNT_FEATURES_SQL}),
t AS (SELECT * FROM f WHERE NOT ({_hash_sql("concat('0:', msno)")} / 4294967296.0 < 0.3)),
acc AS (SELECT DISTINCT msno, is_churn FROM t),
r AS (SELECT msno, is_churn,
             CAST((row_number() OVER (PARTITION BY is_churn
                  ORDER BY {_hash_sql("concat('0:', msno)")}, msno) - 1) % 10 AS INTEGER) AS fold
      FROM acc)
SELECT t.msno, t.is_churn, r.fold FROM t JOIN r ON r.msno = t.msno AND r.is_churn = t.is_churn
"""

_SUMMARY_COLS = ("is_churn",) + _MODE_COLS + _MEAN_COLS

FEATURE_SUMMARY_SQL = (
    f"WITH f AS ({ACCOUNT_FEATURES_SQL}),\nm AS ({_mode_filled_sql()}),\n"
    f"e AS ({_mean_filled_sql()}),\nc AS ({_capped_sql()})\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{col}' AS column_name, CAST(count({col}) AS BIGINT) AS count, "
        f"avg(CAST({col} AS DOUBLE)) AS mean, stddev_samp(CAST({col} AS DOUBLE)) AS std, "
        f"CAST(min({col}) AS DOUBLE) AS min, "
        f"quantile_cont(CAST({col} AS DOUBLE), 0.25) AS q25, "
        f"quantile_cont(CAST({col} AS DOUBLE), 0.5) AS q50, "
        f"quantile_cont(CAST({col} AS DOUBLE), 0.75) AS q75, "
        f"CAST(max({col}) AS DOUBLE) AS max FROM c"
        for col in _SUMMARY_COLS))
