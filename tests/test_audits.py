import pytest

from churnlens.plans import audits
from churnlens.plans import sql as oracle
from tests.oracle import assert_same_rows, duck

CASES = [
    ("source_duplicate_audit", oracle.SOURCE_DUPLICATE_AUDIT_SQL),
    ("invalid_date_rows", oracle.INVALID_DATE_ROWS_SQL),
    ("label_coverage_audit", oracle.LABEL_COVERAGE_AUDIT_SQL),
    ("age_value_counts", oracle.AGE_VALUE_COUNTS_SQL),
    ("date_maxima", oracle.DATE_MAXIMA_SQL),
    ("listening_daily_totals", oracle.LISTENING_DAILY_TOTALS_SQL),
    ("feature_missing_profile", oracle.FEATURE_MISSING_PROFILE_SQL),
    ("churn_rate_by_city", oracle.CHURN_RATE_BY_CITY_SQL),
    ("churn_rate_by_registration_channel", oracle.CHURN_RATE_BY_REGISTRATION_CHANNEL_SQL),
    ("churn_rate_by_plan_days", oracle.CHURN_RATE_BY_PLAN_DAYS_SQL),
    ("churn_rate_by_payment_method", oracle.CHURN_RATE_BY_PAYMENT_METHOD_SQL),
    ("churn_rate_by_renewal_and_cancel", oracle.CHURN_RATE_BY_RENEWAL_AND_CANCEL_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_audit_matches_sql(spark, sf_dir, name, sql):
    assert_same_rows(getattr(audits, name)(spark, sf_dir), duck(sf_dir, sql), rel=1e-9)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_audit_on_odd_rows(spark, odd_dir, name, sql):
    assert_same_rows(getattr(audits, name)(spark, odd_dir), duck(odd_dir, sql), rel=1e-9)
