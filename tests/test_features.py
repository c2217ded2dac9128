from churnlens.plans import features
from churnlens.plans.sql import (ACCOUNT_FEATURES_SQL, ACTIVITY_ROLLUP_SQL,
                                 FEATURE_ANCHOR_DATE_SQL, PAYMENT_ROLLUP_SQL,
                                 SCORING_FEATURES_SQL)
from tests.oracle import assert_same_rows, duck


def test_payment_rollup_matches_sql(spark, sf_dir):
    assert_same_rows(features.payment_rollup_table(spark, sf_dir), duck(sf_dir, PAYMENT_ROLLUP_SQL))


def test_activity_rollup_matches_sql(spark, sf_dir):
    assert_same_rows(features.activity_rollup_table(spark, sf_dir),
                     duck(sf_dir, ACTIVITY_ROLLUP_SQL), rel=1e-9)


def test_account_features_matches_sql(spark, sf_dir):
    assert_same_rows(features.account_features(spark, sf_dir), duck(sf_dir, ACCOUNT_FEATURES_SQL))


def test_account_features_on_odd_rows(spark, odd_dir):
    assert_same_rows(features.account_features(spark, odd_dir), duck(odd_dir, ACCOUNT_FEATURES_SQL))


def test_scoring_features_matches_sql(spark, sf_dir):
    assert_same_rows(features.scoring_features(spark, sf_dir), duck(sf_dir, SCORING_FEATURES_SQL))


def test_anchor_matches_sql(spark, sf_dir):
    assert_same_rows(features.feature_anchor_date(spark, sf_dir),
                     duck(sf_dir, FEATURE_ANCHOR_DATE_SQL))
