-- Payments per account: modal method and flags (ties to the smallest value),
-- largest plan values, earliest payment date and latest expiry.
WITH
method AS (
  SELECT msno, payment_method_id AS v FROM (
    SELECT msno, payment_method_id,
           row_number() OVER (PARTITION BY msno ORDER BY count(*) DESC, payment_method_id) AS rn
    FROM payments WHERE payment_method_id IS NOT NULL GROUP BY msno, payment_method_id)
  WHERE rn = 1),
renew AS (
  SELECT msno, is_auto_renew AS v FROM (
    SELECT msno, is_auto_renew,
           row_number() OVER (PARTITION BY msno ORDER BY count(*) DESC, is_auto_renew) AS rn
    FROM payments WHERE is_auto_renew IS NOT NULL GROUP BY msno, is_auto_renew)
  WHERE rn = 1),
cancel AS (
  SELECT msno, is_cancel AS v FROM (
    SELECT msno, is_cancel,
           row_number() OVER (PARTITION BY msno ORDER BY count(*) DESC, is_cancel) AS rn
    FROM payments WHERE is_cancel IS NOT NULL GROUP BY msno, is_cancel)
  WHERE rn = 1),
agg AS (
  SELECT msno, max(payment_plan_days) AS payment_plan_days, max(plan_list_price) AS plan_list_price,
         max(actual_amount_paid) AS actual_amount_paid, min(transaction_date) AS transaction_date,
         max(membership_expire_date) AS membership_expire_date
  FROM payments WHERE msno IS NOT NULL GROUP BY msno)
SELECT agg.msno, CAST(method.v AS BIGINT) AS payment_method_id,
       CAST(payment_plan_days AS BIGINT) AS payment_plan_days,
       CAST(plan_list_price AS BIGINT) AS plan_list_price,
       CAST(actual_amount_paid AS BIGINT) AS actual_amount_paid,
       CAST(renew.v AS INTEGER) AS is_auto_renew,
       CAST(transaction_date AS BIGINT) AS transaction_date,
       CAST(membership_expire_date AS BIGINT) AS membership_expire_date,
       CAST(cancel.v AS INTEGER) AS is_cancel
FROM agg
LEFT JOIN method ON method.msno = agg.msno
LEFT JOIN renew ON renew.msno = agg.msno
LEFT JOIN cancel ON cancel.msno = agg.msno
