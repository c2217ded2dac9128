-- Membership terms with their outcome and the features known on the day of payment,
-- each worked out afresh from all earlier rows.
WITH
pay AS (
  SELECT *, CASE WHEN transaction_date BETWEEN 10000101 AND 99991231
            THEN CAST(try_strptime(CAST(transaction_date AS VARCHAR), '%Y%m%d') AS DATE) END AS paid,
         CASE WHEN membership_expire_date BETWEEN 10000101 AND 99991231
            THEN CAST(try_strptime(CAST(membership_expire_date AS VARCHAR), '%Y%m%d') AS DATE) END AS ends
  FROM (SELECT * FROM payments UNION ALL SELECT * FROM new_payments)),
logs AS (
  SELECT * FROM (
    SELECT *, CASE WHEN date BETWEEN 10000101 AND 99991231
              THEN CAST(try_strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE) END AS played
    FROM (SELECT * FROM listening_logs UNION ALL SELECT * FROM new_listening_logs))
  WHERE played IS NOT NULL),
term AS (
  SELECT msno, paid AS paid_on, max(ends) AS expires_on FROM pay
  WHERE coalesce(is_cancel, 0) = 0 AND ends >= paid GROUP BY msno, paid),
known AS (SELECT * FROM term WHERE expires_on + 30 <= (SELECT max(paid_on) FROM term)),
past AS (SELECT t.msno, t.paid_on, p.* EXCLUDE (msno) FROM known t JOIN pay p ON p.msno = t.msno AND p.paid <= t.paid_on),
method AS (
  SELECT msno, paid_on, payment_method_id AS v,
         row_number() OVER (PARTITION BY msno, paid_on ORDER BY count(*) DESC, payment_method_id) AS rn
  FROM past WHERE payment_method_id IS NOT NULL GROUP BY msno, paid_on, payment_method_id),
renew AS (
  SELECT msno, paid_on, is_auto_renew AS v,
         row_number() OVER (PARTITION BY msno, paid_on ORDER BY count(*) DESC, is_auto_renew) AS rn
  FROM past WHERE is_auto_renew IS NOT NULL GROUP BY msno, paid_on, is_auto_renew),
cancel AS (
  SELECT msno, paid_on, is_cancel AS v,
         row_number() OVER (PARTITION BY msno, paid_on ORDER BY count(*) DESC, is_cancel) AS rn
  FROM past WHERE is_cancel IS NOT NULL GROUP BY msno, paid_on, is_cancel),
bought AS (
  SELECT msno, paid_on, max(payment_plan_days) AS plan_days, max(plan_list_price) AS price,
         max(actual_amount_paid) AS amount, min(paid) AS first_paid, max(membership_expire_date) AS expire
  FROM past GROUP BY msno, paid_on),
heard AS (
  SELECT t.msno, t.paid_on, max(num_unq) AS num_unq, max(played) AS played,
         coalesce(sum(CASE WHEN isnan(total_secs) THEN NULL ELSE total_secs END), 0) AS total_secs,
         sum(coalesce(num_25, 0)) AS n25, sum(coalesce(num_50, 0)) AS n50,
         sum(coalesce(num_985, 0) + coalesce(num_100, 0)) AS n100,
         sum(coalesce(num_25, 0) + coalesce(num_50, 0) + coalesce(num_75, 0) + coalesce(num_985, 0)
             + coalesce(num_100, 0)) AS plays
  FROM known t JOIN logs l ON l.msno = t.msno AND l.played <= t.paid_on GROUP BY t.msno, t.paid_on)
SELECT t.msno, t.paid_on, t.expires_on,
       CASE WHEN EXISTS (SELECT 1 FROM term n WHERE n.msno = t.msno AND n.paid_on > t.paid_on
                         AND n.paid_on <= t.expires_on + 30) THEN 0 ELSE 1 END AS is_churn,
       m.city, m.registered_via, method.v AS payment_method_id, plan_days AS payment_plan_days,
       price AS plan_list_price, amount AS actual_amount_paid, renew.v AS is_auto_renew, cancel.v AS is_cancel,
       num_unq, total_secs, n25 / nullif(plays, 0) AS percent_25, n50 / nullif(plays, 0) AS percent_50,
       n100 / nullif(plays, 0) AS percent_100,
       date_diff('day', CASE WHEN registration_init_time BETWEEN 10000101 AND 99991231 THEN
         CAST(try_strptime(CAST(registration_init_time AS VARCHAR), '%Y%m%d') AS DATE) END, t.paid_on) AS registration_day,
       date_diff('day', first_paid, t.paid_on) AS transaction_day,
       date_diff('day', CASE WHEN expire BETWEEN 10000101 AND 99991231 THEN
         CAST(try_strptime(CAST(expire AS VARCHAR), '%Y%m%d') AS DATE) END, t.paid_on) AS membership_expire_day,
       date_diff('day', played, t.paid_on) AS last_play_day
FROM known t
LEFT JOIN member_profiles m ON m.msno = t.msno
LEFT JOIN method ON method.msno = t.msno AND method.paid_on = t.paid_on AND method.rn = 1
LEFT JOIN renew ON renew.msno = t.msno AND renew.paid_on = t.paid_on AND renew.rn = 1
LEFT JOIN cancel ON cancel.msno = t.msno AND cancel.paid_on = t.paid_on AND cancel.rn = 1
LEFT JOIN bought ON bought.msno = t.msno AND bought.paid_on = t.paid_on
LEFT JOIN heard ON heard.msno = t.msno AND heard.paid_on = t.paid_on
