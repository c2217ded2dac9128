-- Listening per account over rows with a real calendar date: latest day,
-- most distinct songs, seconds (NaN and NULL skipped) and play shares.
WITH valid AS (
  SELECT * FROM listening_logs
  WHERE date BETWEEN 10000101 AND 99991231
    AND try_strptime(CAST(date AS VARCHAR), '%Y%m%d') IS NOT NULL),
sums AS (
  SELECT msno, max(date) AS date, max(num_unq) AS num_unq,
         coalesce(sum(CASE WHEN NOT isnan(total_secs) THEN total_secs END), 0.0) AS total_secs,
         sum(coalesce(num_25, 0)) AS n25, sum(coalesce(num_50, 0)) AS n50,
         sum(coalesce(num_75, 0)) AS n75, sum(coalesce(num_985, 0)) AS n985,
         sum(coalesce(num_100, 0)) AS n100
  FROM valid WHERE msno IS NOT NULL GROUP BY msno)
SELECT msno, CAST(date AS BIGINT) AS date, CAST(num_unq AS BIGINT) AS num_unq,
       CAST(total_secs AS DOUBLE) AS total_secs,
       CAST(n25 AS DOUBLE) / nullif(n25 + n50 + n75 + n985 + n100, 0) AS percent_25,
       CAST(n50 AS DOUBLE) / nullif(n25 + n50 + n75 + n985 + n100, 0) AS percent_50,
       CAST(n985 + n100 AS DOUBLE) / nullif(n25 + n50 + n75 + n985 + n100, 0) AS percent_100
FROM sums
