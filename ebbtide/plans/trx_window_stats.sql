-- Per sender: amount statistics over 7, 30 and 90 day look-backs.
WITH o AS (
  SELECT *, CAST(floor(date_diff('microsecond', TRX_DATETIME, TIMESTAMP '2024-03-31 00:00:00') / 86400000000.0) AS INTEGER) AS age
  FROM trx WHERE TRX_DATETIME < TIMESTAMP '2024-04-01 00:00:00'
)
SELECT SRC_ACCOUNT,
  CASE WHEN count(*) FILTER (WHERE age <= 7) > 0 THEN count(TRX_AMT) FILTER (WHERE age <= 7) END AS trx_count_7d,
  CASE WHEN count(*) FILTER (WHERE age <= 7) > 0 THEN coalesce(sum(TRX_AMT) FILTER (WHERE age <= 7), 0) END AS trx_amt_sum_7d,
  CASE WHEN count(*) FILTER (WHERE age <= 7) > 0 THEN avg(TRX_AMT) FILTER (WHERE age <= 7) END AS trx_amt_mean_7d,
  CASE WHEN count(*) FILTER (WHERE age <= 7) > 0 THEN coalesce(stddev_samp(TRX_AMT) FILTER (WHERE age <= 7), 0) END AS trx_amt_std_7d,
  CASE WHEN count(*) FILTER (WHERE age <= 7) > 0 THEN max(TRX_AMT) FILTER (WHERE age <= 7) END AS trx_amt_max_7d,
  CASE WHEN count(*) FILTER (WHERE age <= 30) > 0 THEN count(TRX_AMT) FILTER (WHERE age <= 30) END AS trx_count_30d,
  CASE WHEN count(*) FILTER (WHERE age <= 30) > 0 THEN coalesce(sum(TRX_AMT) FILTER (WHERE age <= 30), 0) END AS trx_amt_sum_30d,
  CASE WHEN count(*) FILTER (WHERE age <= 30) > 0 THEN avg(TRX_AMT) FILTER (WHERE age <= 30) END AS trx_amt_mean_30d,
  CASE WHEN count(*) FILTER (WHERE age <= 30) > 0 THEN coalesce(stddev_samp(TRX_AMT) FILTER (WHERE age <= 30), 0) END AS trx_amt_std_30d,
  CASE WHEN count(*) FILTER (WHERE age <= 30) > 0 THEN max(TRX_AMT) FILTER (WHERE age <= 30) END AS trx_amt_max_30d,
  CASE WHEN count(*) FILTER (WHERE age <= 90) > 0 THEN count(TRX_AMT) FILTER (WHERE age <= 90) END AS trx_count_90d,
  CASE WHEN count(*) FILTER (WHERE age <= 90) > 0 THEN coalesce(sum(TRX_AMT) FILTER (WHERE age <= 90), 0) END AS trx_amt_sum_90d,
  CASE WHEN count(*) FILTER (WHERE age <= 90) > 0 THEN avg(TRX_AMT) FILTER (WHERE age <= 90) END AS trx_amt_mean_90d,
  CASE WHEN count(*) FILTER (WHERE age <= 90) > 0 THEN coalesce(stddev_samp(TRX_AMT) FILTER (WHERE age <= 90), 0) END AS trx_amt_std_90d,
  CASE WHEN count(*) FILTER (WHERE age <= 90) > 0 THEN max(TRX_AMT) FILTER (WHERE age <= 90) END AS trx_amt_max_90d
FROM o WHERE age <= 90 GROUP BY SRC_ACCOUNT
