-- Percent of labelled accounts missing each profiled feature, sparse above 50%.
WITH o AS (
  SELECT *, CAST(floor(date_diff('microsecond', TRX_DATETIME, TIMESTAMP '2024-03-31 00:00:00') / 86400000000.0) AS INTEGER) AS age
  FROM trx WHERE TRX_DATETIME < TIMESTAMP '2024-04-01 00:00:00'
), s AS (
  SELECT SRC_ACCOUNT AS ACCOUNT_ID,
    CASE WHEN count(*) FILTER (WHERE age <= 7) > 0 THEN count(TRX_AMT) FILTER (WHERE age <= 7) END AS trx_count_7d,
    CASE WHEN count(*) FILTER (WHERE age <= 30) > 0 THEN count(TRX_AMT) FILTER (WHERE age <= 30) END AS trx_count_30d,
    CASE WHEN count(*) FILTER (WHERE age <= 90) > 0 THEN count(TRX_AMT) FILTER (WHERE age <= 90) END AS trx_count_90d,
    CASE WHEN count(*) FILTER (WHERE age <= 90) > 0 THEN coalesce(sum(TRX_AMT) FILTER (WHERE age <= 90), 0) END AS trx_amt_sum_90d,
    avg(TRX_AMT) FILTER (WHERE age <= 90) AS trx_amt_mean_90d,
    stddev_samp(TRX_AMT) FILTER (WHERE age <= 90) AS trx_amt_std_90d,
    min(age) AS days_since_last_trx,
    CASE WHEN count(*) FILTER (WHERE age <= 30) > 0 THEN count(DISTINCT DST_ACCOUNT) FILTER (WHERE age <= 30) END AS unique_counterparties_30d
  FROM o WHERE age >= 0 GROUP BY SRC_ACCOUNT
), b AS (
  SELECT ACCOUNT_ID, avg(AVAILABLE_BALANCE) AS bal_mean, stddev_samp(AVAILABLE_BALANCE) AS bal_std,
    min(AVAILABLE_BALANCE) AS bal_min, stddev_samp(AVAILABLE_BALANCE) / (abs(avg(AVAILABLE_BALANCE)) + 1e-9) AS bal_cv
  FROM dayend_balance WHERE DATE < DATE '2024-04-01' GROUP BY ACCOUNT_ID
), f AS (
  SELECT t.ACCOUNT_ID, s.trx_count_7d, s.trx_count_30d, s.trx_count_90d, s.trx_amt_sum_90d, s.trx_amt_mean_90d,
    s.trx_amt_std_90d, s.days_since_last_trx, s.unique_counterparties_30d, b.bal_mean, b.bal_std, b.bal_min, b.bal_cv
  FROM train_labels t LEFT JOIN s ON t.ACCOUNT_ID = s.ACCOUNT_ID LEFT JOIN b ON t.ACCOUNT_ID = b.ACCOUNT_ID
), p AS (
  SELECT
    avg(CASE WHEN trx_count_7d IS NULL THEN 1.0 ELSE 0.0 END) AS trx_count_7d,
    avg(CASE WHEN trx_count_30d IS NULL THEN 1.0 ELSE 0.0 END) AS trx_count_30d,
    avg(CASE WHEN trx_count_90d IS NULL THEN 1.0 ELSE 0.0 END) AS trx_count_90d,
    avg(CASE WHEN trx_amt_sum_90d IS NULL THEN 1.0 ELSE 0.0 END) AS trx_amt_sum_90d,
    avg(CASE WHEN trx_amt_mean_90d IS NULL THEN 1.0 ELSE 0.0 END) AS trx_amt_mean_90d,
    avg(CASE WHEN trx_amt_std_90d IS NULL THEN 1.0 ELSE 0.0 END) AS trx_amt_std_90d,
    avg(CASE WHEN days_since_last_trx IS NULL THEN 1.0 ELSE 0.0 END) AS days_since_last_trx,
    avg(CASE WHEN unique_counterparties_30d IS NULL THEN 1.0 ELSE 0.0 END) AS unique_counterparties_30d,
    avg(CASE WHEN bal_mean IS NULL THEN 1.0 ELSE 0.0 END) AS bal_mean,
    avg(CASE WHEN bal_std IS NULL THEN 1.0 ELSE 0.0 END) AS bal_std,
    avg(CASE WHEN bal_min IS NULL THEN 1.0 ELSE 0.0 END) AS bal_min,
    avg(CASE WHEN bal_cv IS NULL THEN 1.0 ELSE 0.0 END) AS bal_cv
  FROM f
), u AS (UNPIVOT p ON COLUMNS(*) INTO NAME feature VALUE share)
SELECT feature, 100 * share AS missing_pct, CASE WHEN 100 * share > 50 THEN 1 ELSE 0 END AS sparse
FROM u ORDER BY missing_pct DESC, feature
