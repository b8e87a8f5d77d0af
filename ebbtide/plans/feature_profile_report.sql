-- Profile of twelve features over labelled accounts: activity, mean, median, moments, p99, max.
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
    CASE WHEN count(*) FILTER (WHERE age <= 30) > 0 THEN count(DISTINCT DST_ACCOUNT) FILTER (WHERE age <= 30) END AS unique_counterparties_30d,
    count(*) FILTER (WHERE age <= 90) > 0 AS has90
  FROM o WHERE age >= 0 GROUP BY SRC_ACCOUNT
), b AS (
  SELECT ACCOUNT_ID, avg(AVAILABLE_BALANCE) AS bal_mean, stddev_samp(AVAILABLE_BALANCE) AS bal_std,
    min(AVAILABLE_BALANCE) AS bal_min, stddev_samp(AVAILABLE_BALANCE) / (abs(avg(AVAILABLE_BALANCE)) + 1e-9) AS bal_cv
  FROM dayend_balance WHERE DATE < DATE '2024-04-01' GROUP BY ACCOUNT_ID
), f AS (
  SELECT t.ACCOUNT_ID, s.trx_count_7d, s.trx_count_30d, s.trx_count_90d, s.trx_amt_sum_90d, s.trx_amt_mean_90d,
    s.trx_amt_std_90d, s.days_since_last_trx, s.unique_counterparties_30d, b.bal_mean, b.bal_std, b.bal_min, b.bal_cv,
    s.has90
  FROM train_labels t LEFT JOIN s ON t.ACCOUNT_ID = s.ACCOUNT_ID LEFT JOIN b ON t.ACCOUNT_ID = b.ACCOUNT_ID
), v AS (
  UNPIVOT (SELECT CAST(trx_count_7d AS DOUBLE) AS trx_count_7d, CAST(trx_count_30d AS DOUBLE) AS trx_count_30d,
    CAST(trx_count_90d AS DOUBLE) AS trx_count_90d, trx_amt_sum_90d, trx_amt_mean_90d, trx_amt_std_90d,
    CAST(days_since_last_trx AS DOUBLE) AS days_since_last_trx, CAST(unique_counterparties_30d AS DOUBLE) AS unique_counterparties_30d,
    bal_mean, bal_std, bal_min, bal_cv FROM f)
  ON COLUMNS(*) INTO NAME feature VALUE value
), c AS (
  SELECT feature, value, avg(value) OVER (PARTITION BY feature) AS mu FROM v
), m AS (
  SELECT feature, count(*) AS n, avg(value) AS mean, max(value) AS mx, min(value) AS mn,
    avg(power(value - mu, 2)) AS m2, avg(power(value - mu, 3)) AS m3, avg(power(value - mu, 4)) AS m4,
    quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.99) AS p99
  FROM c GROUP BY feature
)
SELECT feature, n AS n_active,
  round(100.0 * (1 - n / (SELECT count(*) FROM train_labels)), 1) AS inactive_pct,
  round(mean, 2) AS mean, round(median, 2) AS median,
  round(CASE WHEN mn < mx THEN m3 / power(m2, 1.5) END, 2) AS skewness,
  round(CASE WHEN mn < mx THEN m4 / (m2 * m2) - 3 END, 2) AS excess_kurtosis,
  round(p99, 2) AS p99, round(mx, 2) AS max
FROM m ORDER BY skewness DESC NULLS LAST, feature
