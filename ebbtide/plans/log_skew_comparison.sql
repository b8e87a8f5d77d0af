-- Skewness of positive values before and after log(1 + x), and its reduction.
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
  UNPIVOT (SELECT CAST(trx_count_90d AS DOUBLE) AS trx_count_90d, trx_amt_sum_90d, bal_mean FROM f)
  ON COLUMNS(*) INTO NAME feature VALUE value
), p AS (
  SELECT feature, value, ln(1 + value) AS lv FROM v WHERE value > 0
), c AS (
  SELECT *, avg(value) OVER (PARTITION BY feature) AS mu, avg(lv) OVER (PARTITION BY feature) AS lmu FROM p
), m AS (
  SELECT feature, count(*) AS n, min(value) AS mn, max(value) AS mx,
    avg(power(value - mu, 2)) AS m2, avg(power(value - mu, 3)) AS m3,
    avg(power(lv - lmu, 2)) AS l2, avg(power(lv - lmu, 3)) AS l3
  FROM c GROUP BY feature
), sk AS (
  SELECT feature, n AS n_positive,
    CASE WHEN mn < mx THEN m3 / power(m2, 1.5) END AS skew_raw,
    CASE WHEN mn < mx THEN l3 / power(l2, 1.5) END AS skew_log
  FROM m
)
SELECT feature, n_positive, skew_raw, skew_log, abs(skew_raw) - abs(skew_log) AS reduction FROM sk
