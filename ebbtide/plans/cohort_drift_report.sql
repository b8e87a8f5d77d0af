-- Shares of missing values in both cohorts, and the largest gap between their running distributions.
WITH o AS (
  SELECT SRC_ACCOUNT AS ACCOUNT_ID, TRX_AMT, floor(date_diff('microsecond', TRX_DATETIME, TIMESTAMP '2024-03-31 00:00:00') / 86400000000.0) AS age
  FROM trx WHERE TRX_DATETIME < TIMESTAMP '2024-04-01 00:00:00'
), s AS (
  SELECT ACCOUNT_ID,
    CASE WHEN min(age) <= 7 THEN count(TRX_AMT) FILTER (WHERE age <= 7) END AS trx_count_7d,
    CASE WHEN min(age) <= 30 THEN count(TRX_AMT) FILTER (WHERE age <= 30) END AS trx_count_30d,
    CASE WHEN min(age) <= 90 THEN count(TRX_AMT) FILTER (WHERE age <= 90) END AS trx_count_90d,
    min(age) AS days_since_last_trx
  FROM o GROUP BY ACCOUNT_ID
), b AS (
  SELECT ACCOUNT_ID, avg(AVAILABLE_BALANCE) AS bal_mean FROM dayend_balance WHERE DATE < DATE '2024-04-01' GROUP BY ACCOUNT_ID
), k AS (
  SELECT ACCOUNT_ID, date_diff('day', ACCOUNT_OPEN_DATE, DATE '2024-04-01') AS account_age_days FROM kyc WHERE ACCOUNT_TYPE = 'Customer'
), c AS (
  SELECT ACCOUNT_ID, 0 AS side FROM train_labels UNION ALL SELECT ACCOUNT_ID, 1 FROM test_ids
), f AS (
  SELECT side, trx_count_7d::DOUBLE AS trx_count_7d, trx_count_30d::DOUBLE AS trx_count_30d, trx_count_90d::DOUBLE AS trx_count_90d,
    days_since_last_trx::DOUBLE AS days_since_last_trx, bal_mean, account_age_days::DOUBLE AS account_age_days
  FROM c LEFT JOIN s USING (ACCOUNT_ID) LEFT JOIN b USING (ACCOUNT_ID) LEFT JOIN k USING (ACCOUNT_ID)
), l AS (
  SELECT * FROM f UNPIVOT INCLUDE NULLS (value FOR feature IN (trx_count_7d, trx_count_30d, trx_count_90d, days_since_last_trx, bal_mean, account_age_days))
), t AS (
  SELECT feature, count(*) FILTER (WHERE side = 0) AS all0, count(*) FILTER (WHERE side = 1) AS all1,
    count(value) FILTER (WHERE side = 0) AS known0, count(value) FILTER (WHERE side = 1) AS known1
  FROM l GROUP BY feature
), r AS (
  SELECT feature, sum(count(*) FILTER (WHERE side = 0)) OVER w AS n0, sum(count(*) FILTER (WHERE side = 1)) OVER w AS n1
  FROM l WHERE value IS NOT NULL GROUP BY feature, value WINDOW w AS (PARTITION BY feature ORDER BY value)
)
SELECT t.feature, 1 - any_value(known0) / any_value(all0) AS missing_train, 1 - any_value(known1) / any_value(all1) AS missing_test,
  CASE WHEN any_value(known0) > 0 AND any_value(known1) > 0 THEN max(abs(n0 / known0 - n1 / known1)) END AS distance
FROM t LEFT JOIN r ON t.feature = r.feature GROUP BY t.feature
