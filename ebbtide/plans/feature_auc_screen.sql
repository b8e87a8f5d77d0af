-- Single-feature AUC of five activity features (missing as -999) over labelled accounts.
WITH o AS (
  SELECT *, CAST(floor(date_diff('microsecond', TRX_DATETIME, TIMESTAMP '2024-03-31 00:00:00') / 86400000000.0) AS INTEGER) AS age
  FROM trx WHERE TRX_DATETIME < TIMESTAMP '2024-04-01 00:00:00'
), a AS (
  SELECT SRC_ACCOUNT AS ACCOUNT_ID, min(age) AS d, count(*) FILTER (WHERE age <= 30) AS n FROM o GROUP BY SRC_ACCOUNT
), f AS (
  SELECT SRC_ACCOUNT AS ACCOUNT_ID,
    CASE WHEN count(*) FILTER (WHERE age <= 7) > 0 THEN count(TRX_AMT) FILTER (WHERE age <= 7) END AS trx_count_7d,
    CASE WHEN count(*) FILTER (WHERE age <= 30) > 0 THEN count(TRX_AMT) FILTER (WHERE age <= 30) END AS trx_count_30d,
    CASE WHEN count(*) FILTER (WHERE age <= 90) > 0 THEN count(TRX_AMT) FILTER (WHERE age <= 90) END AS trx_count_90d,
    min(age) AS days_since_last_trx,
    CASE WHEN count(*) FILTER (WHERE age <= 30) > 0 THEN count(DISTINCT DST_ACCOUNT) FILTER (WHERE age <= 30) END AS unique_counterparties_30d
  FROM o GROUP BY SRC_ACCOUNT
), l AS (
  SELECT t.CHURN,
    coalesce(CAST(f.trx_count_7d AS DOUBLE), -999) AS trx_count_7d,
    coalesce(CAST(f.trx_count_30d AS DOUBLE), -999) AS trx_count_30d,
    coalesce(CAST(f.trx_count_90d AS DOUBLE), -999) AS trx_count_90d,
    coalesce(CAST(f.days_since_last_trx AS DOUBLE), -999) AS days_since_last_trx,
    coalesce(CAST(f.unique_counterparties_30d AS DOUBLE), -999) AS unique_counterparties_30d
  FROM train_labels t LEFT JOIN f ON t.ACCOUNT_ID = f.ACCOUNT_ID
), v AS (UNPIVOT l ON trx_count_7d, trx_count_30d, trx_count_90d, days_since_last_trx, unique_counterparties_30d
         INTO NAME feature VALUE value),
auc AS (
  SELECT p.feature, sum(CASE WHEN p.value > q.value THEN 1.0 WHEN p.value = q.value THEN 0.5 ELSE 0.0 END) / count(*) AS auc
  FROM v p JOIN v q ON p.feature = q.feature AND p.CHURN = 1 AND q.CHURN = 0 GROUP BY p.feature
)
SELECT feature, auc, greatest(auc, 1 - auc) AS strength FROM auc ORDER BY strength DESC, feature
