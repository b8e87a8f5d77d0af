-- Recency-score AUC within each registered region.
WITH o AS (
  SELECT *, CAST(floor(date_diff('microsecond', TRX_DATETIME, TIMESTAMP '2024-03-31 00:00:00') / 86400000000.0) AS INTEGER) AS age
  FROM trx WHERE TRX_DATETIME < TIMESTAMP '2024-04-01 00:00:00'
), a AS (
  SELECT SRC_ACCOUNT AS ACCOUNT_ID, min(age) AS d, count(*) FILTER (WHERE age <= 30) AS n FROM o GROUP BY SRC_ACCOUNT
), l AS (
  SELECT t.ACCOUNT_ID, t.CHURN, coalesce(k.REGION, 'UNK') AS region, round(CAST(coalesce(a.d, 120) + 1 AS DOUBLE) / (coalesce(a.d, 120) + 8), 2) AS score_recency,
    round(1.0 / (1 + coalesce(a.n, 0)), 2) AS score_volume
  FROM train_labels t LEFT JOIN a ON t.ACCOUNT_ID = a.ACCOUNT_ID LEFT JOIN kyc k ON t.ACCOUNT_ID = k.ACCOUNT_ID
), g AS (SELECT region, count(*) AS n, sum(CHURN) AS positives FROM l GROUP BY region),
auc AS (
  SELECT p.region, sum(CASE WHEN p.score_recency > q.score_recency THEN 1.0 WHEN p.score_recency = q.score_recency THEN 0.5 ELSE 0.0 END) / count(*) AS auc
  FROM l p JOIN l q ON p.region = q.region AND p.CHURN = 1 AND q.CHURN = 0 GROUP BY p.region
)
SELECT g.region, g.n, g.positives, auc.auc FROM g LEFT JOIN auc ON g.region = auc.region
