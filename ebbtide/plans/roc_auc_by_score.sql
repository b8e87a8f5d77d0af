-- Pairwise ROC AUC (ties half) of the two stand-in scores over labelled accounts.
WITH o AS (
  SELECT *, CAST(floor(date_diff('microsecond', TRX_DATETIME, TIMESTAMP '2024-03-31 00:00:00') / 86400000000.0) AS INTEGER) AS age
  FROM trx WHERE TRX_DATETIME < TIMESTAMP '2024-04-01 00:00:00'
), a AS (
  SELECT SRC_ACCOUNT AS ACCOUNT_ID, min(age) AS d, count(*) FILTER (WHERE age <= 30) AS n FROM o GROUP BY SRC_ACCOUNT
), l AS (
  SELECT t.ACCOUNT_ID, t.CHURN, round(CAST(coalesce(a.d, 120) + 1 AS DOUBLE) / (coalesce(a.d, 120) + 8), 2) AS score_recency,
    round(1.0 / (1 + coalesce(a.n, 0)), 2) AS score_volume
  FROM train_labels t LEFT JOIN a ON t.ACCOUNT_ID = a.ACCOUNT_ID
), v AS (
  SELECT 'score_recency' AS score, CHURN, score_recency AS value FROM l
  UNION ALL SELECT 'score_volume', CHURN, score_volume FROM l
)
SELECT p.score,
  CASE WHEN count(*) > 0 THEN sum(CASE WHEN p.value > q.value THEN 1.0 WHEN p.value = q.value THEN 0.5 ELSE 0.0 END) / count(*) END AS auc
FROM v p JOIN v q ON p.score = q.score AND p.CHURN = 1 AND q.CHURN = 0
GROUP BY p.score
