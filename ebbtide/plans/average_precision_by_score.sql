-- Step-wise average precision of the two stand-in scores over labelled accounts.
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
), g AS (
  SELECT score, value, sum(CHURN) AS p, count(*) AS c FROM v GROUP BY score, value
), c AS (
  SELECT score, value, p,
    sum(p) OVER (PARTITION BY score ORDER BY value DESC) AS tp,
    sum(c) OVER (PARTITION BY score ORDER BY value DESC) AS sel,
    sum(p) OVER (PARTITION BY score) AS total_p
  FROM g
)
SELECT score, CASE WHEN max(total_p) > 0 THEN sum(CAST(tp AS DOUBLE) / sel * p) / max(total_p) END AS avg_precision
FROM c GROUP BY score
