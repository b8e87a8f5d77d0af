-- Precision and recall of exactly the top tenth of labelled accounts by recency score, ties by id.
WITH o AS (
  SELECT *, CAST(floor(date_diff('microsecond', TRX_DATETIME, TIMESTAMP '2024-03-31 00:00:00') / 86400000000.0) AS INTEGER) AS age
  FROM trx WHERE TRX_DATETIME < TIMESTAMP '2024-04-01 00:00:00'
), a AS (
  SELECT SRC_ACCOUNT AS ACCOUNT_ID, min(age) AS d, count(*) FILTER (WHERE age <= 30) AS n FROM o GROUP BY SRC_ACCOUNT
), l AS (
  SELECT t.ACCOUNT_ID, t.CHURN, round(CAST(coalesce(a.d, 120) + 1 AS DOUBLE) / (coalesce(a.d, 120) + 8), 2) AS score_recency,
    round(1.0 / (1 + coalesce(a.n, 0)), 2) AS score_volume
  FROM train_labels t LEFT JOIN a ON t.ACCOUNT_ID = a.ACCOUNT_ID
), k AS (SELECT CAST(ceil(count(*) * 0.1) AS BIGINT) AS k, sum(CHURN) AS pos FROM l),
r AS (SELECT CHURN, row_number() OVER (ORDER BY score_recency DESC, ACCOUNT_ID ASC) AS rn FROM l)
SELECT k.k, CAST(sum(r.CHURN) AS DOUBLE) / k.k AS precision_at_10,
  CAST(sum(r.CHURN) AS DOUBLE) / greatest(k.pos, 1) AS recall_at_10
FROM r, k WHERE r.rn <= k.k GROUP BY k.k, k.pos
