-- Row count, mean and share above one half of the recency score over scoring accounts.
WITH o AS (
  SELECT *, CAST(floor(date_diff('microsecond', TRX_DATETIME, TIMESTAMP '2024-03-31 00:00:00') / 86400000000.0) AS INTEGER) AS age
  FROM trx WHERE TRX_DATETIME < TIMESTAMP '2024-04-01 00:00:00'
), a AS (
  SELECT SRC_ACCOUNT AS ACCOUNT_ID, min(age) AS d, count(*) FILTER (WHERE age <= 30) AS n FROM o GROUP BY SRC_ACCOUNT
), s AS (
  SELECT t.ACCOUNT_ID, round(CAST(coalesce(a.d, 120) + 1 AS DOUBLE) / (coalesce(a.d, 120) + 8), 2) AS score_recency,
    round(1.0 / (1 + coalesce(a.n, 0)), 2) AS score_volume
  FROM test_ids t LEFT JOIN a ON t.ACCOUNT_ID = a.ACCOUNT_ID
)
SELECT count(*) AS n, avg(score_recency) AS mean_score, avg(CASE WHEN score_recency > 0.5 THEN 1.0 ELSE 0.0 END) AS share_above_half
FROM s
