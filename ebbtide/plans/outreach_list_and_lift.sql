-- Scoring accounts flagged at the labelled top-decile recency threshold, with its lift.
WITH o AS (
  SELECT *, CAST(floor(date_diff('microsecond', TRX_DATETIME, TIMESTAMP '2024-03-31 00:00:00') / 86400000000.0) AS INTEGER) AS age
  FROM trx WHERE TRX_DATETIME < TIMESTAMP '2024-04-01 00:00:00'
), a AS (
  SELECT SRC_ACCOUNT AS ACCOUNT_ID, min(age) AS d, count(*) FILTER (WHERE age <= 30) AS n FROM o GROUP BY SRC_ACCOUNT
), l AS (
  SELECT t.ACCOUNT_ID, t.CHURN, round(CAST(coalesce(a.d, 120) + 1 AS DOUBLE) / (coalesce(a.d, 120) + 8), 2) AS score_recency,
    round(1.0 / (1 + coalesce(a.n, 0)), 2) AS score_volume
  FROM train_labels t LEFT JOIN a ON t.ACCOUNT_ID = a.ACCOUNT_ID
), s AS (
  SELECT t.ACCOUNT_ID, round(CAST(coalesce(a.d, 120) + 1 AS DOUBLE) / (coalesce(a.d, 120) + 8), 2) AS score_recency,
    round(1.0 / (1 + coalesce(a.n, 0)), 2) AS score_volume
  FROM test_ids t LEFT JOIN a ON t.ACCOUNT_ID = a.ACCOUNT_ID
), k AS (SELECT CAST(ceil(count(*) * 0.1) AS BIGINT) AS k FROM l),
r AS (SELECT score_recency, row_number() OVER (ORDER BY score_recency DESC) AS rn FROM l),
t AS (SELECT r.score_recency AS th FROM r, k WHERE r.rn = k.k),
lift AS (
  SELECT CASE WHEN sum(CHURN) > 0 THEN avg(CASE WHEN score_recency >= th THEN CHURN END) / avg(CHURN) END AS lift
  FROM l, t
)
SELECT s.ACCOUNT_ID, s.score_recency AS score, CAST(s.score_recency >= t.th AS INTEGER) AS flagged, lift.lift
FROM s, t, lift
