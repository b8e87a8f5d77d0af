-- Per sender: distinct receivers over 30 and 90 days.
WITH o AS (
  SELECT *, CAST(floor(date_diff('microsecond', TRX_DATETIME, TIMESTAMP '2024-03-31 00:00:00') / 86400000000.0) AS INTEGER) AS age
  FROM trx WHERE TRX_DATETIME < TIMESTAMP '2024-04-01 00:00:00'
)
SELECT SRC_ACCOUNT,
  CASE WHEN count(*) FILTER (WHERE age <= 30) > 0 THEN count(DISTINCT DST_ACCOUNT) FILTER (WHERE age <= 30) END AS unique_counterparties_30d,
  count(DISTINCT DST_ACCOUNT) AS unique_counterparties_90d
FROM o WHERE age <= 90 GROUP BY SRC_ACCOUNT
