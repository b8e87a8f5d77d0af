-- Per sender: current silence in days against the gaps between its active days.
WITH days AS (
  SELECT DISTINCT SRC_ACCOUNT, CAST(TRX_DATETIME AS DATE) AS day FROM trx WHERE TRX_DATETIME < TIMESTAMP '2024-04-01'
), gaps AS (
  SELECT *, day - lag(day) OVER (PARTITION BY SRC_ACCOUNT ORDER BY day) AS gap FROM days
)
SELECT SRC_ACCOUNT, count(*) AS active_days, median(gap) AS median_gap, max(gap) AS longest_gap,
  DATE '2024-04-01' - max(day) AS silence,
  CAST(DATE '2024-04-01' - max(day) > max(gap) AS INT) AS overdue
FROM gaps GROUP BY SRC_ACCOUNT
