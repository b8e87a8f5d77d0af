-- Per account: non-positive rows and mean balance of the last 30 days and before the last 60.
WITH b AS (SELECT * FROM dayend_balance WHERE DATE < DATE '2024-04-01')
SELECT ACCOUNT_ID,
  count(*) FILTER (WHERE AVAILABLE_BALANCE <= 0) AS zero_bal_days,
  avg(AVAILABLE_BALANCE) FILTER (WHERE DATE >= DATE '2024-03-02') AS bal_30d_avg,
  avg(AVAILABLE_BALANCE) FILTER (WHERE DATE < DATE '2024-02-01') AS bal_early_avg
FROM b GROUP BY ACCOUNT_ID
