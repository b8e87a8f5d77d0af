-- Per account: span, rows, distinct days, repeats, missing days, null and negative balances.
WITH b AS (SELECT * FROM dayend_balance WHERE DATE < DATE '2024-04-01')
SELECT ACCOUNT_ID, min(DATE) AS first_date, max(DATE) AS last_date,
  count(*) AS rows, count(DISTINCT DATE) AS days,
  count(*) - count(DISTINCT DATE) AS repeated_rows,
  date_diff('day', min(DATE), max(DATE)) + 1 - count(DISTINCT DATE) AS missing_days,
  count(*) FILTER (WHERE AVAILABLE_BALANCE IS NULL) AS null_balances,
  count(*) FILTER (WHERE AVAILABLE_BALANCE < 0) AS negative_balances
FROM b GROUP BY ACCOUNT_ID
