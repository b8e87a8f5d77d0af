-- Balances before the cutoff with their position in date order per account.
WITH b AS (SELECT * FROM dayend_balance WHERE DATE < DATE '2024-04-01')
SELECT ACCOUNT_ID, DATE, AVAILABLE_BALANCE,
  CAST(row_number() OVER (PARTITION BY ACCOUNT_ID ORDER BY DATE) AS INTEGER) AS pos
FROM b
