-- Per account: final run of zero and of near-zero balance rows.
WITH b AS (SELECT * FROM dayend_balance WHERE DATE < DATE '2024-04-01'), p AS (
  SELECT *, row_number() OVER (PARTITION BY ACCOUNT_ID ORDER BY DATE) AS pos,
    max(AVAILABLE_BALANCE) OVER (PARTITION BY ACCOUNT_ID) AS peak
  FROM b
)
SELECT ACCOUNT_ID,
  count(*) - coalesce(max(pos) FILTER (WHERE NOT coalesce(AVAILABLE_BALANCE <= 0, false)), 0) AS trailing_zero_bal_days,
  count(*) - coalesce(max(pos) FILTER (WHERE NOT coalesce(AVAILABLE_BALANCE <= 0.01 * greatest(coalesce(peak, 1e-9), 1e-9), false)), 0)
    AS trailing_near_zero_bal_days
FROM p GROUP BY ACCOUNT_ID
