-- Per cohort account: days from the first day at or below a tenth of the peak to the cutoff.
WITH b AS (SELECT * FROM dayend_balance WHERE DATE < DATE '2024-04-01'), p AS (
  SELECT *, max(AVAILABLE_BALANCE) OVER (PARTITION BY ACCOUNT_ID) AS peak FROM b
), d AS (
  SELECT ACCOUNT_ID, min(DATE) FILTER (WHERE peak > 0 AND AVAILABLE_BALANCE <= 0.1 * peak) AS drained
  FROM p GROUP BY ACCOUNT_ID
), c AS (
  SELECT ACCOUNT_ID FROM train_labels UNION SELECT ACCOUNT_ID FROM test_ids
)
SELECT c.ACCOUNT_ID, coalesce(date_diff('day', d.drained, DATE '2024-04-01'), -1) AS days_since_drain
FROM c LEFT JOIN d ON c.ACCOUNT_ID = d.ACCOUNT_ID
