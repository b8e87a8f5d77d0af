-- Smallest % of active labelled senders that carries 80% of 90-day transfers.
WITH o AS (
  SELECT *, CAST(floor(date_diff('microsecond', TRX_DATETIME, TIMESTAMP '2024-03-31 00:00:00') / 86400000000.0) AS INTEGER) AS age
  FROM trx WHERE TRX_DATETIME < TIMESTAMP '2024-04-01 00:00:00'
), t AS (
  SELECT SRC_ACCOUNT AS ACCOUNT_ID, count(*) AS total_trx_90d FROM o
  WHERE age BETWEEN 0 AND 90 AND SRC_ACCOUNT IN (SELECT ACCOUNT_ID FROM train_labels) GROUP BY SRC_ACCOUNT
), c AS (
  SELECT ACCOUNT_ID, total_trx_90d,
    row_number() OVER (ORDER BY total_trx_90d DESC, ACCOUNT_ID) AS rank,
    sum(total_trx_90d) OVER (ORDER BY total_trx_90d DESC, ACCOUNT_ID ROWS UNBOUNDED PRECEDING) AS run,
    sum(total_trx_90d) OVER () AS total, count(*) OVER () AS n
  FROM t WHERE total_trx_90d > 0
)
SELECT max(n) AS active_accounts, max(total) AS total_events,
  100.0 * min(rank) FILTER (WHERE 100 * run >= 80 * total) / max(n) AS account_pct_at_80
FROM c
