-- Per receiver: P2P transfers received over 90 days.
WITH o AS (
  SELECT *, CAST(floor(date_diff('microsecond', TRX_DATETIME, TIMESTAMP '2024-03-31 00:00:00') / 86400000000.0) AS INTEGER) AS age
  FROM trx WHERE TRX_DATETIME < TIMESTAMP '2024-04-01 00:00:00'
)
SELECT DST_ACCOUNT, count(*) AS p2p_recv_count_90d
FROM o WHERE age <= 90 AND TRX_TYPE = 'P2P' AND DST_ACCOUNT IS NOT NULL GROUP BY DST_ACCOUNT
