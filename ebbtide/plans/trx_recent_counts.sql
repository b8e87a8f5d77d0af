-- Per sender: transfers in the last 1, 2, 3 and 5 full days.
WITH o AS (
  SELECT *, CAST(floor(date_diff('microsecond', TRX_DATETIME, TIMESTAMP '2024-03-31 00:00:00') / 86400000000.0) AS INTEGER) AS age
  FROM trx WHERE TRX_DATETIME < TIMESTAMP '2024-04-01 00:00:00'
)
SELECT SRC_ACCOUNT,
  count(*) FILTER (WHERE age >= 0 AND age < 1) AS trx_count_1d,
  count(*) FILTER (WHERE age >= 0 AND age < 2) AS trx_count_2d,
  count(*) FILTER (WHERE age >= 0 AND age < 3) AS trx_count_3d,
  count(*) FILTER (WHERE age >= 0 AND age < 5) AS trx_count_5d
FROM o WHERE age <= 5 GROUP BY SRC_ACCOUNT
