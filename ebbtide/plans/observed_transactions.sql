-- Transfers before the cutoff with their floored day age.
WITH o AS (
  SELECT *, CAST(floor(date_diff('microsecond', TRX_DATETIME, TIMESTAMP '2024-03-31 00:00:00') / 86400000000.0) AS INTEGER) AS age
  FROM trx WHERE TRX_DATETIME < TIMESTAMP '2024-04-01 00:00:00'
)
SELECT TRX_DATETIME, SRC_ACCOUNT, DST_ACCOUNT, TRX_AMT, TRX_TYPE, age AS days_ago FROM o
