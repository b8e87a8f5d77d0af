-- Per sender and day age before the cutoff: rows, non-null amounts, amount sum, sum of squares and max.
WITH o AS (
  SELECT *, CAST(floor(date_diff('microsecond', TRX_DATETIME, TIMESTAMP '2024-03-31 00:00:00') / 86400000000.0) AS INTEGER) AS age
  FROM trx WHERE TRX_DATETIME < TIMESTAMP '2024-04-01 00:00:00'
)
SELECT SRC_ACCOUNT, age AS days_ago, count(*) AS trx_rows, count(TRX_AMT) AS amt_count, sum(TRX_AMT) AS amt_sum,
  sum(TRX_AMT * TRX_AMT) AS amt_sumsq, max(TRX_AMT) AS amt_max
FROM o GROUP BY SRC_ACCOUNT, age
