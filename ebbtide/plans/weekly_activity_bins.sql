-- Per sender: count and sum of amounts in each weekly bin.
WITH o AS (
  SELECT *, CAST(floor(date_diff('microsecond', TRX_DATETIME, TIMESTAMP '2024-03-31 00:00:00') / 86400000000.0) AS INTEGER) AS age
  FROM trx WHERE TRX_DATETIME < TIMESTAMP '2024-04-01 00:00:00'
)
SELECT SRC_ACCOUNT,
  count(TRX_AMT) FILTER (WHERE floor(age / 7.0) = -1) AS trx_count_wm1,
  coalesce(sum(TRX_AMT) FILTER (WHERE floor(age / 7.0) = -1), 0) AS trx_sum_wm1,
  count(TRX_AMT) FILTER (WHERE floor(age / 7.0) = 0) AS trx_count_w0,
  coalesce(sum(TRX_AMT) FILTER (WHERE floor(age / 7.0) = 0), 0) AS trx_sum_w0,
  count(TRX_AMT) FILTER (WHERE floor(age / 7.0) = 1) AS trx_count_w1,
  coalesce(sum(TRX_AMT) FILTER (WHERE floor(age / 7.0) = 1), 0) AS trx_sum_w1,
  count(TRX_AMT) FILTER (WHERE floor(age / 7.0) = 2) AS trx_count_w2,
  coalesce(sum(TRX_AMT) FILTER (WHERE floor(age / 7.0) = 2), 0) AS trx_sum_w2,
  count(TRX_AMT) FILTER (WHERE floor(age / 7.0) = 3) AS trx_count_w3,
  coalesce(sum(TRX_AMT) FILTER (WHERE floor(age / 7.0) = 3), 0) AS trx_sum_w3,
  count(TRX_AMT) FILTER (WHERE floor(age / 7.0) = 4) AS trx_count_w4,
  coalesce(sum(TRX_AMT) FILTER (WHERE floor(age / 7.0) = 4), 0) AS trx_sum_w4,
  count(TRX_AMT) FILTER (WHERE floor(age / 7.0) = 5) AS trx_count_w5,
  coalesce(sum(TRX_AMT) FILTER (WHERE floor(age / 7.0) = 5), 0) AS trx_sum_w5,
  count(TRX_AMT) FILTER (WHERE floor(age / 7.0) = 6) AS trx_count_w6,
  coalesce(sum(TRX_AMT) FILTER (WHERE floor(age / 7.0) = 6), 0) AS trx_sum_w6,
  count(TRX_AMT) FILTER (WHERE floor(age / 7.0) = 7) AS trx_count_w7,
  coalesce(sum(TRX_AMT) FILTER (WHERE floor(age / 7.0) = 7), 0) AS trx_sum_w7,
  count(TRX_AMT) FILTER (WHERE floor(age / 7.0) = 8) AS trx_count_w8,
  coalesce(sum(TRX_AMT) FILTER (WHERE floor(age / 7.0) = 8), 0) AS trx_sum_w8,
  count(TRX_AMT) FILTER (WHERE floor(age / 7.0) = 9) AS trx_count_w9,
  coalesce(sum(TRX_AMT) FILTER (WHERE floor(age / 7.0) = 9), 0) AS trx_sum_w9,
  count(TRX_AMT) FILTER (WHERE floor(age / 7.0) = 10) AS trx_count_w10,
  coalesce(sum(TRX_AMT) FILTER (WHERE floor(age / 7.0) = 10), 0) AS trx_sum_w10,
  count(TRX_AMT) FILTER (WHERE floor(age / 7.0) = 11) AS trx_count_w11,
  coalesce(sum(TRX_AMT) FILTER (WHERE floor(age / 7.0) = 11), 0) AS trx_sum_w11,
  count(TRX_AMT) FILTER (WHERE floor(age / 7.0) = 12) AS trx_count_w12,
  coalesce(sum(TRX_AMT) FILTER (WHERE floor(age / 7.0) = 12), 0) AS trx_sum_w12
FROM o WHERE age <= 90 GROUP BY SRC_ACCOUNT
