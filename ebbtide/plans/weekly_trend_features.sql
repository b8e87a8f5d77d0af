-- Per sender: weekly roll-ups, activity trend and weeks since active.
WITH o AS (
  SELECT *, CAST(floor(date_diff('microsecond', TRX_DATETIME, TIMESTAMP '2024-03-31 00:00:00') / 86400000000.0) AS INTEGER) AS age
  FROM trx WHERE TRX_DATETIME < TIMESTAMP '2024-04-01 00:00:00'
)
SELECT SRC_ACCOUNT, c0 AS trx_count_7d_v2, c0 + c1 + c2 + c3 AS trx_count_30d_v2, c0 + c1 + c2 + c3 + c4 + c5 + c6 + c7 + c8 + c9 + c10 + c11 + c12 AS trx_count_90d_v2,
  s0 AS trx_sum_7d_v2, s0 + s1 + s2 + s3 AS trx_sum_30d_v2, s0 + s1 + s2 + s3 + s4 + s5 + s6 + s7 + s8 + s9 + s10 + s11 + s12 AS trx_sum_90d_v2,
  ((6) * c0 + (5) * c1 + (4) * c2 + (3) * c3 + (2) * c4 + (1) * c5 + (0) * c6 + (-1) * c7 + (-2) * c8 + (-3) * c9 + (-4) * c10 + (-5) * c11 + (-6) * c12) / 182.0 AS activity_decay_slope,
  CASE WHEN c0 > 0 THEN 0 WHEN c1 > 0 THEN 1 WHEN c2 > 0 THEN 2 WHEN c3 > 0 THEN 3 WHEN c4 > 0 THEN 4 WHEN c5 > 0 THEN 5 WHEN c6 > 0 THEN 6 WHEN c7 > 0 THEN 7 WHEN c8 > 0 THEN 8 WHEN c9 > 0 THEN 9 WHEN c10 > 0 THEN 10 WHEN c11 > 0 THEN 11 WHEN c12 > 0 THEN 12 ELSE 13 END AS weeks_since_active
FROM (SELECT SRC_ACCOUNT,
  count(TRX_AMT) FILTER (WHERE age >= 0 AND floor(age / 7.0) = 0) AS c0,
  coalesce(sum(TRX_AMT) FILTER (WHERE age >= 0 AND floor(age / 7.0) = 0), 0) AS s0,
  count(TRX_AMT) FILTER (WHERE age >= 0 AND floor(age / 7.0) = 1) AS c1,
  coalesce(sum(TRX_AMT) FILTER (WHERE age >= 0 AND floor(age / 7.0) = 1), 0) AS s1,
  count(TRX_AMT) FILTER (WHERE age >= 0 AND floor(age / 7.0) = 2) AS c2,
  coalesce(sum(TRX_AMT) FILTER (WHERE age >= 0 AND floor(age / 7.0) = 2), 0) AS s2,
  count(TRX_AMT) FILTER (WHERE age >= 0 AND floor(age / 7.0) = 3) AS c3,
  coalesce(sum(TRX_AMT) FILTER (WHERE age >= 0 AND floor(age / 7.0) = 3), 0) AS s3,
  count(TRX_AMT) FILTER (WHERE age >= 0 AND floor(age / 7.0) = 4) AS c4,
  coalesce(sum(TRX_AMT) FILTER (WHERE age >= 0 AND floor(age / 7.0) = 4), 0) AS s4,
  count(TRX_AMT) FILTER (WHERE age >= 0 AND floor(age / 7.0) = 5) AS c5,
  coalesce(sum(TRX_AMT) FILTER (WHERE age >= 0 AND floor(age / 7.0) = 5), 0) AS s5,
  count(TRX_AMT) FILTER (WHERE age >= 0 AND floor(age / 7.0) = 6) AS c6,
  coalesce(sum(TRX_AMT) FILTER (WHERE age >= 0 AND floor(age / 7.0) = 6), 0) AS s6,
  count(TRX_AMT) FILTER (WHERE age >= 0 AND floor(age / 7.0) = 7) AS c7,
  coalesce(sum(TRX_AMT) FILTER (WHERE age >= 0 AND floor(age / 7.0) = 7), 0) AS s7,
  count(TRX_AMT) FILTER (WHERE age >= 0 AND floor(age / 7.0) = 8) AS c8,
  coalesce(sum(TRX_AMT) FILTER (WHERE age >= 0 AND floor(age / 7.0) = 8), 0) AS s8,
  count(TRX_AMT) FILTER (WHERE age >= 0 AND floor(age / 7.0) = 9) AS c9,
  coalesce(sum(TRX_AMT) FILTER (WHERE age >= 0 AND floor(age / 7.0) = 9), 0) AS s9,
  count(TRX_AMT) FILTER (WHERE age >= 0 AND floor(age / 7.0) = 10) AS c10,
  coalesce(sum(TRX_AMT) FILTER (WHERE age >= 0 AND floor(age / 7.0) = 10), 0) AS s10,
  count(TRX_AMT) FILTER (WHERE age >= 0 AND floor(age / 7.0) = 11) AS c11,
  coalesce(sum(TRX_AMT) FILTER (WHERE age >= 0 AND floor(age / 7.0) = 11), 0) AS s11,
  count(TRX_AMT) FILTER (WHERE age >= 0 AND floor(age / 7.0) = 12) AS c12,
  coalesce(sum(TRX_AMT) FILTER (WHERE age >= 0 AND floor(age / 7.0) = 12), 0) AS s12
FROM o WHERE age <= 90 GROUP BY SRC_ACCOUNT) b
