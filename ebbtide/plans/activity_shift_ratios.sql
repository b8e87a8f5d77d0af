-- Per cohort account: momentum, activity ratios and silence flags.
WITH o AS (
  SELECT *, CAST(floor(date_diff('microsecond', TRX_DATETIME, TIMESTAMP '2024-03-31 00:00:00') / 86400000000.0) AS INTEGER) AS age
  FROM trx WHERE TRX_DATETIME < TIMESTAMP '2024-04-01 00:00:00'
), coh AS (SELECT ACCOUNT_ID FROM train_labels UNION SELECT ACCOUNT_ID FROM test_ids), a AS (
  SELECT SRC_ACCOUNT AS ACCOUNT_ID,
    CASE WHEN count(*) FILTER (WHERE age <= 7) > 0 THEN count(TRX_AMT) FILTER (WHERE age <= 7) END AS c7,
    CASE WHEN count(*) FILTER (WHERE age <= 30) > 0 THEN count(TRX_AMT) FILTER (WHERE age <= 30) END AS c30,
    CASE WHEN count(*) FILTER (WHERE age <= 90) > 0 THEN count(TRX_AMT) FILTER (WHERE age <= 90) END AS c90,
    CASE WHEN count(*) FILTER (WHERE age <= 7) > 0 THEN coalesce(sum(TRX_AMT) FILTER (WHERE age <= 7), 0) END AS s7,
    CASE WHEN count(*) FILTER (WHERE age <= 30) > 0 THEN coalesce(sum(TRX_AMT) FILTER (WHERE age <= 30), 0) END AS s30,
    CASE WHEN count(*) FILTER (WHERE age <= 90) > 0 THEN coalesce(sum(TRX_AMT) FILTER (WHERE age <= 90), 0) END AS s90,
    avg(TRX_AMT) FILTER (WHERE age <= 30) AS m30,
    avg(TRX_AMT) FILTER (WHERE age <= 90) AS m90,
    CASE WHEN count(*) FILTER (WHERE age <= 5) > 0 THEN count(*) FILTER (WHERE age >= 0 AND age < 3) END AS c3,
    min(age) AS r
  FROM o GROUP BY SRC_ACCOUNT
), u AS (
  SELECT SRC_ACCOUNT AS ACCOUNT_ID,
    CASE WHEN count(*) FILTER (WHERE age <= 30) > 0 THEN count(DISTINCT DST_ACCOUNT) FILTER (WHERE age <= 30) END AS u30,
    count(DISTINCT DST_ACCOUNT) AS u90
  FROM o WHERE age <= 90 GROUP BY SRC_ACCOUNT
)
SELECT coh.ACCOUNT_ID,
  CAST(c30 AS DOUBLE) / nullif(coalesce(r, 999) + 1, 0) AS activity_momentum,
  CAST(c30 AS DOUBLE) / nullif(CAST(c90 AS DOUBLE) / 3, 0) AS channel_shift_ratio,
  s7 / nullif(s30 / 4, 0) AS sum_shift_ratio_7_30,
  s30 / nullif(s90 / 3, 0) AS sum_shift_ratio_30_90,
  m30 / nullif(m90, 0) AS mean_amt_shift_30_90,
  CAST(u30 AS DOUBLE) / nullif(CAST(u90 AS DOUBLE) / 3, 0) AS counterparty_shift_30_90,
  CASE WHEN coalesce(c30, 0) = 0 THEN 1 ELSE 0 END AS is_silent_30d,
  CASE WHEN coalesce(c7, 0) = 0 THEN 1 ELSE 0 END AS is_silent_7d,
  CASE WHEN coalesce(c3, 0) = 0 THEN 1 ELSE 0 END AS is_silent_3d
FROM coh LEFT JOIN a ON coh.ACCOUNT_ID = a.ACCOUNT_ID LEFT JOIN u ON coh.ACCOUNT_ID = u.ACCOUNT_ID
