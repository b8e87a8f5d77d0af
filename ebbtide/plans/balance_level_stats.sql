-- Per account: level, spread, first and last balance, volatility and drain ratio.
WITH b AS (SELECT * FROM dayend_balance WHERE DATE < DATE '2024-04-01'), s AS (
  SELECT ACCOUNT_ID,
    avg(AVAILABLE_BALANCE) AS bal_mean,
    coalesce(stddev_samp(AVAILABLE_BALANCE), 0) AS bal_std,
    min(AVAILABLE_BALANCE) AS bal_min,
    max(AVAILABLE_BALANCE) AS bal_max,
    arg_min(AVAILABLE_BALANCE, DATE) FILTER (WHERE AVAILABLE_BALANCE IS NOT NULL) AS bal_first,
    arg_max(AVAILABLE_BALANCE, DATE) FILTER (WHERE AVAILABLE_BALANCE IS NOT NULL) AS bal_last
  FROM b GROUP BY ACCOUNT_ID
)
SELECT ACCOUNT_ID, bal_mean, bal_std, bal_min, bal_max, bal_first, bal_last,
  bal_std / (abs(bal_mean) + 1e-9) AS bal_cv,
  bal_last / (abs(bal_first) + 1e-9) AS bal_drain_ratio
FROM s
