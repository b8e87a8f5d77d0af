-- Per account: least-squares slope of balance on row position, all rows and the last 14 days.
WITH b AS (SELECT * FROM dayend_balance WHERE DATE < DATE '2024-04-01'), p AS (
  SELECT *, row_number() OVER (PARTITION BY ACCOUNT_ID ORDER BY DATE) AS pos,
    DATE >= DATE '2024-03-18' AS tail
  FROM b
)
SELECT ACCOUNT_ID,
  CASE WHEN count(*) = 1 THEN 0.0
       WHEN count(*) FILTER (WHERE AVAILABLE_BALANCE IS NULL) > 0 THEN NULL
       ELSE regr_slope(AVAILABLE_BALANCE, pos) END AS bal_slope,
  CASE WHEN count(*) FILTER (WHERE tail) = 0 THEN NULL
       WHEN count(*) FILTER (WHERE tail) = 1 THEN 0.0
       WHEN count(*) FILTER (WHERE tail AND AVAILABLE_BALANCE IS NULL) > 0 THEN NULL
       ELSE regr_slope(AVAILABLE_BALANCE, pos) FILTER (WHERE tail) END AS bal_slope_14d
FROM p GROUP BY ACCOUNT_ID
