-- Per bill payer: monthly bill counts, missed-bill flag and bill recency.
WITH o AS (
  SELECT *, CAST(floor(date_diff('microsecond', TRX_DATETIME, TIMESTAMP '2024-03-31 00:00:00') / 86400000000.0) AS INTEGER) AS age
  FROM trx WHERE TRX_DATETIME < TIMESTAMP '2024-04-01 00:00:00'
)
SELECT SRC_ACCOUNT, bill_m0, bill_m1, bill_m2,
  CASE WHEN bill_m0 IS NOT NULL THEN CAST(bill_m1 > 0 AND bill_m0 = 0 AS INTEGER) END AS bill_missed_recent,
  days_since_last_billpay
FROM (SELECT SRC_ACCOUNT,
  CASE WHEN count(*) FILTER (WHERE age <= 90) > 0 THEN count(*) FILTER (WHERE age <= 90 AND floor(age / 30.0) = 0) END AS bill_m0,
  CASE WHEN count(*) FILTER (WHERE age <= 90) > 0 THEN count(*) FILTER (WHERE age <= 90 AND floor(age / 30.0) = 1) END AS bill_m1,
  CASE WHEN count(*) FILTER (WHERE age <= 90) > 0 THEN count(*) FILTER (WHERE age <= 90 AND floor(age / 30.0) = 2) END AS bill_m2,
  min(age) AS days_since_last_billpay
FROM o WHERE TRX_TYPE = 'BillPay' GROUP BY SRC_ACCOUNT) b
