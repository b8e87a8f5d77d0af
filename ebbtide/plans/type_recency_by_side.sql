-- Per account: days since it last sent and received each known type.
WITH o AS (
  SELECT *, CAST(floor(date_diff('microsecond', TRX_DATETIME, TIMESTAMP '2024-03-31 00:00:00') / 86400000000.0) AS INTEGER) AS age
  FROM trx WHERE TRX_DATETIME < TIMESTAMP '2024-04-01 00:00:00'
)
SELECT coalesce(s.ACCOUNT_ID, r.ACCOUNT_ID) AS ACCOUNT_ID, days_since_last_P2P_sent, days_since_last_MerchantPay_sent, days_since_last_BillPay_sent, days_since_last_CashIn_sent, days_since_last_CashOut_sent, days_since_last_P2P_recv, days_since_last_MerchantPay_recv, days_since_last_BillPay_recv, days_since_last_CashIn_recv, days_since_last_CashOut_recv
FROM (SELECT SRC_ACCOUNT AS ACCOUNT_ID,
  min(age) FILTER (WHERE TRX_TYPE = 'P2P') AS days_since_last_P2P_sent,
  min(age) FILTER (WHERE TRX_TYPE = 'MerchantPay') AS days_since_last_MerchantPay_sent,
  min(age) FILTER (WHERE TRX_TYPE = 'BillPay') AS days_since_last_BillPay_sent,
  min(age) FILTER (WHERE TRX_TYPE = 'CashIn') AS days_since_last_CashIn_sent,
  min(age) FILTER (WHERE TRX_TYPE = 'CashOut') AS days_since_last_CashOut_sent
FROM o GROUP BY SRC_ACCOUNT) s
FULL OUTER JOIN (SELECT DST_ACCOUNT AS ACCOUNT_ID,
  min(age) FILTER (WHERE TRX_TYPE = 'P2P') AS days_since_last_P2P_recv,
  min(age) FILTER (WHERE TRX_TYPE = 'MerchantPay') AS days_since_last_MerchantPay_recv,
  min(age) FILTER (WHERE TRX_TYPE = 'BillPay') AS days_since_last_BillPay_recv,
  min(age) FILTER (WHERE TRX_TYPE = 'CashIn') AS days_since_last_CashIn_recv,
  min(age) FILTER (WHERE TRX_TYPE = 'CashOut') AS days_since_last_CashOut_recv
FROM o WHERE DST_ACCOUNT IS NOT NULL GROUP BY DST_ACCOUNT) r ON s.ACCOUNT_ID = r.ACCOUNT_ID
