-- Per sender: 90-day counts and shares of the five known types.
WITH o AS (
  SELECT *, CAST(floor(date_diff('microsecond', TRX_DATETIME, TIMESTAMP '2024-03-31 00:00:00') / 86400000000.0) AS INTEGER) AS age
  FROM trx WHERE TRX_DATETIME < TIMESTAMP '2024-04-01 00:00:00'
)
SELECT SRC_ACCOUNT, trxtype_P2P_90d, trxtype_MerchantPay_90d, trxtype_BillPay_90d, trxtype_CashIn_90d, trxtype_CashOut_90d,
  trxtype_P2P_90d / greatest(trxtype_P2P_90d + trxtype_MerchantPay_90d + trxtype_BillPay_90d + trxtype_CashIn_90d + trxtype_CashOut_90d, 1) AS trxtype_P2P_90d_ratio,
  trxtype_MerchantPay_90d / greatest(trxtype_P2P_90d + trxtype_MerchantPay_90d + trxtype_BillPay_90d + trxtype_CashIn_90d + trxtype_CashOut_90d, 1) AS trxtype_MerchantPay_90d_ratio,
  trxtype_BillPay_90d / greatest(trxtype_P2P_90d + trxtype_MerchantPay_90d + trxtype_BillPay_90d + trxtype_CashIn_90d + trxtype_CashOut_90d, 1) AS trxtype_BillPay_90d_ratio,
  trxtype_CashIn_90d / greatest(trxtype_P2P_90d + trxtype_MerchantPay_90d + trxtype_BillPay_90d + trxtype_CashIn_90d + trxtype_CashOut_90d, 1) AS trxtype_CashIn_90d_ratio,
  trxtype_CashOut_90d / greatest(trxtype_P2P_90d + trxtype_MerchantPay_90d + trxtype_BillPay_90d + trxtype_CashIn_90d + trxtype_CashOut_90d, 1) AS trxtype_CashOut_90d_ratio
FROM (SELECT SRC_ACCOUNT,
  count(*) FILTER (WHERE TRX_TYPE = 'P2P') AS trxtype_P2P_90d,
  count(*) FILTER (WHERE TRX_TYPE = 'MerchantPay') AS trxtype_MerchantPay_90d,
  count(*) FILTER (WHERE TRX_TYPE = 'BillPay') AS trxtype_BillPay_90d,
  count(*) FILTER (WHERE TRX_TYPE = 'CashIn') AS trxtype_CashIn_90d,
  count(*) FILTER (WHERE TRX_TYPE = 'CashOut') AS trxtype_CashOut_90d
FROM o WHERE age <= 90 GROUP BY SRC_ACCOUNT) c
