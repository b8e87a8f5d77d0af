-- Per stored transfer type: rows, rows at or after the cutoff, missing fields, known flag.
SELECT TRX_TYPE, count(*) AS rows,
  count(*) FILTER (WHERE TRX_DATETIME >= TIMESTAMP '2024-04-01 00:00:00') AS rows_after_cutoff,
  count(*) FILTER (WHERE TRX_AMT IS NULL) AS null_amount,
  count(*) FILTER (WHERE TRX_AMT < 0) AS negative_amount,
  count(*) FILTER (WHERE DST_ACCOUNT IS NULL) AS null_receiver,
  CASE WHEN TRX_TYPE IN ('P2P', 'MerchantPay', 'BillPay', 'CashIn', 'CashOut') THEN 1 ELSE 0 END AS known
FROM trx GROUP BY TRX_TYPE
