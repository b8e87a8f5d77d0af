-- Transfers whose five columns occur two or more times, with their copy count.
SELECT TRX_DATETIME, SRC_ACCOUNT, DST_ACCOUNT, TRX_AMT, TRX_TYPE, count(*) AS copies
FROM trx GROUP BY TRX_DATETIME, SRC_ACCOUNT, DST_ACCOUNT, TRX_AMT, TRX_TYPE
HAVING count(*) >= 2
