-- Per month of opening and whole week since opening: new customers and those that sent a transfer.
WITH weeks AS (
  SELECT ACCOUNT_ID, date_trunc('month', ACCOUNT_OPEN_DATE)::DATE AS open_month, w::INT AS week, ACCOUNT_OPEN_DATE + 7 * w::INT AS first_day
  FROM kyc, range(0, 13) AS r(w)
  WHERE ACCOUNT_TYPE = 'Customer' AND ACCOUNT_OPEN_DATE BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
    AND ACCOUNT_OPEN_DATE + 7 * w::INT + 6 <= DATE '2024-03-31'
), sent AS (SELECT DISTINCT SRC_ACCOUNT, TRX_DATETIME::DATE AS day FROM trx)
SELECT open_month, week, count(DISTINCT ACCOUNT_ID) AS accounts, count(DISTINCT SRC_ACCOUNT) AS active,
  count(DISTINCT SRC_ACCOUNT) / count(DISTINCT ACCOUNT_ID) AS retention
FROM weeks LEFT JOIN sent ON SRC_ACCOUNT = ACCOUNT_ID AND day BETWEEN first_day AND first_day + 6
GROUP BY open_month, week
