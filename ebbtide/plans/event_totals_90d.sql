-- Per labelled sender: transfer rows in the 90 full days before the cutoff.
WITH o AS (
  SELECT *, CAST(floor(date_diff('microsecond', TRX_DATETIME, TIMESTAMP '2024-03-31 00:00:00') / 86400000000.0) AS INTEGER) AS age
  FROM trx WHERE TRX_DATETIME < TIMESTAMP '2024-04-01 00:00:00'
)
SELECT SRC_ACCOUNT, count(*) AS total_trx_90d
FROM o WHERE age BETWEEN 0 AND 90 AND SRC_ACCOUNT IN (SELECT ACCOUNT_ID FROM train_labels)
GROUP BY SRC_ACCOUNT
