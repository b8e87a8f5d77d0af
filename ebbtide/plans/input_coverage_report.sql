-- Labelled and scoring accounts with sent, received, balance and register rows before the cutoff.
WITH c AS (
  SELECT ACCOUNT_ID, 'train' AS cohort FROM train_labels UNION ALL SELECT ACCOUNT_ID, 'test' FROM test_ids
), f AS (
  SELECT c.cohort,
    EXISTS (SELECT 1 FROM trx t WHERE t.SRC_ACCOUNT = c.ACCOUNT_ID AND t.TRX_DATETIME < TIMESTAMP '2024-04-01 00:00:00') AS s,
    EXISTS (SELECT 1 FROM trx t WHERE t.DST_ACCOUNT = c.ACCOUNT_ID AND t.TRX_DATETIME < TIMESTAMP '2024-04-01 00:00:00') AS r,
    EXISTS (SELECT 1 FROM dayend_balance b WHERE b.ACCOUNT_ID = c.ACCOUNT_ID AND b.DATE < DATE '2024-04-01') AS b,
    EXISTS (SELECT 1 FROM kyc k WHERE k.ACCOUNT_ID = c.ACCOUNT_ID) AS k
  FROM c
)
SELECT cohort, count(*) AS accounts, count(*) FILTER (WHERE s) AS with_sent, count(*) FILTER (WHERE r) AS with_received,
  count(*) FILTER (WHERE b) AS with_balance, count(*) FILTER (WHERE k) AS with_kyc,
  count(*) FILTER (WHERE NOT (s OR r OR b OR k)) AS with_nothing
FROM f GROUP BY cohort
