-- Per cohort account: distinct P2P partners, and those silent since 29 February or known to have churned.
WITH t AS (SELECT * FROM trx WHERE TRX_DATETIME < TIMESTAMP '2024-04-01'), p2p AS (
  SELECT SRC_ACCOUNT AS a, DST_ACCOUNT AS b FROM t WHERE TRX_TYPE = 'P2P' AND SRC_ACCOUNT <> DST_ACCOUNT
), pairs AS (SELECT a, b FROM p2p UNION SELECT b, a FROM p2p),
senders AS (SELECT SRC_ACCOUNT AS b, max(TRX_DATETIME) <= TIMESTAMP '2024-02-29' AS silent FROM t GROUP BY ALL),
cohort AS (SELECT ACCOUNT_ID FROM train_labels UNION SELECT ACCOUNT_ID FROM test_ids)
SELECT c.ACCOUNT_ID, count(p.b) AS partners, count(*) FILTER (WHERE silent) AS silent_partners,
  count(l.CHURN) AS labelled_partners, count(*) FILTER (WHERE l.CHURN = 1) AS churned_partners,
  count(*) FILTER (WHERE l.CHURN = 1) / nullif(count(l.CHURN), 0) AS churn_exposure
FROM cohort c LEFT JOIN pairs p ON p.a = c.ACCOUNT_ID LEFT JOIN senders s ON s.b = p.b LEFT JOIN train_labels l ON l.ACCOUNT_ID = p.b
GROUP BY c.ACCOUNT_ID
