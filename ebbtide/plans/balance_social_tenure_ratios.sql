-- Per cohort account: balance shift ratios, P2P sent-to-received ratio, activity per tenure day.
WITH o AS (
  SELECT *, CAST(floor(date_diff('microsecond', TRX_DATETIME, TIMESTAMP '2024-03-31 00:00:00') / 86400000000.0) AS INTEGER) AS age
  FROM trx WHERE TRX_DATETIME < TIMESTAMP '2024-04-01 00:00:00'
), coh AS (SELECT ACCOUNT_ID FROM train_labels UNION SELECT ACCOUNT_ID FROM test_ids), b AS (
  SELECT ACCOUNT_ID,
    avg(AVAILABLE_BALANCE) FILTER (WHERE DATE >= DATE '2024-03-02') AS a30,
    avg(AVAILABLE_BALANCE) FILTER (WHERE DATE < DATE '2024-02-01') AS ae,
    arg_max(AVAILABLE_BALANCE, DATE) FILTER (WHERE AVAILABLE_BALANCE IS NOT NULL) AS last
  FROM dayend_balance WHERE DATE < DATE '2024-04-01' GROUP BY ACCOUNT_ID
), s AS (
  SELECT SRC_ACCOUNT AS ACCOUNT_ID,
    CASE WHEN count(*) FILTER (WHERE age <= 90) > 0 THEN count(*) FILTER (WHERE age <= 90 AND TRX_TYPE = 'P2P') END AS p,
    CASE WHEN count(*) FILTER (WHERE age <= 90) > 0 THEN count(TRX_AMT) FILTER (WHERE age <= 90) END AS c90
  FROM o GROUP BY SRC_ACCOUNT
), q AS (
  SELECT DST_ACCOUNT AS ACCOUNT_ID, count(*) AS q
  FROM o WHERE age <= 90 AND TRX_TYPE = 'P2P' AND DST_ACCOUNT IS NOT NULL GROUP BY DST_ACCOUNT
), t AS (
  SELECT ACCOUNT_ID, date_diff('day', ACCOUNT_OPEN_DATE, DATE '2024-04-01') AS tenure
  FROM kyc WHERE ACCOUNT_TYPE = 'Customer'
)
SELECT coh.ACCOUNT_ID,
  b.a30 / (abs(b.ae) + 1e-9) AS bal_recent_vs_early,
  b.last / (abs(b.a30) + 1e-9) AS bal_last_vs_30davg,
  CAST(s.p AS DOUBLE) / (coalesce(q.q, 0) + 1) AS p2p_social_ratio,
  CAST(s.c90 AS DOUBLE) / nullif(nullif(t.tenure, 0) + 1, 0) AS activity_per_tenure
FROM coh LEFT JOIN b ON coh.ACCOUNT_ID = b.ACCOUNT_ID LEFT JOIN s ON coh.ACCOUNT_ID = s.ACCOUNT_ID
  LEFT JOIN q ON coh.ACCOUNT_ID = q.ACCOUNT_ID LEFT JOIN t ON coh.ACCOUNT_ID = t.ACCOUNT_ID
