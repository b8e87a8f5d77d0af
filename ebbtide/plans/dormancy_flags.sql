-- Per cohort account: transfer silence combined with trailing zero or near-zero balance runs.
WITH o AS (
  SELECT *, CAST(floor(date_diff('microsecond', TRX_DATETIME, TIMESTAMP '2024-03-31 00:00:00') / 86400000000.0) AS INTEGER) AS age
  FROM trx WHERE TRX_DATETIME < TIMESTAMP '2024-04-01 00:00:00'
), coh AS (SELECT ACCOUNT_ID FROM train_labels UNION SELECT ACCOUNT_ID FROM test_ids), s AS (
  SELECT SRC_ACCOUNT AS ACCOUNT_ID,
    count(*) FILTER (WHERE age >= 0 AND age < 3) AS n3,
    count(TRX_AMT) FILTER (WHERE age <= 30) AS n30
  FROM o GROUP BY SRC_ACCOUNT
), p AS (
  SELECT *, row_number() OVER (PARTITION BY ACCOUNT_ID ORDER BY DATE) AS pos,
    max(AVAILABLE_BALANCE) OVER (PARTITION BY ACCOUNT_ID) AS peak
  FROM dayend_balance WHERE DATE < DATE '2024-04-01'
), z AS (
  SELECT ACCOUNT_ID,
    count(*) - coalesce(max(pos) FILTER (WHERE NOT coalesce(AVAILABLE_BALANCE <= 0, false)), 0) AS z,
    count(*) - coalesce(max(pos) FILTER (WHERE NOT coalesce(AVAILABLE_BALANCE <= 0.01 * greatest(coalesce(peak, 1e-9), 1e-9), false)), 0) AS nz
  FROM p GROUP BY ACCOUNT_ID
), f AS (
  SELECT coh.ACCOUNT_ID, coalesce(s.n3, 0) = 0 AS s3, coalesce(s.n30, 0) = 0 AS s30,
    coalesce(z.z, 0) AS z, coalesce(z.nz, 0) AS nz
  FROM coh LEFT JOIN s ON coh.ACCOUNT_ID = s.ACCOUNT_ID LEFT JOIN z ON coh.ACCOUNT_ID = z.ACCOUNT_ID
)
SELECT ACCOUNT_ID,
  CASE WHEN s3 THEN nz ELSE 0 END AS dormant_combo,
  CAST(s3 AND nz > 0 AS INTEGER) AS is_fully_dormant,
  CAST(s30 AND z > 0 AS INTEGER) AS is_fully_dormant_30d
FROM f
