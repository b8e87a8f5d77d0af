-- Template rows in file order with the clipped, half-to-even rounded 0.6 / 0.4 stand-in blend.
WITH o AS (
  SELECT *, CAST(floor(date_diff('microsecond', TRX_DATETIME, TIMESTAMP '2024-03-31 00:00:00') / 86400000000.0) AS INTEGER) AS age
  FROM trx WHERE TRX_DATETIME < TIMESTAMP '2024-04-01 00:00:00'
), a AS (
  SELECT SRC_ACCOUNT AS ACCOUNT_ID, min(age) AS d, count(*) FILTER (WHERE age <= 30) AS n FROM o GROUP BY SRC_ACCOUNT
), s AS (
  SELECT t.ACCOUNT_ID,
    0.6 * round(CAST(coalesce(a.d, 120) + 1 AS DOUBLE) / (coalesce(a.d, 120) + 8), 2)
      + 0.4 * round(1.0 / (1 + coalesce(a.n, 0)), 2) AS blend
  FROM test_ids t LEFT JOIN a ON t.ACCOUNT_ID = a.ACCOUNT_ID
), tpl AS (SELECT ACCOUNT_ID, row_number() OVER () AS position FROM sample_submission)
SELECT tpl.position, tpl.ACCOUNT_ID, round_even(coalesce(least(greatest(s.blend, 0.0), 1.0), 0.0), 6) AS CHURN_PROB
FROM tpl LEFT JOIN s ON tpl.ACCOUNT_ID = s.ACCOUNT_ID
