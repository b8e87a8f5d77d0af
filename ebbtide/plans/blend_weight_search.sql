-- AUC of blends w*a + (1-w)*b for w = 0, 0.05, ..., 1, ranked on exact hundredths; best weight flagged.
WITH o AS (
  SELECT *, CAST(floor(date_diff('microsecond', TRX_DATETIME, TIMESTAMP '2024-03-31 00:00:00') / 86400000000.0) AS INTEGER) AS age
  FROM trx WHERE TRX_DATETIME < TIMESTAMP '2024-04-01 00:00:00'
), a AS (
  SELECT SRC_ACCOUNT AS ACCOUNT_ID, min(age) AS d, count(*) FILTER (WHERE age <= 30) AS n FROM o GROUP BY SRC_ACCOUNT
), l AS (
  SELECT t.ACCOUNT_ID, t.CHURN,
    CAST(round(round(CAST(coalesce(a.d, 120) + 1 AS DOUBLE) / (coalesce(a.d, 120) + 8), 2) * 100) AS BIGINT) AS ia,
    CAST(round(round(1.0 / (1 + coalesce(a.n, 0)), 2) * 100) AS BIGINT) AS ib
  FROM train_labels t LEFT JOIN a ON t.ACCOUNT_ID = a.ACCOUNT_ID
), w AS (SELECT range AS i FROM range(21)),
b AS (SELECT w.i, l.CHURN, w.i * l.ia + (20 - w.i) * l.ib AS v FROM l, w),
auc AS (
  SELECT p.i, sum(CASE WHEN p.v > q.v THEN 1.0 WHEN p.v = q.v THEN 0.5 ELSE 0.0 END) / count(*) AS auc
  FROM b p JOIN b q ON p.i = q.i AND p.CHURN = 1 AND q.CHURN = 0 GROUP BY p.i
), best AS (SELECT min(i) AS i FROM auc WHERE auc = (SELECT max(auc) FROM auc))
SELECT auc.i / 20.0 AS weight, auc.auc, CAST(auc.i = best.i AS INTEGER) AS is_best FROM auc, best
