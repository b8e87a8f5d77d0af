-- Recency-score AUC per id-based fold, pooled (fold null), and the population std of fold AUCs.
WITH o AS (
  SELECT *, CAST(floor(date_diff('microsecond', TRX_DATETIME, TIMESTAMP '2024-03-31 00:00:00') / 86400000000.0) AS INTEGER) AS age
  FROM trx WHERE TRX_DATETIME < TIMESTAMP '2024-04-01 00:00:00'
), a AS (
  SELECT SRC_ACCOUNT AS ACCOUNT_ID, min(age) AS d, count(*) FILTER (WHERE age <= 30) AS n FROM o GROUP BY SRC_ACCOUNT
), l AS (
  SELECT t.ACCOUNT_ID, t.CHURN, CAST(((t.ACCOUNT_ID % 5) + 5) % 5 AS INTEGER) AS fold, round(CAST(coalesce(a.d, 120) + 1 AS DOUBLE) / (coalesce(a.d, 120) + 8), 2) AS score_recency,
    round(1.0 / (1 + coalesce(a.n, 0)), 2) AS score_volume
  FROM train_labels t LEFT JOIN a ON t.ACCOUNT_ID = a.ACCOUNT_ID
), per AS (
  SELECT f.fold,
    (SELECT sum(CASE WHEN p.score_recency > q.score_recency THEN 1.0 WHEN p.score_recency = q.score_recency THEN 0.5 ELSE 0.0 END)
            / nullif(count(*), 0)
     FROM l p JOIN l q ON p.fold = f.fold AND q.fold = f.fold AND p.CHURN = 1 AND q.CHURN = 0) AS auc
  FROM (SELECT DISTINCT fold FROM l) f
), pooled AS (
  SELECT CAST(NULL AS INTEGER) AS fold,
    sum(CASE WHEN p.score_recency > q.score_recency THEN 1.0 WHEN p.score_recency = q.score_recency THEN 0.5 ELSE 0.0 END)
      / nullif(count(*), 0) AS auc
  FROM l p JOIN l q ON p.CHURN = 1 AND q.CHURN = 0
), sd AS (SELECT stddev_pop(auc) AS fold_auc_std FROM per)
SELECT fold, auc, fold_auc_std FROM (SELECT * FROM per UNION ALL SELECT * FROM pooled) x, sd
