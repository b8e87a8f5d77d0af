-- Per labelled account: 1 for non-churners, non-churners / churners for churners.
WITH c AS (SELECT count(*) FILTER (WHERE CHURN = 1) AS p, count(*) FILTER (WHERE CHURN = 0) AS n FROM train_labels)
SELECT ACCOUNT_ID, CHURN, CASE WHEN CHURN = 1 AND c.p > 0 THEN CAST(c.n AS DOUBLE) / c.p ELSE 1.0 END AS weight
FROM train_labels, c
