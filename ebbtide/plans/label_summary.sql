-- Labelled accounts and churn rate.
SELECT count(*) AS n, sum(CHURN) AS positives, CAST(sum(CHURN) AS DOUBLE) / count(*) AS churn_rate FROM train_labels
