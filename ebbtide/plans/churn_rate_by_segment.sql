-- Labelled accounts and churn rate per stored region and account type.
SELECT coalesce(k.REGION, 'UNK') AS region, coalesce(k.ACCOUNT_TYPE, 'UNK') AS account_type,
  count(*) AS n, sum(t.CHURN) AS positives, CAST(sum(t.CHURN) AS DOUBLE) / count(*) AS churn_rate
FROM train_labels t LEFT JOIN kyc k ON t.ACCOUNT_ID = k.ACCOUNT_ID
GROUP BY 1, 2
