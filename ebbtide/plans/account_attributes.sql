-- Per customer account: tenure, gender code (binary order, null last) and region.
WITH c AS (SELECT * FROM kyc WHERE ACCOUNT_TYPE = 'Customer'),
g AS (
  SELECT GENDER, CAST(row_number() OVER (ORDER BY GENDER ASC NULLS LAST) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT GENDER FROM c) d
)
SELECT c.ACCOUNT_ID,
  CAST(date_diff('day', c.ACCOUNT_OPEN_DATE, DATE '2024-04-01') AS INTEGER) AS account_age_days,
  g.code AS GENDER_enc,
  coalesce(c.REGION, 'UNK') AS REGION
FROM c JOIN g ON c.GENDER IS NOT DISTINCT FROM g.GENDER
