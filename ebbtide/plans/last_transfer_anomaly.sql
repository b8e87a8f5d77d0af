-- Last transfer with an amount per sender, against the sender's strictly earlier amounts.
WITH kept AS (
    SELECT SRC_ACCOUNT, TRX_DATETIME, TRX_AMT FROM trx
    WHERE TRX_DATETIME < TIMESTAMP '2024-04-01' AND TRX_AMT IS NOT NULL
),
latest AS (SELECT SRC_ACCOUNT, max(TRX_DATETIME) AS last_time FROM kept GROUP BY SRC_ACCOUNT),
amounts AS (
    SELECT l.SRC_ACCOUNT, l.last_time, max(k.TRX_AMT) AS last_amt
    FROM latest l JOIN kept k ON k.SRC_ACCOUNT = l.SRC_ACCOUNT AND k.TRX_DATETIME = l.last_time
    GROUP BY l.SRC_ACCOUNT, l.last_time
),
earlier AS (
    SELECT k.SRC_ACCOUNT, count(*) AS n, avg(k.TRX_AMT) AS mean,
           CASE WHEN count(*) < 2 THEN NULL WHEN min(k.TRX_AMT) = max(k.TRX_AMT) THEN 0.0 ELSE stddev_samp(k.TRX_AMT) END AS std
    FROM kept k JOIN latest l ON k.SRC_ACCOUNT = l.SRC_ACCOUNT AND k.TRX_DATETIME < l.last_time
    GROUP BY k.SRC_ACCOUNT
)
SELECT a.SRC_ACCOUNT, a.last_time, a.last_amt, coalesce(e.n, 0) AS earlier_count, e.mean AS earlier_mean, e.std AS earlier_std,
       (a.last_amt - e.mean) / nullif(e.std, 0) AS z_score
FROM amounts a LEFT JOIN earlier e USING (SRC_ACCOUNT)
