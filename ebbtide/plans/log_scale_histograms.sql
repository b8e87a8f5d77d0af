-- Sixty equal-width bins of ln(1 + x) per feature over positive values of labelled senders.
WITH sent AS (
    SELECT t.*, date_diff('day', CAST(TRX_DATETIME AS DATE), DATE '2024-03-31')
                - CASE WHEN TRX_DATETIME > date_trunc('day', TRX_DATETIME) THEN 1 ELSE 0 END AS age
    FROM trx t WHERE TRX_DATETIME < TIMESTAMP '2024-04-01' AND SRC_ACCOUNT IN (SELECT ACCOUNT_ID FROM train_labels)
),
wide AS (
    SELECT SRC_ACCOUNT,
           CAST(count(TRX_AMT) FILTER (age <= 30) AS DOUBLE) AS trx_count_30d,
           CAST(count(DISTINCT DST_ACCOUNT) FILTER (age <= 30) AS DOUBLE) AS unique_counterparties_30d,
           round(sum(TRX_AMT) FILTER (age <= 90), 2) AS trx_amt_sum_90d,
           CASE WHEN count(TRX_AMT) FILTER (age <= 90) > 1 AND min(TRX_AMT) FILTER (age <= 90) = max(TRX_AMT) FILTER (age <= 90)
                THEN 0.0 ELSE stddev_samp(TRX_AMT) FILTER (age <= 90) END AS trx_amt_std_90d
    FROM sent WHERE age >= 0 GROUP BY SRC_ACCOUNT
),
long AS (
    UNPIVOT wide ON trx_count_30d, unique_counterparties_30d, trx_amt_sum_90d, trx_amt_std_90d INTO NAME feature VALUE v
),
x AS (SELECT feature, ln(1 + v) AS x FROM long WHERE v > 0),
edges AS (SELECT feature, min(x) AS lo, max(x) AS hi FROM x GROUP BY feature),
placed AS (
    SELECT x.feature, CASE WHEN hi > lo THEN least(floor((x - lo + 1e-9) / (hi - lo) * 60), 59) ELSE 0 END AS bin, count(*) AS n
    FROM x JOIN edges USING (feature) GROUP BY ALL
)
SELECT e.feature, CAST(b.bin AS INTEGER) AS bin, lo + b.bin * (hi - lo) / 60 AS bin_lo, lo + (b.bin + 1) * (hi - lo) / 60 AS bin_hi, coalesce(p.n, 0) AS count
FROM edges e CROSS JOIN (SELECT unnest(range(60)) AS bin) b LEFT JOIN placed p ON p.feature = e.feature AND p.bin = b.bin
