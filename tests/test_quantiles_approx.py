"""The approximate per-sender quantiles stay within the promised rank error of the exact ones."""

import os

import duckdb
import numpy as np

from ebbtide.plans.audits import profile_quantiles_approx


def test_rank_error_bound(spark, sf001):
    got = profile_quantiles_approx(spark, sf001).first()
    sums = duckdb.sql(f"""
        WITH o AS (SELECT *, CAST(floor(date_diff('microsecond', TRX_DATETIME, TIMESTAMP '2024-03-31')
                                      / 86400000000.0) AS INTEGER) AS age
                   FROM read_parquet('{os.path.join(sf001, "trx.parquet")}')
                   WHERE TRX_DATETIME < TIMESTAMP '2024-04-01')
        SELECT coalesce(sum(TRX_AMT), 0) AS s FROM o WHERE age BETWEEN 0 AND 90 GROUP BY SRC_ACCOUNT""").df()["s"]
    s = np.sort(sums.to_numpy())
    n = len(s)
    assert got["n"] == n
    for value, p in ((got["median_sum"], 0.5), (got["p99_sum"], 0.99)):
        lo, hi = np.searchsorted(s, value, "left"), np.searchsorted(s, value, "right")
        target = p * n
        assert min(abs(lo - target), abs(hi - target)) <= max(1.0, 0.001 * n) + 1
