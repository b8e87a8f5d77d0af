"""Transfer histories against plain Python, and slopes of very long balance series."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ebbtide.operators.balances import balance_features
from ebbtide.plans.behaviour import transfer_sequences
from tests.sqlcheck import duck


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_histories_hold_every_transfer_in_order(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    found = {r.ACCOUNT_ID: r for r in transfer_sequences(spark, data_dir).collect()}
    labels = dict(duck(data_dir, "SELECT ACCOUNT_ID, CHURN FROM train_labels").itertuples(index=False))
    wanted = {account: [] for account in [*labels, *duck(data_dir, "SELECT ACCOUNT_ID FROM test_ids").ACCOUNT_ID]}
    for row in spark.read.parquet(f"{data_dir}/trx.parquet").collect():
        if row.TRX_DATETIME < dt.datetime(2024, 4, 1):
            for account, sent in ((row.SRC_ACCOUNT, 1), (row.DST_ACCOUNT, 0)):
                if account in wanted:
                    wanted[account].append((row.TRX_DATETIME, sent, row.TRX_AMT, row.TRX_TYPE))
    assert found.keys() == wanted.keys()
    for account, entries in wanted.items():
        entries.sort(key=lambda e: (e[0], e[1], e[2] is not None, e[2] or 0, e[3] is not None, (e[3] or "").encode()))
        row = found[account]
        assert list(zip(row.times, row.sent, row.amounts, row.types, strict=True)) == entries
    assert {a: r.CHURN for a, r in found.items() if r.CHURN is not None} == labels


def test_slopes_survive_millions_of_repeated_rows(spark):
    """Ten million copies of an early day don't blur a trend of a hundredth a day at the end."""
    day = F.date_add(F.lit(dt.date(2024, 3, 20)), F.col("id").cast("int"))
    copies = spark.range(10_000_000).select(F.lit(1).alias("ACCOUNT_ID"), F.lit(dt.date(2024, 1, 5)).alias("DATE"), F.lit(5000.0).alias("AVAILABLE_BALANCE"))
    last = spark.range(10).select(F.lit(1), day, 5000 + F.col("id") / 100)
    row = balance_features(copies.union(last)).first()
    assert row.bal_slope_14d == pytest.approx(0.01, rel=1e-6)
    n, late = 10_000_010, [(k - 9, k / 100) for k in range(10)]  # positions counted from the last row
    centre, mean = -(n - 1) / 2, sum(y for _, y in late) / n
    exact = sum((x - centre) * y for x, y in late) / (n * (n * n - 1) / 12)
    assert mean > 0 and row.bal_slope == pytest.approx(exact, rel=1e-4)
