"""Values worked out by hand for the boundary rules: the final partial day,
presence (null) versus zero, recency -1, drain against a later peak, trailing
runs, and tie handling in the ranking metrics. Rows are made up for the tests."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from ebbtide.operators import balances as bal
from ebbtide.operators import metrics
from ebbtide.operators import transactions as tx
from ebbtide.operators.features import joined_blocks
from ebbtide.operators.interactions import all_interactions
from ebbtide.operators.ranking import exact_quantiles
from ebbtide.sources.tables import SCHEMAS

A, B, C, D, M, L = 1, 2, 3, 4, 10, 11
T = dt.datetime


@pytest.fixture(scope="module")
def trx(spark):
    rows = [
        (T(2024, 3, 31, 12), A, B, 100.0, "P2P"),
        (T(2024, 3, 30, 12), A, M, 50.0, "MerchantPay"),
        (T(2024, 3, 23, 0, 0, 1), A, B, 30.0, "P2P"),
        (T(2024, 3, 23), A, M, 20.0, "CashOut"),
        (T(2024, 2, 15, 9), B, L, 200.0, "BillPay"),
        (T(2024, 3, 31, 8), B, L, 200.0, "BillPay"),
        (T(2024, 1, 1), C, L, 10.0, "BillPay"),
        (T(2024, 4, 1), C, A, 999.0, "P2P"),
    ]
    return spark.createDataFrame(rows, SCHEMAS["trx"])


@pytest.fixture(scope="module")
def balances(spark):
    d = dt.date
    rows = [(A, d(2024, 3, 27), 1000.0), (A, d(2024, 3, 28), 100.0), (A, d(2024, 3, 29), 10.0),
            (A, d(2024, 3, 30), 0.0), (A, d(2024, 3, 31), 0.0), (B, d(2024, 1, 1), 5.0),
            (B, d(2024, 3, 31), 100.0), (C, d(2024, 3, 10), 0.0)]
    return spark.createDataFrame(rows, SCHEMAS["dayend_balance"])


def by_key(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_day_age(trx):
    ages = [r["days_ago"] for r in tx.observed(trx).orderBy(F.col("TRX_DATETIME").desc()).collect()]
    assert ages == [-1, -1, 0, 7, 8, 44, 90]


def test_transaction_features(spark, trx):
    obs = tx.observed(trx)
    s = by_key(tx.sender_features(obs), "SRC_ACCOUNT")
    assert (s[A]["trx_count_7d"], s[B]["trx_count_7d"]) == (3, 1) and C not in s or s[C]["trx_count_7d"] is None
    assert s[A]["trx_amt_sum_7d"] == 180 and s[B]["trx_amt_sum_7d"] == 200
    assert math.isclose(s[A]["trx_amt_std_7d"], 36.055513, rel_tol=1e-6) and s[B]["trx_amt_std_7d"] == 0
    assert [s[k]["trx_count_90d"] for k in (A, B, C)] == [4, 2, 1]
    assert [s[k]["trx_count_3d"] for k in (A, B, C)] == [1, 0, None]
    assert [s[k]["days_since_last_trx"] for k in (A, B, C)] == [-1, -1, 90]
    assert [s[k]["trx_count_wm1"] for k in (A, B, C)] == [1, 1, 0]
    assert [s[k]["trx_count_30d_v2"] for k in (A, B, C)] == [3, 0, 0]
    slopes = [s[k]["activity_decay_slope"] for k in (A, B, C)]
    assert all(math.isclose(x, y, abs_tol=1e-6) for x, y in zip(slopes, [0.087912, 0.0, -0.032967]))
    assert [s[k]["weeks_since_active"] for k in (A, B, C)] == [0, 6, 12]
    assert [s[k]["bill_m0"] for k in (A, B, C)] == [None, 0, 0]
    assert [(s[k]["bill_m1"], s[k]["bill_missed_recent"]) for k in (B, C)] == [(1, 1), (0, 0)]
    u = by_key(tx.counterparty_breadth(obs), "SRC_ACCOUNT")
    assert [u[k]["unique_counterparties_90d"] for k in (A, B, C)] == [2, 1, 1]
    r = by_key(tx.receiver_features(obs), "DST_ACCOUNT")
    assert r[B]["p2p_recv_count_90d"] == 2 and (A not in r or r[A]["p2p_recv_count_90d"] is None)


def test_momentum_is_null_at_recency_minus_one(spark, trx, balances):
    kyc = spark.createDataFrame([], SCHEMAS["kyc"])
    cohort = spark.createDataFrame([(k,) for k in (A, B, C, D)], "ACCOUNT_ID long")
    j = joined_blocks(trx, balances, kyc, cohort).select("ACCOUNT_ID", *all_interactions())
    x = by_key(j, "ACCOUNT_ID")
    assert all(x[k]["activity_momentum"] is None for k in (A, B, C))
    assert x[D]["is_silent_30d"] == x[D]["is_silent_3d"] == 1
    assert x[A]["is_silent_3d"] == 0 and x[B]["is_silent_3d"] == 1


def test_balance_features(balances):
    f = by_key(bal.balance_features(bal.observed(balances)), "ACCOUNT_ID")
    assert [f[k]["bal_mean"] for k in (A, B, C)] == [222, 52.5, 0]
    assert [(f[k]["bal_first"], f[k]["bal_last"]) for k in (A, B, C)] == [(1000, 0), (5, 100), (0, 0)]
    assert [f[k]["bal_slope"] for k in (A, B, C)] == pytest.approx([-210, 95, 0])
    assert f[A]["bal_slope_14d"] == pytest.approx(-210) and f[B]["bal_slope_14d"] == 0 and f[C]["bal_slope_14d"] is None
    assert [f[k]["zero_bal_days"] for k in (A, B, C)] == [2, 0, 1]
    assert [f[k]["trailing_zero_bal_days"] for k in (A, B, C)] == [2, 0, 1]
    assert [f[k]["trailing_near_zero_bal_days"] for k in (A, B, C)] == [3, 0, 1]
    assert [(f[k]["bal_30d_avg"], f[k]["bal_early_avg"]) for k in (A, B, C)] == [(222, None), (100, 5), (0, None)]


def test_days_since_drain_uses_whole_window_peak(spark, balances):
    cohort = spark.createDataFrame([(k,) for k in (A, B, C, D)], "ACCOUNT_ID long")
    f = bal.balance_features(bal.observed(balances))
    got = by_key(bal.days_since_drain(f, cohort), "ACCOUNT_ID")
    assert [got[k]["days_since_drain"] for k in (A, B, C, D)] == [4, 91, -1, -1]


def test_repeated_rows_count_each_time(spark):
    d = dt.date(2024, 3, 30)
    rows = [(A, dt.date(2024, 3, 29), 50.0)] + [(A, d, 0.0)] * 4
    f = by_key(bal.balance_features(bal.observed(spark.createDataFrame(rows, SCHEMAS["dayend_balance"]))),
               "ACCOUNT_ID")
    assert f[A]["trailing_zero_bal_days"] == 4 and f[A]["zero_bal_days"] == 4
    assert f[A]["bal_slope"] == pytest.approx(-10.0)


@pytest.fixture(scope="module")
def scored(spark):
    rows = [(1, 1, 0.9), (2, 0, 0.8), (3, 1, 0.8), (4, 0, 0.4), (5, 1, 0.3), (6, 0, 0.1)]
    return spark.createDataFrame(rows, "ACCOUNT_ID long, CHURN int, score double")


def test_ranking_metrics(scored):
    assert metrics.roc_auc(scored, "score", "CHURN").first()["auc"] == pytest.approx(0.722222, abs=1e-6)
    assert metrics.average_precision(scored, "score", "CHURN").first()["avg_precision"] == pytest.approx(0.755556,
                                                                                                        abs=1e-6)
    t = metrics.precision_recall_with_ties(scored, "score", "CHURN", 0.3).first()
    assert (t["k"], t["selected"]) == (2, 3)
    assert t["precision_at_10"] == pytest.approx(2 / 3) and t["recall_at_10"] == pytest.approx(2 / 3)
    e = metrics.precision_recall_exact(scored, "score", "CHURN", "ACCOUNT_ID", 0.3).first()
    assert e["precision_at_10"] == pytest.approx(0.5) and e["recall_at_10"] == pytest.approx(1 / 3)


def test_metrics_null_for_one_class(spark):
    df = spark.createDataFrame([(1, 1, 0.5), (2, 1, 0.2)], "ACCOUNT_ID long, CHURN int, score double")
    assert metrics.roc_auc(df, "score", "CHURN").first()["auc"] is None


def test_moments_and_quantiles(spark):
    df = spark.createDataFrame([("f", v) for v in (1.0, 2.0, 3.0, 10.0)], "feature string, value double")
    q = exact_quantiles(df, "feature", "value", [0.5, 0.99]).first()
    assert q["q_0"] == pytest.approx(2.5) and q["q_1"] == pytest.approx(9.79)
    m = df.agg(F.skewness("value").alias("s"), F.kurtosis("value").alias("k")).first()
    assert m["s"] == pytest.approx(1.018234, abs=1e-6) and m["k"] == pytest.approx(-0.7696, abs=1e-4)
