"""Decile lift against a brute-force ranking, and look-back windows rebuilt from the daily roll-up."""

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ebbtide.config import DEFAULT
from ebbtide.operators import metrics
from ebbtide.plans import transactions as tp


def brute_lift(pdf: pd.DataFrame, groups: int) -> pd.DataFrame:
    srt = pdf.sort_values(["score", "id"], ascending=[False, True]).reset_index(drop=True)
    parts = [p for p in np.array_split(np.arange(len(srt)), groups) if len(p)]
    P, n = int(srt.y.sum()), len(srt)
    rows, ca, cc = [], 0, 0
    for g, idx in enumerate(parts, start=1):
        part = srt.iloc[idx]
        a, c = len(part), int(part.y.sum())
        ca, cc = ca + a, cc + c
        base = P / n
        rows.append((g, a, c, c / a, part.score.min(), part.score.max(),
                     (c / a) / base if P else None, ca, cc, (cc / ca) / base if P else None,
                     cc / P if P else None))
    return pd.DataFrame(rows, columns=["decile", "accounts", "churners", "churn_rate", "min_score", "max_score",
                                       "lift", "cum_accounts", "cum_churners", "cum_lift", "capture_rate"])


def _close(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-12)


@pytest.mark.parametrize("n,groups,with_pos", [(37, 10, True), (7, 10, True), (50, 10, False), (23, 4, True)])
def test_lift_by_group_matches_brute_force(spark, n, groups, with_pos):
    rng = np.random.default_rng(n)
    # made-up scores with many ties (few distinct values) and a repeated top score
    score = np.round(rng.integers(0, 6, n) / 5, 1)
    score[: n // 3] = 1.0
    y = (rng.random(n) < 0.3).astype(int) if with_pos else np.zeros(n, dtype=int)
    pdf = pd.DataFrame({"id": rng.permutation(n) * 3 + 1, "score": score, "y": y})
    got = metrics.lift_by_group(spark.createDataFrame(pdf), "score", "y", "id", groups=groups).orderBy("decile").toPandas()
    exp = brute_lift(pdf, groups)
    assert list(got.columns) == list(exp.columns)
    assert len(got) == len(exp)
    for c in exp.columns:
        for x, e in zip(got[c].tolist(), exp[c].tolist()):
            assert _close(x, e), (c, x, e)


def test_windows_rebuild_from_daily_rollup(spark, sf001):
    roll = tp.daily_activity_rollup(spark, sf001)
    stats = tp.trx_window_stats(spark, sf001)
    for n in DEFAULT.windows:
        w = roll.where(F.col("days_ago") <= n).groupBy("SRC_ACCOUNT").agg(
            F.sum("amt_count").alias("c"), F.sum("amt_sum").alias("s"), F.max("amt_max").alias("m"),
            F.sum("amt_sumsq").alias("q"))
        j = stats.select("SRC_ACCOUNT", f"trx_count_{n}d", f"trx_amt_sum_{n}d", f"trx_amt_max_{n}d",
                         f"trx_amt_std_{n}d").where(F.col(f"trx_count_{n}d").isNotNull()).join(w, "SRC_ACCOUNT", "full")
        pdf = j.toPandas()
        assert pdf[f"trx_count_{n}d"].notna().all() and pdf.c.notna().all()
        assert (pdf[f"trx_count_{n}d"] == pdf.c).all()
        assert np.allclose(pdf[f"trx_amt_sum_{n}d"], pdf.s.fillna(0.0), rtol=1e-9, atol=1e-6)
        both = pdf.m.notna()
        assert np.allclose(pdf.loc[both, f"trx_amt_max_{n}d"], pdf.loc[both, "m"])
        many = pdf.c > 1
        var = (pdf.q - pdf.s ** 2 / pdf.c) / (pdf.c - 1)
        std = np.sqrt(var.clip(lower=0))
        assert np.allclose(pdf.loc[many, f"trx_amt_std_{n}d"], std[many], rtol=1e-6, atol=1e-6)


def test_rollup_keeps_every_row(spark, data_root):
    odd = os.path.join(data_root, "odd")
    roll = tp.daily_activity_rollup(spark, odd).agg(F.sum("trx_rows")).first()[0]
    assert roll == tp.observed_transactions(spark, odd).count()
