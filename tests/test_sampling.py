"""Folds, samples and encodings obey their laws, checked by brute force in pandas."""

import os

import pandas as pd

from ebbtide.plans import sampling as sp


def test_fold_sizes_balanced_and_seeded(spark, sf001):
    a = sp.stratified_folds(spark, sf001).toPandas()
    b = sp.stratified_folds(spark, sf001).toPandas()
    labels = pd.read_parquet(os.path.join(sf001, "train_labels.parquet"))
    assert len(a) == len(labels) and a["ACCOUNT_ID"].is_unique
    sizes = a.groupby(["CHURN", "fold"]).size().unstack(fill_value=0)
    assert (sizes.max(axis=1) - sizes.min(axis=1)).max() <= 1
    assert set(a["fold"]) <= set(range(5))
    m = a.merge(b, on="ACCOUNT_ID")
    assert (m["fold_x"] == m["fold_y"]).all()
    # not id order: sorted ids do not cycle through folds
    s = a.sort_values("ACCOUNT_ID")
    assert not (s["fold"].diff().fillna(1) % 5 == 1).all()


def test_undersample_and_sample_sizes(spark, sf001):
    u = sp.undersample_negatives(spark, sf001).toPandas()
    labels = pd.read_parquet(os.path.join(sf001, "train_labels.parquet"))
    p, n = int((labels.CHURN == 1).sum()), int((labels.CHURN == 0).sum())
    assert u["ACCOUNT_ID"].is_unique
    assert int((u.CHURN == 1).sum()) == p and int((u.CHURN == 0).sum()) == min(p, n)
    s = sp.explanation_sample(spark, sf001).toPandas()
    assert len(s) == min(5000, len(labels)) and s["ACCOUNT_ID"].is_unique


def test_class_weights_balance_totals(spark, sf001):
    w = sp.class_weights(spark, sf001).toPandas()
    tot = w.groupby("CHURN")["weight"].sum()
    assert abs(tot[0] - tot[1]) < 1e-6


def test_region_encoding_follows_from_folds(spark, sf001):
    enc = sp.region_target_encoding(spark, sf001).toPandas()
    labels = pd.read_parquet(os.path.join(sf001, "train_labels.parquet"))
    df = enc.merge(labels, on="ACCOUNT_ID")
    for _, r in df.sample(40, random_state=1).iterrows():
        other = df[df.fold != r.fold]
        same = other[other.region == r.region]
        exp = same.CHURN.mean() if len(same) else other.CHURN.mean()
        assert abs(exp - r.REGION_target_enc) < 1e-12
