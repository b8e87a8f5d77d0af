"""Studies of the churn model with fits of a few rounds on the smallest tables."""

import datetime as dt
import os
from dataclasses import replace

import pandas as pd
import pytest
from ebbtide.operators.features import feature_groups
from ebbtide.operators.modeling import PRIMARY

SHORT = replace(PRIMARY, name="short", max_iter=3, patience=2, min_instances_per_node=2)
LEAD, KNOWN_UNTIL = 30, dt.datetime(2024, 3, 2)


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def silence_auc(folder: str) -> float:
    """Share of pairs in which the churner has been silent for longer, ties half."""
    trx, labels = (pd.read_parquet(f"{folder}/{name}.parquet") for name in ("trx", "train_labels"))
    age = (pd.Timestamp(KNOWN_UNTIL - dt.timedelta(days=1)) - trx.TRX_DATETIME[trx.TRX_DATETIME < KNOWN_UNTIL]).dt.days
    silence = labels.ACCOUNT_ID.map(age.groupby(trx.SRC_ACCOUNT).min()).fillna(10**6)
    gone, loyal = silence[labels.CHURN == 1].to_numpy()[:, None], silence[labels.CHURN == 0].to_numpy()
    return ((gone > loyal) + (gone == loyal) / 2).mean()


def test_groups_hold_each_feature_once():
    names = [name for group in feature_groups().values() for name in group]
    assert len(names) == len(set(names)) == 118
