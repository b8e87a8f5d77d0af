"""Model reports recomputed by brute force from the same out-of-fold scores."""

import math

import numpy as np
import pytest

from ebbtide.plans import models as mp


def pair_auc(score: np.ndarray, y: np.ndarray) -> float:
    pos, neg = score[y == 1], score[y == 0]
    diff = pos[:, None] - neg[None, :]
    return float(((diff > 0) + 0.5 * (diff == 0)).mean())


def step_ap(score: np.ndarray, y: np.ndarray) -> float:
    total, tp, seen = 0.0, 0, 0
    for v in sorted(set(score.tolist()), reverse=True):
        at = score == v
        tp += int(y[at].sum())
        seen += int(at.sum())
        total += (tp / seen) * int(y[at].sum())
    return total / y.sum()


@pytest.fixture(scope="module")
def scale(data_root):
    import os
    return os.path.join(data_root, "sf0.01")


def test_fold_auc_matches_pairs(spark, scale):
    got = {(r.model, r.fold): r.auc for r in mp.model_fold_auc(spark, scale).collect()}
    for name, job in (("primary", mp.boosted_oof_primary), ("secondary", mp.boosted_oof_secondary)):
        oof = job(spark, scale).toPandas()
        for fold, part in oof.groupby("fold"):
            exp = pair_auc(part.oof_score.to_numpy(), part.CHURN.to_numpy())
            assert math.isclose(got[(name, fold)], exp, rel_tol=1e-9), (name, fold)
    assert len(got) == 10


def test_blended_metrics_match_brute_force(spark, scale):
    row = mp.blended_oof_metrics(spark, scale).first()
    b = mp.blended_oof(spark, scale).toPandas()
    s, y = b.blend.to_numpy(), b.CHURN.to_numpy()
    assert math.isclose(row.blend_auc, pair_auc(s, y), rel_tol=1e-9)
    assert math.isclose(row.blend_avg_precision, step_ap(s, y), rel_tol=1e-9)
    top = b.sort_values(["blend", "ACCOUNT_ID"], ascending=[False, True]).head(math.ceil(len(b) * 0.1))
    assert math.isclose(row.blend_precision_at_10, top.CHURN.mean(), rel_tol=1e-9)
    assert math.isclose(row.blend_recall_at_10, top.CHURN.sum() / y.sum(), rel_tol=1e-9)
    assert 0.0 <= row.weight <= 1.0
