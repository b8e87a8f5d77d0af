"""Laws of the model jobs on the smallest tables (where some folds hold no churner)."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ebbtide.operators.encoding import out_of_fold_encoding
from ebbtide.plans import features as fp
from ebbtide.plans import models as mp


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_every_labelled_account_scored_once(spark, small):
    oof = mp.boosted_oof_primary(spark, small).toPandas()
    labels = pd.read_parquet(os.path.join(small, "train_labels.parquet"))
    assert sorted(oof.ACCOUNT_ID) == sorted(labels.ACCOUNT_ID)
    assert oof.oof_score.between(0, 1).all() and set(oof.fold) <= set(range(5))
    assert (oof.best_round >= 1).all()


def test_scoring_run_follows_the_template(spark, small):
    out = mp.churn_scoring_run(spark, small).toPandas()
    tpl = pd.read_parquet(os.path.join(small, "sample_submission.parquet"))
    assert list(out.ACCOUNT_ID) == list(tpl.ACCOUNT_ID)
    assert out.CHURN_PROB.between(0, 1).all()
    test_ids = set(pd.read_parquet(os.path.join(small, "test_ids.parquet")).ACCOUNT_ID)
    assert (out[~out.ACCOUNT_ID.isin(test_ids)].CHURN_PROB == 0).all()


def test_blend_weight_is_searched_once(spark, small, monkeypatch):
    weight = mp.blend_weight(spark, small)
    monkeypatch.setattr(mp, "blend_choice", lambda *_: pytest.fail("searched again"))
    assert mp.blend_weight(spark, small) == weight


def test_label_and_id_never_enter_the_model():
    cols = mp.model_features()
    assert "ACCOUNT_ID" not in cols and "CHURN" not in cols and "REGION" not in cols
    assert len(cols) == 137


def test_fold_labels_do_not_move_own_encoding(spark):
    # made-up rows for the test
    rows = [(i, i % 5, "north" if i % 3 else "south", int(i % 4 == 0)) for i in range(60)]
    df = spark.createDataFrame(rows, "ACCOUNT_ID long, fold int, region string, CHURN int")
    flipped = df.withColumn("CHURN", F.when(F.col("fold") == 2, 1 - F.col("CHURN")).otherwise(F.col("CHURN")))
    a = out_of_fold_encoding(df, "region").where("fold = 2").select("ACCOUNT_ID", "region_target_enc")
    b = out_of_fold_encoding(flipped, "region").where("fold = 2").select("ACCOUNT_ID", "region_target_enc")
    assert a.exceptAll(b).count() == 0


def test_scoring_rows_do_not_move_the_medians(spark, small):
    _, imputer = fp.prepared_matrix(spark, small)
    base = fp.features_for(spark, small)
    from ebbtide.operators.features import base_feature_names
    from ebbtide.operators.imputation import fit_imputer
    only_labelled = fit_imputer(base.where(F.col("CHURN").isNotNull()), base_feature_names())
    assert only_labelled.medians == imputer.medians


def test_non_customers_get_no_attributes(spark, small):
    attrs = fp.account_attributes(spark, small).select("ACCOUNT_ID")
    kyc = spark.read.parquet(os.path.join(small, "kyc.parquet"))
    others = kyc.where(F.col("ACCOUNT_TYPE") != "Customer").select("ACCOUNT_ID")
    assert attrs.join(others, "ACCOUNT_ID").count() == 0
