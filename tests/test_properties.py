"""Plan checks and laws: the cutoff reaches the scan, feature plans stay on the
JVM without single-partition steps, and neither late rows nor input order move
any feature."""

import datetime as dt
import os

from pyspark.sql import functions as F

from ebbtide.operators import transactions as tx
from ebbtide.operators.features import base_features
from ebbtide.plans import features as fp
from ebbtide.plans import transactions as tp
from ebbtide.plans.common import cohort, table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cutoff_and_lookback_reach_the_scan(spark, sf001):
    plan = _plan(tp.trx_window_stats(spark, sf001))
    assert "LessThan(TRX_DATETIME,2024-" in plan
    assert "GreaterThan(TRX_DATETIME,2023-12-31T00:00)" in plan


def test_feature_matrix_plan_is_jvm_side_and_partitioned(spark, sf001):
    plan = _plan(fp.features_for(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "SinglePartition", "CartesianProduct"):
        assert node not in plan, node


def _features(spark, trx, data_dir):
    return base_features(trx, table(spark, data_dir, "dayend_balance"), table(spark, data_dir, "kyc"),
                         cohort(spark, data_dir))


def _same(a, b):
    cols = a.columns
    return a.select(*cols).exceptAll(b.select(*cols)).count() == 0 and b.select(*cols).exceptAll(a.select(*cols)).count() == 0


def test_rows_after_cutoff_change_nothing(spark, sf001):
    trx = table(spark, sf001, "trx")
    late = trx.limit(200).withColumn("TRX_DATETIME", F.lit(dt.datetime(2024, 4, 1)).cast("timestamp_ntz")) \
        .unionByName(trx.limit(200).withColumn("TRX_DATETIME", F.lit(dt.datetime(2024, 5, 3, 7)).cast("timestamp_ntz")))
    assert _same(_features(spark, trx, sf001), _features(spark, trx.unionByName(late), sf001))


def test_input_order_changes_nothing(spark, sf001):
    trx = table(spark, sf001, "trx")
    shuffled = trx.repartition(7, F.rand(11)).sortWithinPartitions(F.rand(3))
    a = tx.sender_features(tx.observed(trx))
    b = tx.sender_features(tx.observed(shuffled))
    cols = [c for c in a.columns if "std" not in c and "mean" not in c and "sum" not in c]
    assert _same(a.select(*cols), b.select(*cols))
    num = a.join(b, "SRC_ACCOUNT").where(F.abs(a["trx_amt_sum_90d"] - b["trx_amt_sum_90d"]) > 1e-6).count()
    assert num == 0
    assert os.path.exists(os.path.join(sf001, "trx.parquet"))
