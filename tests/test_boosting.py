"""Trees grown side by side: the same as MLlib's, whole over several blocks, and in few jobs."""

import random

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from ebbtide.operators import boosting
from ebbtide.operators.boosting import BoostingPreset, Fit, fit_boosted
from ebbtide.operators.modeling import FoldFit, assemble, fit_folds, fit_trees, values_of
from ebbtide.operators.trees import BoostedTrees

COLS = ["a", "b", "c"]
PRESET = BoostingPreset("six", max_iter=6, step_size=0.1, max_depth=3, min_instances_per_node=5, patience=6)


@pytest.fixture(scope="module")
def rows(spark):
    # made-up rows for the test: the label depends on a and b, c is noise
    rnd, out = random.Random(4), []
    for i in range(500):
        a, b, c = rnd.random(), rnd.random(), rnd.random()
        out.append((i, a, b, c, int(a + 0.6 * b + 0.5 * rnd.random() > 1.2), i % 5 == 0))
    return spark.createDataFrame(out, "ACCOUNT_ID long, a double, b double, c double, y int, held boolean").coalesce(1).checkpoint()


def test_scores_are_those_of_mllib(spark, rows):
    learning = rows.where("not held")
    theirs = BoostedTrees.of(spark, GBTClassifier(labelCol="y", maxIter=6, stepSize=0.1, maxDepth=3, minInstancesPerNode=5).fit(assemble(learning, COLS)))
    own = fit_trees(rows, COLS, PRESET, "y", None, "held")
    x = rows.toPandas()[COLS].to_numpy()
    assert np.allclose(own.probabilities(x), theirs.first(own.rounds).probabilities(x), atol=1e-3)


def test_several_blocks_give_the_trees_of_one(rows, monkeypatch):
    preset = BoostingPreset("drawn", max_iter=6, step_size=0.1, max_depth=4, min_instances_per_node=5, subsampling_rate=0.8, feature_fraction=0.7, patience=6)
    data = rows.select("held", F.array(F.lit(0), F.lit(1)).alias("fits"), values_of(COLS).alias("x"), "y", F.xxhash64("ACCOUNT_ID").alias("h"))
    fits = [Fit(preset, (0, 1, 2), 3.0), Fit(preset, (0, 2))]
    one = fit_boosted(data.where("not held"), data.where("held"), fits)
    monkeypatch.setattr(boosting, "BLOCK_ROWS", 150)
    monkeypatch.setattr(boosting, "ROUNDS_A_BASE", 2)
    several = fit_boosted(data.where("not held"), data.where("held"), fits)
    x = rows.toPandas()[COLS].to_numpy()
    for a, b, columns in zip(one, several, ([0, 1, 2], [0, 2]), strict=True):
        assert a.rounds == b.rounds
        assert np.allclose(a.probabilities(x[:, columns]), b.probabilities(x[:, columns]), atol=1e-6)


def test_models_side_by_side_take_no_more_jobs_than_one(spark, rows):
    data = rows.select("held", F.array(*map(F.lit, range(6))).alias("fits"), values_of(COLS).alias("x"), "y", F.xxhash64("ACCOUNT_ID").alias("h"))

    def jobs(n: int) -> int:
        group = f"boosting-{n}"
        spark.sparkContext.setJobGroup(group, group)
        own = data.withColumn("fits", F.slice("fits", 1, n))
        fit_boosted(own.where("not held"), own.where("held"), [Fit(PRESET, (0, 1, 2))] * n)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    assert jobs(6) <= jobs(1) + 2


def test_of_two_siblings_only_the_smaller_is_counted(monkeypatch):
    # made-up rows for the test: the label depends on the first two of four features
    rng = np.random.default_rng(5)
    codes = rng.integers(0, 32, (4, 3000)).astype(np.uint8)
    fit = Fit(BoostingPreset("deep", max_iter=1, step_size=0.1, max_depth=5, min_instances_per_node=5), (0, 1, 2, 3), 3.0)
    block = boosting._Block(0, codes, codes[0] + codes[1] // 2.0 > 30, np.arange(3000, dtype=np.uint64), np.zeros(3000)).after([], 0, fit)
    whole = boosting._Tree(np.arange(4))
    while len(whole.waiting):
        at = boosting._node_of(whole.walk(), codes, block.drawn)
        whole.split(boosting.best_splits(block.histograms(at, whole.waiting, whole.columns, 32), whole.columns, fit), fit.preset)
    counted, histograms = [], boosting._Block.histograms
    monkeypatch.setattr(boosting._Block, "histograms", lambda b, at, nodes, *rest: counted.append(np.isin(at, nodes).sum()) or histograms(b, at, nodes, *rest))
    tree = boosting._Tree(np.arange(4))
    block.grow(tree, fit, 32)
    assert counted[0] == 3000 and len(counted) > 2 and max(counted[1:]) <= 1500
    assert np.array_equal(tree.sums, whole.sums) and np.array_equal(tree.left, whole.left) and np.array_equal(tree.cut, whole.cut)


def test_features_are_worked_out_twice_however_many_folds(spark, rows):
    worked_out = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            worked_out.add(batch.num_rows)
            yield batch

    region = F.when(F.col("ACCOUNT_ID") % 3 == 0, "north").otherwise("south")
    data = rows.select("ACCOUNT_ID", *COLS, F.col("y").alias("CHURN"), F.col("held").alias("stopping"), (F.floor(F.col("ACCOUNT_ID") / 5) % 5).alias("fold"), region.alias("REGION"))
    models, scores = fit_folds(data.mapInArrow(counted, data.schema), [FoldFit(fold, COLS, PRESET, "REGION") for fold in range(5)])
    assert worked_out.value == 2 * 500 and scores.count() == 500
    for model in models:
        others = data.where(F.col("fold") != model.fold).toPandas()
        assert dict(model.encoding.table.toPandas().to_numpy()) == pytest.approx(others.groupby("REGION")["CHURN"].mean().to_dict())
        assert model.encoding.fallback == pytest.approx(others["CHURN"].mean())
