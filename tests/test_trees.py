"""Penalised leaves, ranking of tree prefixes, and where boosting stops."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array

from ebbtide.operators.encoding import FoldEncoding
from ebbtide.operators.modeling import BoostingPreset, FoldModel, assemble, fit_trees, fold_averages, values_of
from ebbtide.operators.trees import BoostedTrees, best_prefix, penalised_value

COLS = ["a", "b", "c"]


@pytest.fixture(scope="module")
def rows(spark):
    # made-up rows for the test: the label depends on a and b, c is noise
    rnd, out = random.Random(3), []
    for i in range(300):
        a, b, c = rnd.random(), rnd.random(), rnd.random()
        out.append((i, a, b, c, int(a + 0.6 * b + 0.5 * rnd.random() > 1.2), i % 4 == 0))
    return spark.createDataFrame(out, "ACCOUNT_ID long, a double, b double, c double, y int, held boolean").coalesce(1).checkpoint()


@pytest.fixture(scope="module")
def model(rows):
    return GBTClassifier(labelCol="y", maxIter=8, maxDepth=3, subsamplingRate=0.8, featureSubsetStrategy="0.7", seed=1).fit(assemble(rows, COLS))


def test_leaf_values_shrink_by_both_penalties():
    assert penalised_value(6.0, 3.0, 0.0, 0.0) == 2.0
    assert penalised_value(6.0, 3.0, 1.0, 2.0) == 1.0
    assert penalised_value(-6.0, 3.0, 1.0, 2.0) == -1.0
    assert penalised_value(0.5, 3.0, 1.0, 2.0) == 0.0


def test_scores_equal_the_fitted_model(spark, rows, model):
    trees = BoostedTrees.of(spark, model)
    scored = assemble(rows, COLS).withColumn("own", trees.probability(values_of(COLS)))
    found = model.transform(scored).select("own", vector_to_array("probability")[1].alias("theirs")).toPandas()
    assert np.allclose(found.own, found.theirs)


def test_penalties_change_every_leaf(spark, model):
    plain, shrunk = BoostedTrees.of(spark, model).nodes, BoostedTrees.of(spark, model, 0.1, 3.0).nodes
    scale = 2 * np.array(model.treeWeights)[plain["treeID"]]
    assert np.allclose(plain["prediction"], scale * plain["gradient"] / plain["cover"])
    assert np.allclose(shrunk["prediction"], scale * penalised_value(plain["gradient"], plain["cover"], 0.1, 3.0))


def test_prefixes_are_ranked_as_by_brute_force(spark, rows, model):
    trees, data = BoostedTrees.of(spark, model), rows.toPandas()
    found = trees.prefix_scores(rows, values_of(COLS), "y").toPandas().set_index("trees")
    for n in range(1, 9):
        score = trees.first(n).leaf_values(data[COLS].to_numpy()).sum(1).round(6)
        gaps = score[data.y == 1][:, None] - score[data.y == 0][None, :]
        assert math.isclose(found.auc[n], ((gaps > 0) + 0.5 * (gaps == 0)).mean())
    assert trees.prefix_scores(rows.where("y = 1"), values_of(COLS), "y").where("auc is not null").count() == 0


def test_ranking_prefixes_takes_one_shuffle(spark, rows, model):
    found = BoostedTrees.of(spark, model).prefix_scores(rows, values_of(COLS), "y")
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_a_longer_fit_begins_with_the_shorter_ones_trees(spark, rows, model):
    longer = BoostedTrees.of(spark, model.__class__.load(_saved(spark, rows))).first(8).nodes
    assert longer.equals(BoostedTrees.of(spark, model).nodes)


def _saved(spark, rows):
    from ebbtide.operators.trees import save_model

    est = GBTClassifier(labelCol="y", maxIter=12, maxDepth=3, subsamplingRate=0.8, featureSubsetStrategy="0.7", seed=1)
    return save_model(spark, est.fit(assemble(rows, COLS)))


def test_patience_and_ties():
    def prefixes(aucs, losses=None):
        return pd.DataFrame({"trees": range(1, len(aucs) + 1), "auc": aucs, "loss": losses or [1.0] * len(aucs)})

    assert best_prefix(prefixes([0.6, 0.8, 0.7, 0.7, 0.9]), 2) == (2, True)
    assert best_prefix(prefixes([0.6, 0.8, 0.7, 0.9]), 2) == (4, False)
    assert best_prefix(prefixes([0.6, 1.0, 1.0, 1.0, 1.0], [5, 4, 3, 2, 1]), 2) == (4, True)
    assert best_prefix(prefixes([float("nan")] * 5), 3) == (1, True)


def test_training_goes_on_while_the_ranking_gains(rows):
    preset = BoostingPreset("short", max_iter=16, step_size=0.1, max_depth=2, patience=2)
    trees = fit_trees(rows, COLS, preset, "y", None, "held")
    longest = fit_trees(rows, COLS, BoostingPreset("long", max_iter=16, step_size=0.1, max_depth=2, patience=16), "y", None, "held")
    held = rows.where("held")
    aucs = longest.prefix_scores(held, values_of(COLS), "y").toPandas()
    assert 1 <= trees.rounds <= 16 and trees.nodes.equals(longest.first(trees.rounds).nodes)
    assert trees.rounds == best_prefix(trees.prefix_scores(held, values_of(COLS), "y").toPandas(), 2)[0]
    assert len(aucs) == longest.rounds


def test_fold_averages_score_a_row_with_all_models_in_one_step(spark):
    def model(fold, low, high):
        nodes = pd.DataFrame({"treeID": 0, "id": [0, 1, 2], "prediction": [0.0, low, high], "left": [1, -1, -1], "right": [2, -1, -1],
                              "feature": [1, -1, -1], "threshold": [0.5, np.nan, np.nan]})
        codes = spark.createDataFrame([("north", 0.1 * fold)], "REGION string, _enc double")
        return FoldModel(fold, BoostedTrees(nodes, 2), FoldEncoding("REGION", fold, codes, 1.0), 1, ["a", "REGION_target_enc"])

    runs = {"one": [model(1, -1.0, 2.0), model(9, -3.0, 1.0)], "two": [model(2, 0.0, 4.0)]}
    rows = spark.createDataFrame([(1, 0.0, "north"), (2, None, "south")], "ACCOUNT_ID long, a double, REGION string")
    scored = fold_averages(runs, rows, "REGION")
    assert sorted(scored.columns) == sorted([*rows.columns, "one", "two"])
    got = scored.orderBy("ACCOUNT_ID").select("one", "two").toPandas().to_numpy()
    def chance(*margins):
        return np.mean([1 / (1 + np.exp(-m)) for m in margins])

    assert np.allclose(got, [[chance(-1, 1), chance(0)], [chance(2, 1), chance(4)]])
    assert scored._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
