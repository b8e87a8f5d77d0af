"""The trees of a fitted booster as one small node table: penalised leaves, prefixes and scores.

The table grows with the model, never with the data, so it is collected once and sent to the tasks
that score rows.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbtide.sources.storage import shared_folder

ROWS_A_STEP = 4096


def save_model(spark: SparkSession, model: GBTClassificationModel) -> str:
    path = f"{shared_folder(spark)}/ebbtide-models/{uuid.uuid4().hex}"
    model.write().save(path)
    return path


def node_table(spark: SparkSession, model: GBTClassificationModel) -> pd.DataFrame:
    """One row per tree node: tree, id, prediction, cover, gradient sum, gain, children, feature, threshold."""
    path = save_model(spark, model)
    nodes = spark.read.parquet(os.path.join(path, "data")).select(
        "treeID",
        F.col("nodeData.id").alias("id"),
        F.col("nodeData.prediction").alias("prediction"),
        F.col("nodeData.impurityStats")[0].alias("cover"),
        F.col("nodeData.impurityStats")[1].alias("gradient"),
        F.col("nodeData.gain").alias("gain"),
        F.col("nodeData.leftChild").alias("left"),
        F.col("nodeData.rightChild").alias("right"),
        F.col("nodeData.split.featureIndex").alias("feature"),
        F.try_element_at(F.col("nodeData.split.leftCategoriesOrThreshold"), F.lit(1)).alias("threshold"),
    )
    return nodes.toPandas()


def penalised_value(gradient, cover, alpha: float, lam: float):
    """A leaf's value from its rows' gradient sum and weight, under an L1 penalty ``alpha`` and an L2 penalty ``lam``."""
    return np.sign(gradient) * np.maximum(np.abs(gradient) - alpha, 0) / (cover + lam)


@dataclass
class BoostedTrees:
    """Nodes ordered by tree and id; a row's log-odds are the sum of its leaves' predictions."""

    nodes: pd.DataFrame
    n_features: int

    @staticmethod
    def of(spark: SparkSession, model: GBTClassificationModel, alpha: float = 0.0, lam: float = 0.0) -> BoostedTrees:
        """The trees of ``model``, with penalised leaves, scaled so that they add up to log-odds."""
        nodes = node_table(spark, model).sort_values(["treeID", "id"], ignore_index=True)
        if alpha or lam:
            nodes["prediction"] = penalised_value(nodes["gradient"], nodes["cover"], alpha, lam)
        # MLlib's margin is half the log-odds.
        nodes["prediction"] *= 2 * np.array(model.treeWeights)[nodes["treeID"]]
        return BoostedTrees(nodes, model.numFeatures)

    @property
    def rounds(self) -> int:
        return int(self.nodes["treeID"].nunique())

    def first(self, rounds: int) -> BoostedTrees:
        return BoostedTrees(self.nodes[self.nodes["treeID"] < rounds].reset_index(drop=True), self.n_features)

    @cached_property
    def _walk(self) -> tuple[np.ndarray, ...]:
        """First node of each tree, and each node's children (itself, if a leaf), feature, threshold and value."""
        n = self.nodes
        first = np.flatnonzero(n["id"] == 0)
        base = np.repeat(first, np.diff(np.append(first, len(n))))
        inner, own = n["left"].to_numpy() >= 0, np.arange(len(n))
        left, right = (np.where(inner, base + n[side], own) for side in ("left", "right"))
        return first, left, right, np.where(inner, n["feature"], 0), n["threshold"].fillna(0.0).to_numpy(), n["prediction"].to_numpy()

    def leaf_values(self, x: np.ndarray) -> np.ndarray:
        """``(rows, trees)``: the prediction of the leaf that each row reaches. A missing value goes right."""
        first, left, right, feature, threshold, value = self._walk
        at = np.tile(first, (len(x), 1))
        while True:
            onward = np.where(x[np.arange(len(x))[:, None], feature[at]] <= threshold[at], left[at], right[at])
            if np.array_equal(onward, at):
                return value[at]
            at = onward

    def probability(self, features: Column) -> Column:
        """The positive class's probability from a column of arrays of feature values."""

        @F.arrow_udf("double")
        def score(values: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(matrix(values, self.n_features)))

        return score(features)

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        margins = [self.leaf_values(x[a : a + ROWS_A_STEP]).sum(1) for a in range(0, len(x), ROWS_A_STEP)]
        return 1 / (1 + np.exp(-np.concatenate([np.zeros(0), *margins])))

    def prefix_scores(self, rows: DataFrame, features: Column, label: str) -> DataFrame:
        """AUC and mean log-loss of the first 1, 2, ... trees on ``rows``, from one pass over them.

        Scores are compared to six places. The AUC is null if a class is absent.
        """

        one = rows.select(F.array(F.lit(0)).alias("fits"), features.alias("x"), F.col(label).cast("long").alias("y"))
        return rank_prefixes(one, {0: (self, range(self.n_features))}).drop("fit")


def rank_prefixes(rows: DataFrame, models: dict[int, tuple[BoostedTrees, Sequence[int]]], after: int = 0) -> DataFrame:
    """AUC and mean log-loss of the first ``after + 1``, ``after + 2``, ... trees of several models, from one pass.

    ``rows`` has ``fits`` (the models that it ranks), ``x`` (an array of values) and ``y``; each model
    comes with the places of its features in ``x``.
    """
    places = {fit: (trees, np.array(columns)) for fit, (trees, columns) in models.items()}

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), ROWS_A_STEP):
                part = batch.slice(at, ROWS_A_STEP)
                x, labels, sizes = matrix(part["x"]), part["y"].to_numpy(), part["fits"].value_lengths().to_numpy()
                fits, owner = part["fits"].flatten().to_numpy(), np.repeat(np.arange(len(part)), sizes)
                for fit in set(fits.tolist()) & places.keys():
                    (trees, columns), own = places[fit], owner[fits == fit]
                    margins, y = np.cumsum(trees.leaf_values(x[np.ix_(own, columns)]), 1)[:, after:], labels[own]
                    # A part's losses are added up here and travel in its first row; whole numbers keep the rows small.
                    loss = np.zeros(margins.shape)
                    loss[0] = np.logaddexp(0, np.where(y[:, None] == 1, -margins, margins)).sum(0)
                    number = np.tile(np.arange(after + 1, after + 1 + margins.shape[1], dtype=np.int32), len(own))
                    out = np.full(len(number), fit, np.int32), number, np.rint(margins * 1e6).astype(np.int64).ravel(), np.repeat(y, margins.shape[1]), loss.ravel()
                    yield pa.record_batch([pa.array(c) for c in out], names=["fit", "trees", "score", "y", "loss"])

    scored = rows.select("fits", "x", F.col("y").cast("long")).mapInArrow(score, "fit int, trees int, score long, y long, loss double")
    # The window below needs the rows of a tree together, so they are brought there at once.
    steps = scored.repartition("fit", "trees").groupBy("fit", "trees", "score").agg(F.sum("y").alias("p"), (F.count("*") - F.sum("y")).alias("n"), F.sum("loss").alias("loss"))
    below = F.sum("n").over(Window.partitionBy("fit", "trees").orderBy("score")) - F.col("n") / 2
    sums = steps.withColumn("won", F.col("p") * below).groupBy("fit", "trees").agg(*(F.sum(c).alias(c) for c in ("won", "p", "n", "loss")))
    pairs = F.col("p") * F.col("n")
    return sums.select("fit", "trees", F.when(pairs > 0, F.col("won") / pairs).alias("auc"), (F.col("loss") / (F.col("p") + F.col("n"))).alias("loss"))


def matrix(values: pa.Array, width: int | None = None) -> np.ndarray:
    """``(rows, width)`` from arrays of equal length; nulls become NaN."""
    flat = values.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(values), width if width is not None else len(flat) // max(1, len(values)))


def best_prefix(prefixes: pd.DataFrame, patience: int) -> tuple[int, bool]:
    """The number of trees to keep, and whether ``patience`` rounds went by without a higher AUC.

    Trees beyond the patience don't count. Among equal AUCs the lowest loss decides, as a small set of
    stopping rows is soon ranked perfectly. Without an AUC, no round after the first gains.
    """
    ordered = prefixes.sort_values("trees", ignore_index=True)
    auc = ordered["auc"].fillna(0.5).to_numpy()
    highest, gained = auc[0], 0
    for i, value in enumerate(auc):
        if i - gained > patience:
            break
        if value > highest:
            highest, gained = value, i
    seen = ordered.iloc[: gained + patience + 1]
    best = seen[seen["auc"].fillna(0.5) == highest].sort_values(["loss", "trees"]).iloc[0]
    return int(best["trees"]), len(ordered) > gained + patience
