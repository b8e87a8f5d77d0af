"""Boosted-tree churn models under stratified cross-validation.

Trees are grown by :mod:`ebbtide.operators.boosting`, for all folds and settings side by side.
Settings of a leaf-wise booster map onto it as follows: leaves -> ``max_depth = ceil(log2(leaves))``,
learning rate -> ``step_size``, rows per leaf -> ``min_instances_per_node``, row and feature sampling ->
``subsampling_rate`` and ``feature_fraction``.

A stratified tenth of each fold's *training* part decides when to stop, so a fold model never sees
the labels of the rows it scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.operators.boosting import BoostingPreset, Fit, fit_boosted
from ebbtide.operators.encoding import FoldEncoding, fit_fold_encodings
from ebbtide.operators.ranking import row_ranks
from ebbtide.operators.relational import union_all
from ebbtide.operators.sampling import seeded_hash
from ebbtide.operators.trees import BoostedTrees, matrix
from ebbtide.sources.storage import stored

FEATURES_COL = "features"


# A leaf-wise booster with 255 leaves, rate 0.02, up to 6000 rounds, 30 rows
# per leaf, 0.8 row and feature sampling, L1 0.1 and L2 1.0.
PRIMARY = BoostingPreset("primary", max_iter=6000, step_size=0.02, max_depth=BoostingPreset.depth_for_leaves(255),
                         min_instances_per_node=30, subsampling_rate=0.8, feature_fraction=0.8,
                         reg_alpha=0.1, reg_lambda=1.0)
# A second booster to blend with: depth 8, rate 0.03, up to 4000 rounds, L2 3.0.
SECONDARY = BoostingPreset("secondary", max_iter=4000, step_size=0.03, max_depth=8, reg_lambda=3.0)


def assemble(df: DataFrame, cols: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=cols, outputCol=FEATURES_COL, handleInvalid="keep").transform(df)


def values_of(cols: list[str]) -> Column:
    return F.array(*[F.col(c).cast("double") for c in cols])


def fit_trees(data: DataFrame, cols: list[str], preset: BoostingPreset, label: str, positive_weight: float | None, stopping: str,
              key: str = "ACCOUNT_ID") -> BoostedTrees:
    """Trees learnt where ``stopping`` is false, up to the number that ranks the other rows best."""
    rows = data.select(stopping, F.array(F.lit(0)).alias("fits"), values_of(cols).alias("x"), F.col(label).alias("y"), F.xxhash64(key).alias("h"))
    return fit_boosted(rows.where(~F.col(stopping)), rows.where(stopping), [Fit(preset, tuple(range(len(cols))), positive_weight or 1.0)])[0]


@dataclass
class FoldModel:
    """A model trained without one fold, with the category encoding it was trained on."""

    fold: int
    model: BoostedTrees
    encoding: FoldEncoding | None
    best_round: int
    feature_cols: list[str]


@dataclass
class CVResult:
    preset: BoostingPreset
    oof: DataFrame
    models: list[FoldModel]


def mark_stopping_rows(data: DataFrame, label: str = "CHURN", key: str = "ACCOUNT_ID", fold_col: str = "fold", seed: int = 49) -> DataFrame:
    """Adds ``stopping``: true for every tenth row, and at least one, of each fold and class in hash order.

    A fold model stops on the marked rows of the other folds, which hold both classes in proportion.
    """
    drawn = row_ranks(data.withColumn("_h", seeded_hash(key, seed)), "_h", key, by=[fold_col, label], name="_r")
    return drawn.withColumn("stopping", F.col("_r") % 10 == 1).drop("_h", "_r")


@dataclass(frozen=True)
class FoldFit:
    """A model to train without one fold. A resampler ``(rows, fold) -> rows`` changes only what it learns from."""

    fold: int
    feature_cols: Sequence[str]
    preset: BoostingPreset
    category: str | None = None
    weighting: bool = True
    resampler: Callable[[DataFrame, int], DataFrame] | None = None


def fit_folds(data: DataFrame, fits: list[FoldFit], label: str = "CHURN", key: str = "ACCOUNT_ID",
              fold_col: str = "fold") -> tuple[list[FoldModel], DataFrame]:
    """Trains all ``fits`` side by side and scores each one's held-out fold.

    ``data`` has a column ``stopping`` (see :func:`mark_stopping_rows`). The scores are stored: ``fit``
    (place in ``fits``), the key, ``fold``, the label and ``score``. A resampler sees only the rows that a
    model learns from, so nothing made from a stopping row is among them.
    """
    encodings = {}
    for category in dict.fromkeys(f.category for f in fits if f.category):
        for encoding in fit_fold_encodings(data, category, label, fold_col, list(dict.fromkeys(f.fold for f in fits if f.category == category))):
            encodings[category, encoding.held_out] = encoding
            data = encoding.transform(data, f"_{category}_{encoding.held_out}")
    own = [[*f.feature_cols, *([f"_{f.category}_{f.fold}"] if f.category else [])] for f in fits]
    names = list(dict.fromkeys(name for cols in own for name in cols))
    places = [tuple(names.index(name) for name in cols) for cols in own]

    # Joins and wide expressions are planned and run once here, not in each of the jobs below.
    ready = stored(data.select(F.col(key), F.col(fold_col).cast("int").alias("fold"), F.col(label).cast("int").alias(label), "stopping",
                               values_of(names).alias("x"), F.xxhash64(key).alias("h")))

    def using(numbers: list[int], held_out: bool) -> Column:
        """The models, of those numbered, that a row's fold is held out from, or the others."""
        lists = [(fold, [i for i in numbers if (fits[i].fold == fold) == held_out]) for fold in {f.fold for f in fits}]
        out = F.lit([] if held_out else numbers).cast("array<int>")
        for fold, chosen in lists:
            out = F.when(F.col("fold") == fold, F.lit(chosen).cast("array<int>")).otherwise(out)
        return out

    def rows(df: DataFrame, numbers: Column) -> DataFrame:
        return df.select(numbers.alias("fits"), "x", F.col(label).cast("int").alias("y"), "h").where(F.size("fits") > 0)

    def resampled(i: int) -> DataFrame:
        learning = data.where(~F.col("stopping") & (F.col(fold_col) != fits[i].fold)).drop("stopping")
        made = fits[i].resampler(learning, fits[i].fold).select(label, values_of(names).alias("x"), F.xxhash64(key).alias("h"))
        return stored(rows(made, F.array(F.lit(i))))

    plain = [i for i, f in enumerate(fits) if f.resampler is None]
    with ThreadPoolExecutor(5) as pool:
        made = list(pool.map(resampled, [i for i, f in enumerate(fits) if f.resampler is not None]))
    learning = union_all([*([rows(ready.where(~F.col("stopping")), using(plain, False))] if plain else []), *made])
    stopping = rows(ready.where("stopping"), using(list(range(len(fits))), False))
    counts = np.zeros((len(fits), 2))
    for r in learning.unionByName(stopping).where("y is not null").groupBy("fits", "y").count().collect():
        counts[r["fits"], int(r["y"] == 1)] += r["count"]
    weights = [n / p if f.weighting and p else 1.0 for f, (n, p) in zip(fits, counts.tolist(), strict=True)]
    trees = fit_boosted(learning, stopping, [Fit(f.preset, at, w) for f, at, w in zip(fits, places, weights, strict=True)])
    models = [FoldModel(f.fold, t, encodings.get((f.category, f.fold)), t.rounds, [*f.feature_cols, *([f"{f.category}_target_enc"] if f.category else [])])
              for f, t in zip(fits, trees, strict=True)]
    held_out = ready.select(using(list(range(len(fits))), True).alias("fits"), "x", key, "fold", label)
    return models, stored(_scores(held_out, trees, places))


def _scores(rows: DataFrame, trees: list[BoostedTrees], places: list[tuple[int, ...]]) -> DataFrame:
    """One row for each row and model in its ``fits``, with the model's ``score``."""
    kept = [f for f in rows.schema.fields if f.name not in ("fits", "x")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, fits = matrix(batch["x"]), batch["fits"].flatten().to_numpy()
            owner = np.repeat(np.arange(len(batch)), batch["fits"].value_lengths().to_numpy())
            for fit in np.unique(fits):
                at = owner[fits == fit]
                columns = [batch[f.name].take(pa.array(at)) for f in kept]
                yield pa.record_batch([pa.array(np.full(len(at), fit, np.int32)), *columns, pa.array(trees[fit].probabilities(x[np.ix_(at, places[fit])]))],
                                      names=["fit", *(f.name for f in kept), "score"])

    return rows.mapInArrow(score, f"fit int, {', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in kept)}, score double")


def cross_val_predict(data: DataFrame, feature_cols: list[str], preset: BoostingPreset, folds: int = 5,
                      label: str = "CHURN", key: str = "ACCOUNT_ID", fold_col: str = "fold",
                      category: str | None = "REGION", weighting: bool = True, resampler=None) -> CVResult:
    """Scores every labelled row with the model that did not train on its fold."""
    if "stopping" not in data.columns:
        data = mark_stopping_rows(data, label, key, fold_col)
    models, scores = fit_folds(data, [FoldFit(f, feature_cols, preset, category, weighting, resampler) for f in range(folds)], label, key, fold_col)
    best_round = F.element_at(F.lit([fm.best_round for fm in models]), F.col("fit") + 1)
    return CVResult(preset, scores.select(key, "fold", label, F.col("score").alias("oof_score"), best_round.alias("best_round")), models)


def fold_averages(runs: dict[str, list[FoldModel]], df: DataFrame, category: str | None) -> DataFrame:
    """``df`` with a column for each run: the mean positive probability of its fold models.

    Each model has its own encoding of ``category``. One Python function scores a row with all models, so
    the features go to Python once.
    """
    own = []
    for i, fm in enumerate(fm for models in runs.values() for fm in models):
        if category and fm.encoding:
            df = fm.encoding.transform(df, f"_code{i}")
        own.append([f"_code{i}" if c == f"{category}_target_enc" else c for c in fm.feature_cols])
    names = list(dict.fromkeys(c for cols in own for c in cols))
    places = iter([[names.index(c) for c in cols] for cols in own])
    groups = [[(fm.model, next(places)) for fm in models] for models in runs.values()]

    @F.arrow_udf("array<double>")
    def means(values: pa.Array) -> pa.Array:
        x = matrix(values, len(names))
        found = np.stack([sum(trees.probabilities(x[:, at]) for trees, at in group) / len(group) for group in groups], axis=1)
        return pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * len(groups), found.ravel())

    scored = df.withColumn("_means", means(values_of(names)))
    return scored.withColumns({name: F.col("_means")[i] for i, name in enumerate(runs)}).drop("_means", *[c for c in names if c.startswith("_code")])


def with_params(preset: BoostingPreset, **kw) -> BoostingPreset:
    return replace(preset, **kw)
