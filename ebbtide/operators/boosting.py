"""Boosted trees for binary labels, grown by Spark jobs for many models at a time.

Most time of a small fit goes into starting jobs, so models that share a table (folds, settings, sets
of features) grow side by side. Features are cut into bins once. A model's rows lie in blocks of up to
BLOCK_ROWS, chosen by a hash of the row's key. One job sums the histograms of a tree level over the
blocks of all models and returns only the best split of each node. Where one block holds all rows of a
model there is nothing to add up between tasks, and a job grows several trees. Gradients are
whole multiples of a small unit, so sums don't depend on the order of rows, and equal rows and seeds
give equal trees.

Trees follow MLlib's ``GBTClassifier``: the first one fits the labels -1 and 1, later ones the slope of
the log-loss, and a split is chosen by the fall in variance. L1 and L2 penalties shrink each leaf
before the next tree is grown, and each tree draws its own rows and features.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.operators.trees import BoostedTrees, best_prefix, matrix, penalised_value, rank_prefixes

BLOCK_ROWS = 1 << 19
# Split candidates come from about this many rows.
SAMPLE_ROWS = 10_000
# Nodes whose histograms are added up together.
NODES_A_SUM = 16
# Rounds after which the rows' scores so far are kept, and not added up again from all trees.
ROUNDS_A_BASE = 25
LEAST_GAIN = 1e-10


@dataclass(frozen=True)
class BoostingPreset:
    """Settings of one boosted-tree model."""

    name: str
    max_iter: int
    step_size: float
    max_depth: int
    min_instances_per_node: int = 1
    subsampling_rate: float = 1.0
    feature_fraction: float = 1.0
    reg_alpha: float = 0.0
    reg_lambda: float = 0.0
    patience: int = 25
    max_bins: int = 32
    seed: int = 42

    @staticmethod
    def depth_for_leaves(leaves: int) -> int:
        return max(1, math.ceil(math.log2(max(2, leaves))))


@dataclass(frozen=True)
class Fit:
    """A model to grow: its settings, where its features are in the rows' arrays, and what a positive row weighs."""

    preset: BoostingPreset
    columns: tuple[int, ...]
    positive_weight: float = 1.0


def split_candidates(values: np.ndarray, weights: np.ndarray, bins: int) -> np.ndarray:
    """Up to ``bins - 1`` thresholds between distinct values that part the weight evenly."""
    known = ~np.isnan(values)
    distinct, at = np.unique(values[known], return_inverse=True)
    between = (distinct[1:] + distinct[:-1]) / 2
    if len(between) < bins:
        return between
    upto = np.cumsum(np.bincount(at, weights[known]))
    middle, picks = (upto[1:] + upto[:-1]) / 2, []
    for target in np.arange(1, bins) * upto[-1] / bins:
        pick = max(int(np.searchsorted(middle, target, "right")), picks[-1] + 1 if picks else 0)
        if pick >= len(between):
            break
        picks.append(pick)
    return between[picks]


@dataclass
class _Tree:
    """A tree while it grows. Node i's children are ``left[i]`` and the one after; a leaf has 0 there."""

    columns: np.ndarray
    feature: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int32))
    cut: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int16))
    left: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int32))
    gain: np.ndarray = field(default_factory=lambda: np.zeros(1))
    # Rows, weight and sum of gradients of each node.
    sums: np.ndarray = field(default_factory=lambda: np.zeros((1, 3)))
    waiting: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int32))
    depth: int = 0

    def split(self, found: np.ndarray, preset: BoostingPreset) -> None:
        """Applies the best split of each waiting node: feature, cut, gain, and the sums of both children."""
        if not self.depth:
            self.sums[0] = found[0, 3:6] + found[0, 6:9]
        good = found[:, 2] > LEAST_GAIN
        nodes, found = self.waiting[good], found[good]
        first = len(self.left) + 2 * np.arange(len(nodes), dtype=np.int32)
        self.feature[nodes], self.cut[nodes], self.gain[nodes], self.left[nodes] = found[:, 0], found[:, 1], found[:, 2], first
        new = 2 * len(nodes)
        self.feature, self.cut, self.left, self.gain = (np.append(a, np.zeros(new, a.dtype)) for a in (self.feature, self.cut, self.left, self.gain))
        self.sums = np.concatenate([self.sums, found[:, 3:9].reshape(new, 3)])
        self.depth += 1
        children = np.arange(len(self.left) - new, len(self.left), dtype=np.int32)
        large = self.sums[children, 0] >= 2 * preset.min_instances_per_node
        self.waiting = children[large] if self.depth < preset.max_depth else children[:0]

    def leaves(self, preset: BoostingPreset, round_: int) -> np.ndarray:
        """What each node adds to a row's score if it is a leaf."""
        value = penalised_value(self.sums[:, 2], np.maximum(self.sums[:, 1], 1e-300), preset.reg_alpha, preset.reg_lambda)
        return value * (preset.step_size if round_ else 1.0)

    def walk(self) -> tuple:
        return self.feature, self.cut, self.left, self.depth


def _node_of(walk: tuple, codes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The node that each of the rows has reached."""
    at = np.zeros(len(rows), np.int32)
    for _ in range(walk[3]):
        at = _below(walk, codes, rows, at)
    return at


def _below(walk: tuple, codes: np.ndarray, rows: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The nodes one level below the nodes ``at``, or those themselves where they are leaves."""
    feature, cut, left, _ = walk
    below = left[at]
    right = codes.reshape(-1).take(feature[at].astype(np.int64) * codes.shape[1] + rows) > cut[at]
    return np.where(below > 0, below + right, at)


@dataclass
class _Block:
    """Rows of one model: binned features, labels, hashes and scores, and what the next tree learns from."""

    fit: int
    codes: np.ndarray
    positive: np.ndarray
    hashes: np.ndarray
    score: np.ndarray
    drawn: np.ndarray | None = None
    # Per drawn row ``one`` plus its gradient in units: one sum holds both the rows and their gradients.
    packed: np.ndarray | None = None
    one: float = 1.0
    unit: float = 1.0

    def after(self, trees: list[tuple], round_: int, fit: Fit) -> _Block:
        """The block with the scores of further trees and the gradients for round ``round_``."""
        rows, score = np.arange(len(self.score)), self.score.copy()
        for walk, values in trees:
            score += values[_node_of(walk, self.codes, rows)]
        y = np.where(self.positive, 1.0, -1.0)
        slope = y if round_ == 0 else 4 * y / (1 + np.exp(np.minimum(2 * y * score, 700)))
        if fit.preset.subsampling_rate < 1:
            rows = np.flatnonzero(_uniform(self.hashes, fit.preset.seed, round_) < fit.preset.subsampling_rate)
        slope = np.where(self.positive, fit.positive_weight, 1.0)[rows] * slope[rows]
        room = 52 - len(rows).bit_length()
        unit = 2.0 ** math.ceil(math.log2(4 * max(1.0, fit.positive_weight) * max(1, len(rows))) - room + 1)
        return _Block(self.fit, self.codes, self.positive, self.hashes, score, rows, 2.0**room + np.rint(slope / unit), 2.0**room, unit)

    def histograms(self, at: np.ndarray, waiting: np.ndarray, columns: np.ndarray, bins: int) -> np.ndarray:
        """``(3, nodes, features, bins)``: rows, positive rows and gradients of the waiting nodes.

        ``at`` has the node of each drawn row.
        """
        place = np.full(max(at.max(initial=0), waiting.max(initial=0)) + 1, -1)
        place[waiting] = np.arange(len(waiting))
        place = place[at]
        on, size = place >= 0, len(waiting) * bins
        rows, start, packed = self.drawn[on], place[on] * bins, self.packed[on]
        positive = np.flatnonzero(self.positive[rows])
        out = np.empty((3, len(columns), size))
        for i, column in enumerate(columns):
            cell = start + self.codes[column].take(rows)
            out[2, i] = np.bincount(cell, packed, size)
            out[1, i] = np.bincount(cell[positive], minlength=size)
        out[0] = np.rint(out[2] / self.one)
        out[2] = (out[2] - out[0] * self.one) * self.unit
        return out.reshape(3, len(columns), len(waiting), bins).swapaxes(1, 2)

    def grow(self, tree: _Tree, fit: Fit, bins: int) -> None:
        """Grows ``tree`` to its end from the rows of this block alone.

        Of two siblings only the one with fewer rows is counted. The other has the rest of their parent,
        without rounding, as all sums are whole multiples of a unit.
        """
        at, sums = np.zeros(len(self.drawn), np.int32), None
        while len(tree.waiting) and len(self.drawn):
            if sums is None:
                sums = self.histograms(at, tree.waiting, tree.columns, bins)
            else:
                pairs, pair = np.unique((tree.waiting - first) // 2, return_inverse=True)
                fewer = first + 2 * pairs
                fewer += tree.sums[fewer, 0] > tree.sums[fewer + 1, 0]
                counted = self.histograms(at, fewer, tree.columns, bins)
                above, sums = sums, np.empty((3, len(tree.waiting), *counted.shape[2:]))
                for i, p in enumerate(pair):
                    if tree.waiting[i] == fewer[p]:
                        sums[:, i] = counted[:, p]
                    else:
                        np.subtract(above[:, parents[pairs[p]]], counted[:, p], out=sums[:, i])
            steps = range(0, len(tree.waiting), NODES_A_SUM)
            found = np.concatenate([best_splits(sums[:, i : i + NODES_A_SUM], tree.columns, fit) for i in steps])
            first, parents = len(tree.left), np.flatnonzero(found[:, 2] > LEAST_GAIN)
            tree.split(found, fit.preset)
            at = _below(tree.walk(), self.codes, self.drawn, at)


def _uniform(hashes: np.ndarray, seed: int, round_: int) -> np.ndarray:
    """A number from 0 to 1 for each row and round, from the row's hash alone."""
    z = hashes + np.uint64((seed * 1_000_003 + round_ + 1) * 0x9E3779B97F4A7C15 % 2**64)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (z ^ (z >> np.uint64(31))) / 2.0**64


def best_splits(sums: np.ndarray, columns: np.ndarray, fit: Fit) -> np.ndarray:
    """Per node: feature, cut, gain (0: none), and the rows, weight and gradients left and right of the cut."""
    rows, positive, gradient = sums
    left = np.cumsum(np.stack([rows, rows + (fit.positive_weight - 1) * positive, gradient]), axis=3)
    whole = left[..., -1:]
    right = whole - left
    least = max(1, fit.preset.min_instances_per_node)
    allowed = (left[0] >= least) & (right[0] >= least)
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = (left[2] ** 2 / left[1] + right[2] ** 2 / right[1] - whole[2] ** 2 / whole[1]) / whole[1]
    gain = np.where(allowed, gain, 0.0).reshape(len(rows), -1)
    best, nodes = gain.argmax(1), np.arange(len(rows))
    feature, cut = np.divmod(best, rows.shape[2])
    sides = [side[:, nodes, feature, cut].T for side in (left, right)]
    return np.column_stack([columns[feature], cut, gain[nodes, best], *sides])


class _Growth:
    """The rows of all models on the cluster, and the trees grown so far."""

    def __init__(self, learning: DataFrame, fits: list[Fit]) -> None:
        self.fits, self.trees, self.values, self.based = fits, [[] for _ in fits], [[] for _ in fits], 0
        self.tables: list[list[pd.DataFrame]] = [[] for _ in fits]
        total = learning.count()
        self.parts = max(1, -(-total // BLOCK_ROWS))
        self.bins = max(fit.preset.max_bins for fit in fits)
        draw = F.shiftrightunsigned("h", 11) / float(1 << 53)
        sample = learning.where(draw < SAMPLE_ROWS / max(total, 1)).select("x", "y").toArrow()
        x = matrix(sample["x"].combine_chunks(), max(max(fit.columns) for fit in fits) + 1)
        weight = np.where(sample["y"].to_numpy() == 1, np.mean([fit.positive_weight for fit in fits]), 1.0)
        self.splits = [split_candidates(column, weight, self.bins) for column in x.T]
        self.base = self._blocks(learning).persist(StorageLevel.MEMORY_AND_DISK)
        self.state: RDD | None = None

    def _blocks(self, learning: DataFrame) -> RDD:
        splits, parts, columns = self.splits, self.parts, [np.array(fit.columns) for fit in self.fits]

        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x, y, hashes = matrix(batch["x"], len(splits)), batch["y"].to_numpy(), batch["h"].to_numpy().view(np.uint64)
                codes = np.stack([np.searchsorted(s, x[:, j]) for j, s in enumerate(splits)]).astype(np.uint8)
                fits, rows = batch["fits"].flatten().to_numpy(), np.repeat(np.arange(len(x)), batch["fits"].value_lengths().to_numpy())
                for fit in np.unique(fits):
                    own = rows[fits == fit]
                    for part in range(parts):
                        at = own[hashes[own] % np.uint64(parts) == part]
                        data = codes[np.ix_(columns[fit], at)].tobytes(), (y[at] == 1).tobytes(), hashes[at].tobytes()
                        yield pa.record_batch([pa.array([int(fit) * parts + part], pa.int32()), *(pa.array([d]) for d in data)], names=["block", "codes", "y", "h"])

        def block(pieces: tuple) -> _Block:
            fit, pieces = pieces[0] // parts, list(pieces[1])
            codes = np.concatenate([np.frombuffer(p[0], np.uint8).reshape(len(columns[fit]), -1) for p in pieces], axis=1)
            positive, hashes = (np.concatenate([np.frombuffer(p[i], kind) for p in pieces]) for i, kind in ((1, bool), (2, np.uint64)))
            return _Block(fit, codes, positive, hashes, np.zeros(len(hashes)))

        rows = learning.mapInArrow(cut, "block int, codes binary, y binary, h binary").rdd.map(lambda r: (r[0], (r[1], r[2], r[3])))
        tasks = min(len(self.fits) * parts, 4 * learning.sparkSession.sparkContext.defaultParallelism)
        return rows.groupByKey(tasks, lambda key: key % tasks).map(block)

    def grow(self, growing: list[int], rounds: int) -> None:
        """``rounds`` more trees for each of the models ``growing``."""
        if self.parts > 1:
            for _ in range(rounds):
                self._grow_level_by_level(growing)
            return
        recent, first, fits, bins, columns = self._recent(growing), len(self.trees[growing[0]]), self.fits, self.bins, self._columns

        def trees(b: _Block) -> tuple[int, list[tuple[_Tree, np.ndarray]]]:
            fit, new, out = fits[b.fit], recent[b.fit], []
            for round_ in range(first, first + rounds):
                b, tree = b.after(new, round_, fit), _Tree(columns(fit, round_))
                b.grow(tree, fit, bins)
                out.append((tree, tree.leaves(fit.preset, round_)))
                new = [(tree.walk(), out[-1][1])]
            return b.fit, out

        grown = dict(self.base.filter(lambda b: b.fit in recent).map(trees).collect())
        for i in growing:
            # A model without rows gets trees of a single empty leaf.
            for tree, values in grown.get(i) or [(_Tree(np.zeros(0, int)), np.zeros(1))] * rounds:
                self.trees[i].append(tree)
                self.values[i].append(values)

    def _recent(self, growing: list[int]) -> dict[int, list[tuple]]:
        """The trees of each model that the kept scores don't include yet."""
        return {i: [(t.walk(), v) for t, v in zip(self.trees[i][self.based :], self.values[i][self.based :], strict=True)] for i in growing}

    def _grow_level_by_level(self, growing: list[int]) -> None:
        round_, fits, based, recent = len(self.trees[growing[0]]), self.fits, self.based, self._recent(growing)
        old, self.state = self.state, self.base.filter(lambda b: b.fit in recent).map(lambda b: b.after(recent[b.fit], round_, fits[b.fit])).persist(StorageLevel.MEMORY_AND_DISK)
        new = {i: _Tree(self._columns(fits[i], round_)) for i in growing}
        while waiting := {i: t for i, t in new.items() if len(t.waiting)}:
            for i, found in self._level(waiting).items():
                new[i].split(found, fits[i].preset)
            for i in waiting.keys() - self.found:
                new[i].waiting = new[i].waiting[:0]
        if old is not None and old is not self.base:
            old.unpersist()
        for i, tree in new.items():
            self.trees[i].append(tree)
            self.values[i].append(tree.leaves(fits[i].preset, round_))
        if round_ + 1 - based > ROUNDS_A_BASE:
            self.base.unpersist()
            self.base, self.based = self.state, round_

    @staticmethod
    def _columns(fit: Fit, round_: int) -> np.ndarray:
        n = len(fit.columns)
        return np.sort(np.random.default_rng([fit.preset.seed, round_]).permutation(n)[: math.ceil(fit.preset.feature_fraction * n)])

    def _level(self, trees: dict[int, _Tree]) -> dict[int, np.ndarray]:
        """The best split of each waiting node."""
        fits, bins = self.fits, self.bins
        asked = {i: (t.walk(), t.waiting, t.columns) for i, t in trees.items()}

        def sums(b: _Block) -> Iterator[tuple]:
            if b.fit in asked:
                walk, waiting, columns = asked[b.fit]
                found = b.histograms(_node_of(walk, b.codes, b.drawn), waiting, columns, bins)
                for at in range(0, found.shape[1], NODES_A_SUM):
                    yield (b.fit, at), found[:, at : at + NODES_A_SUM]

        found = self.state.flatMap(sums)
        if self.parts > 1:
            found = found.reduceByKey(np.add)
        best = sorted(found.map(lambda s: (s[0], best_splits(s[1], asked[s[0][0]][2], fits[s[0][0]]))).collect(), key=lambda s: s[0])
        self.found = {fit for (fit, _), _ in best}
        return {i: np.concatenate([rows for (fit, _), rows in best if fit == i]) for i in self.found}

    def model(self, i: int) -> BoostedTrees:
        """The trees of model ``i``, whose leaves add up to log-odds."""
        fit, tables = self.fits[i], self.tables[i]
        for number in range(len(tables), len(self.trees[i])):
            tree, value = self.trees[i][number], self.values[i][number]
            inner = tree.left > 0
            thresholds = [self.splits[fit.columns[f]][c] if on else np.nan for f, c, on in zip(tree.feature, tree.cut, inner, strict=True)]
            tables.append(pd.DataFrame({
                "treeID": number, "id": np.arange(len(inner)), "prediction": 2 * value, "cover": tree.sums[:, 1], "gradient": tree.sums[:, 2],
                "gain": np.where(inner, tree.gain, -1.0), "left": np.where(inner, tree.left, -1), "right": np.where(inner, tree.left + 1, -1),
                "feature": np.where(inner, tree.feature, -1), "threshold": thresholds}))
        return BoostedTrees(pd.concat(tables, ignore_index=True), len(fit.columns))

    def close(self) -> None:
        for rows in (self.base, self.state):
            if rows is not None:
                rows.unpersist()


def fit_boosted(learning: DataFrame, stopping: DataFrame, fits: list[Fit]) -> list[BoostedTrees]:
    """The trees of each model, up to the number that ranks its stopping rows best.

    Both tables have ``fits`` (numbers of the models that use the row), ``x`` (array of feature values)
    and ``y`` (1: positive); ``learning`` also ``h``, a hash of the row's key. A model ends once its
    patience has passed without a higher AUC. Without stopping rows it has twice as many trees as that.
    """
    stopping = stopping.persist()
    growth, growing, done, ranked = _Growth(learning, fits), list(range(len(fits))), {}, 0
    prefixes = pd.DataFrame({"fit": [], "trees": [], "auc": [], "loss": []})
    due = min(min(f.preset.patience + 1, f.preset.max_iter) for f in fits)
    rounds = 0
    try:
        while growing:
            growth.grow(growing, due - rounds)
            rounds = due
            models = {i: growth.model(i) for i in growing}
            found = rank_prefixes(stopping, {i: (m, fits[i].columns) for i, m in models.items()}, ranked).toPandas()
            prefixes, ranked, needed = pd.concat([prefixes, found]) if len(prefixes) else found, rounds, []
            for i in growing:
                own, preset = prefixes[prefixes["fit"] == i], fits[i].preset
                if own.empty:
                    best, ended, least = rounds, rounds >= 2 * preset.patience, 2 * preset.patience
                else:
                    best, ended = best_prefix(own, preset.patience)
                    least = rounds + 1
                if ended or rounds >= preset.max_iter:
                    done[i] = models[i].first(best)
                else:
                    # Steps get longer, as each one scores the rows with all trees so far.
                    needed.append(min(max(least, rounds + max(preset.patience // 2, rounds // 3)), preset.max_iter))
            growing = [i for i in growing if i not in done]
            due = min(needed, default=0)
    finally:
        growth.close()
        stopping.unpersist()
    return [done[i] for i in range(len(fits))]
