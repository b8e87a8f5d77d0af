"""Approximate nearest neighbours by inner product, through a tree of k-means clusters.

The tree is fitted on a bounded sample, but every vector is filed in one of its leaves. A query
opens the most promising branch first, from a priority queue over all branches seen so far, and
visits leaves in that order. How many it visits is calibrated: on sampled queries the number
grows until the wanted share of true neighbours is found.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.llm.vectors import ROWS_PER_BLOCK, best, compare_blocks, matrix

SAMPLE_ROWS = 20_000
BRANCHES, LEAF_ROWS = 8, 64
TRIAL_QUERIES = 200


@dataclass
class ClusterTree:
    """Nodes of a k-means tree: ``centres[i]`` and ``children[i]`` belong together; a node without children is a leaf."""

    centres: list[np.ndarray] = field(default_factory=list)
    children: list[np.ndarray] = field(default_factory=list)
    leaves: int = 0

    @classmethod
    def fit(cls, rows: np.ndarray, seed: int = 7) -> ClusterTree:
        tree, rng = cls(), np.random.default_rng(seed)
        waiting = [(tree._add(rows), rows)]
        while waiting:
            node, rows = waiting.pop()
            if len(rows) > LEAF_ROWS and len(groups := _cluster(rows, rng)) > 1:
                tree.children[node] = np.array([tree._add(x) for x in groups])
                waiting += zip(tree.children[node], groups, strict=True)
        inner = np.array([len(x) > 0 for x in tree.children])
        tree.leaf_of = np.where(inner, -1, np.cumsum(~inner) - 1)
        tree.leaves = int((~inner).sum())
        tree.table = np.array(tree.centres)
        return tree

    def _add(self, rows: np.ndarray) -> int:
        self.centres.append(rows.mean(axis=0))
        self.children.append(np.zeros(0, int))
        return len(self.centres) - 1

    def file(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each row: at every node it goes to the nearest centre."""
        out, waiting = np.zeros(len(rows), int), [(0, np.arange(len(rows)))]
        while waiting:
            node, at = waiting.pop()
            below = self.children[node]
            if not len(below):
                out[at] = self.leaf_of[node]
            elif len(at):
                centres = self.table[below]
                nearest = (rows[at] @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)
                waiting += [(child, at[nearest == i]) for i, child in enumerate(below)]
        return out

    def visit(self, query: np.ndarray, most: int) -> list[int]:
        """The first leaves that best-bin-first traversal reaches."""
        promise, queue, found = -(self.table @ query), [(0.0, 0)], []
        while queue and len(found) < most:
            node = heappop(queue)[1]
            if self.leaf_of[node] >= 0:
                found.append(int(self.leaf_of[node]))
            for child in self.children[node].tolist():
                heappush(queue, (promise[child], child))
        return found


def _cluster(rows: np.ndarray, rng: np.random.Generator) -> list[np.ndarray]:
    """Up to BRANCHES clusters from a few rounds of k-means; one if the rows can't be told apart."""
    centres = np.unique(rows[rng.choice(len(rows), min(len(rows), BRANCHES), replace=False)], axis=0)
    for _ in range(8):
        nearest = (rows @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)
        groups = [g for i in range(len(centres)) if len(g := rows[nearest == i])]
        centres = np.array([g.mean(axis=0) for g in groups])
    return groups


def calibrate(tree: ClusterTree, rows: np.ndarray, k: int, recall: float, seed: int = 7) -> int:
    """The fewest leaf visits, widened in steps of a quarter, that find ``recall`` of the sampled queries' k nearest rows."""
    leaf = tree.file(rows)
    picked = np.random.default_rng(seed).choice(len(rows), min(len(rows), TRIAL_QUERIES), replace=False)
    needed = []
    for i in picked:
        order = np.zeros(tree.leaves, int)
        order[tree.visit(rows[i], tree.leaves)] = np.arange(tree.leaves)
        scores = rows @ rows[i]
        scores[i] = -np.inf
        needed.append(order[leaf[np.argsort(-scores)[: min(k, len(rows) - 1)]]])
    needed, visits = np.concatenate(needed), 1
    while visits < tree.leaves and (needed < visits).mean() < recall:
        visits += -(-visits // 4)
    return min(visits, tree.leaves)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int, recall: float = 0.96) -> DataFrame:
    """For each row where ``is_query`` holds, k other rows of high inner product: query_id, rank, vec_id and score.

    ``vectors`` has vec_id and an embedding of doubles, all equally long and not all zero.
    The tree comes from at most about SAMPLE_ROWS rows. Ties go to the smaller vec_id.
    """
    rows = vectors.select("vec_id", "embedding")
    total, asked = rows.agg(F.count("*"), F.count_if(is_query)).first()
    share = SAMPLE_ROWS / max(total, 1)
    sample = rows.filter(F.shiftrightunsigned(F.xxhash64("vec_id"), 11) / float(1 << 53) < share).select("embedding").toArrow()
    if not len(sample):
        return compare_blocks(rows.withColumn("block", F.lit(0)), rows.limit(0).withColumn("block", F.lit(0)), 0, lambda a, b: ([], [], []), k, "double")
    sample = matrix(sample["embedding"])
    tree = ClusterTree.fit(sample)
    visits = calibrate(tree, sample, k, recall)
    shared = rows.sparkSession.sparkContext.broadcast(tree)

    @F.pandas_udf("int")
    def leaf(embedding: pd.Series) -> pd.Series:
        return pd.Series(shared.value.file(np.stack(embedding.to_numpy())) if len(embedding) else [])

    filed = rows.withColumn("leaf", leaf("embedding"))
    sizes = {r["leaf"]: r["count"] for r in filed.groupBy("leaf").count().collect()}
    # Neighbouring leaves share a block up to its size; a larger leaf has several blocks to itself.
    first, parts, block, held = np.zeros(tree.leaves, int), np.ones(tree.leaves, int), 0, 0
    for i in range(tree.leaves):
        if held and held + sizes.get(i, 0) > ROWS_PER_BLOCK:
            block, held = block + 1, 0
        first[i], parts[i] = block, max(1, -(-sizes.get(i, 0) // ROWS_PER_BLOCK))
        block, held = (block + parts[i], 0) if parts[i] > 1 else (block, held + sizes.get(i, 0))

    at = F.col("leaf") + 1
    start, width = F.element_at(F.lit(first.tolist()), at), F.element_at(F.lit(parts.tolist()), at)
    filed = filed.withColumn("block", (start + F.pmod(F.xxhash64("vec_id"), width)).cast("int"))

    @F.pandas_udf("array<int>")
    def route(embedding: pd.Series) -> pd.Series:
        reached = (shared.value.visit(x, visits) for x in embedding)
        return pd.Series([sorted({b for i in found for b in range(first[i], first[i] + parts[i])}) for found in reached], dtype=object)

    def compare(data: pa.Table, asked: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids, values, leaves = data["vec_id"].to_numpy(), matrix(data["embedding"]), data["leaf"].to_numpy()
        out = []
        for own, query in zip(asked["vec_id"].to_numpy(), matrix(asked["embedding"]), strict=True):
            reached = np.zeros(shared.value.leaves, bool)
            reached[shared.value.visit(query, visits)] = True
            near = np.flatnonzero(reached[leaves] & (ids != own))
            rough = values[near] @ query
            if len(near) > k:  # equal vectors must score alike, which a matrix product doesn't promise
                near = near[rough >= np.partition(rough, len(near) - k)[len(near) - k] - 1e-9 * max(1.0, np.abs(rough).max())]
            scores = (values[near] * query).sum(axis=1)
            keep = best(ids[near], scores, k)
            out.append((np.full(len(keep), own), ids[near[keep]], scores[keep]))
        return tuple(map(np.concatenate, zip(*out, strict=True)))

    return compare_blocks(filed, rows.filter(is_query).withColumn("block", F.explode(route("embedding"))), asked, compare, k, "double")
