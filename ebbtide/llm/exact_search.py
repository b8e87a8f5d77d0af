"""Exact top-k search by inner product with Fagin's threshold algorithm.

Each dimension keeps its rows sorted by component. A query reads the lists of its non-zero
dimensions from their best end, all to the same depth, and scores every row it meets. No
unseen row can beat the score made of the components at the current depth, so the search
stops as soon as the k-th best score is above it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.llm.vectors import ROWS_PER_BLOCK, best, block_of, compare_blocks, matrix

FIRST_DEPTH = 64


def threshold_search(vectors: np.ndarray, orders: np.ndarray, ids: np.ndarray, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the k rows with the highest integer inner product with ``query``, leaving out id ``own``.

    ``orders[j]`` lists the rows by falling component j.
    """
    dims = np.flatnonzero(query)
    falling = query[dims] > 0
    n, depth, step = len(ids), 0, FIRST_DEPTH
    met = ids == own
    found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
    while depth < n:
        upto = min(n, depth + step) if len(dims) else n
        read = np.concatenate([orders[dims[falling], depth:upto].ravel(), orders[dims[~falling], n - upto : n - depth].ravel()]) if len(dims) else np.arange(n)
        fresh = np.zeros(n, bool)
        fresh[read] = True
        new = np.flatnonzero(fresh & ~met)
        met[new] = True
        found, scores = np.append(found, new), np.append(scores, vectors[new] @ query)
        keep = best(ids[found], scores, k)
        found, scores = found[keep], scores[keep]
        last = np.where(falling, orders[dims, upto - 1], orders[dims, n - upto])
        if len(found) == k and scores[-1] > (vectors[last, dims] * query[dims]).sum():
            break
        depth, step = upto, step * 2
    return ids[found], scores


def top_products(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """For each row where ``is_query`` holds, the k other rows with the highest inner product.

    ``vectors`` has vec_id and an embedding of whole numbers, all equally long. Returns
    query_id, rank (from 1), vec_id and score, ties to the smaller vec_id. Other columns are ignored.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<long>").alias("embedding"))
    total, asked = rows.agg(F.count("*"), F.count_if(is_query)).first()
    blocks = -(-max(total, 1) // ROWS_PER_BLOCK)
    queries = rows.filter(is_query).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def compare(data: pa.Table, asked: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids, values = data["vec_id"].to_numpy(), matrix(data["embedding"])
        orders = np.argsort(-values, axis=0, kind="stable").T.copy()
        owners = asked["vec_id"].to_numpy()
        found = [threshold_search(values, orders, ids, query, own, k) for own, query in zip(owners, matrix(asked["embedding"]), strict=True)]
        return np.repeat(owners, [len(x[0]) for x in found]), np.concatenate([x[0] for x in found]), np.concatenate([x[1] for x in found])

    return compare_blocks(rows.withColumn("block", block_of(F.col("vec_id"), blocks)), queries, asked, compare, k, "long")
