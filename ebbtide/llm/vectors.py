"""Shared steps of vector searches: which vectors take part, and comparing queries with rows block by block."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 16384
QUERIES_PER_BLOCK = 2048


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding (as doubles) of vectors without null or non-finite components.

    Where lengths differ, the most common one counts and other vectors take no part.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.filter(finite & (F.size("embedding") > 0)).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    length = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.filter(F.size("embedding") == (length.n if length else 0))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long lists as a two-dimensional array."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def block_of(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def compare_blocks(
    rows: DataFrame, queries: DataFrame, query_count: int, compare: Callable[[pa.Table, pa.Table], tuple[np.ndarray, np.ndarray, np.ndarray]], k: int, score_type: str
) -> DataFrame:
    """The best k rows of each query: query_id, rank (from 1), vec_id and score, ties to the smaller vec_id.

    ``rows`` has a column block; ``queries`` has one row for each block that a query is compared with.
    ``compare`` gets the rows and queries of one block, both of bounded number, and returns
    query ids, vec_ids and scores of the candidates found there, k a query at most.
    """
    parts = -(-max(query_count, 1) // QUERIES_PER_BLOCK)
    rows = rows.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    queries = queries.withColumn("part", block_of(F.col("vec_id"), parts))
    types = dict(rows.dtypes)

    def cell(data: pa.Table, asked: pa.Table) -> pa.Table:
        found = compare(data, asked) if len(data) and len(asked) else ([], [], [])
        return pa.table({name: pa.array(x, t) for name, x, t in zip(("query_id", "vec_id", "score"), found, (data.schema.field("vec_id").type,) * 2 + (pa.int64() if score_type == "long" else pa.float64(),), strict=True)})

    found = rows.groupBy("block", "part").cogroup(queries.groupBy("block", "part")).applyInArrow(cell, f"query_id {types['vec_id']}, vec_id {types['vec_id']}, score {score_type}")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id."""
    if len(ids) > k:
        floor = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= floor)
    else:
        near = np.arange(len(ids))
    return near[np.lexsort((ids[near], -scores[near]))][:k]
