"""The trie of everything that conversations begin with, and what sharing those beginnings saves.

Training on conversations with a common start repeats the same tokens. Each distinct sequence of
first turns is a node here, found by a digest of the whole sequence. Most sequences occur once, and a
count-min sketch proves it: where a cell counts one, no other conversation has that beginning, and
its node is complete where it is. Only beginnings that may be shared are shuffled and grouped exactly.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.llm.storage import written

MOST_CELLS = 1 << 27
_NODE = ["h1", "h2"]


def digest_turns(turns: DataFrame) -> DataFrame:
    """``turns`` with ``digest`` and ``chars`` (the text's length) in place of role and text; null counts as empty."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    whole = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    return turns.withColumns({"digest": F.unhex(F.sha2(whole, 256)), "chars": F.length(text).cast("long")}).drop("role", "text")


def _prefixes(turns: DataFrame) -> DataFrame:
    """One row per conversation and depth: the digests of its first turns and of one turn less, and whether it ends there."""

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows) if rows else [[]] * 8
            types = [*[pa.int64()] * 7, pa.bool_()]
            return pa.record_batch([pa.array(x, t) for x, t in zip(columns, types)], names=["conv_id", "depth", *_NODE, "p1", "p2", "chars", "is_end"])

        last, done = None, []
        for batch in batches:
            for conv, position, digest, chars in zip(*(x.to_pylist() for x in batch.columns)):
                if last is None or conv != last[0]:
                    if last:
                        done.append((*last, True))
                    last = conv, 0, 0, 0, 0, 0, 0
                if position is not None:
                    done.append((*last, False))
                    _, depth, *parent = last[:4]
                    node = struct.unpack("<qq", hashlib.blake2b(struct.pack("<qq", *parent) + digest, digest_size=16).digest())
                    last = conv, depth + 1, *node, *parent, chars
            yield batch_of(done)
            done = []
        if last:
            yield batch_of([(*last, True)])

    ordered = turns.filter(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long"), "position", "digest", "chars")
    ordered = ordered.repartition("conv_id").sortWithinPartitions("conv_id", "position", "digest")
    return ordered.mapInArrow(chain, "conv_id long, depth long, h1 long, h2 long, p1 long, p2 long, chars long, is_end boolean")


def _screened(prefixes: DataFrame) -> DataFrame:
    """``prefixes`` with ``alone`` and ``parent_alone``: true where the sketch proves that one conversation has the sequence.

    The sketch has two rows of cells, four times as many as prefixes and at most ``MOST_CELLS``. Tasks need
    to know only which cells count more than one, so the driver gathers and sends a bit for each.
    """
    cells = min(MOST_CELLS, 1 << max(10, (4 * prefixes.count()).bit_length()))
    where = F.explode(F.array(*(F.col(h).bitwiseAND(F.lit(cells - 1)) + i * cells for i, h in enumerate(_NODE)))).alias("cell")
    many = prefixes.select(where).groupBy("cell").agg(F.count("*").alias("n")).filter("n > 1")
    words = many.groupBy(F.shiftright("cell", 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(cell & 63 as int)))").alias("bits")).toPandas()
    sketch = np.zeros(cells // 32, np.int64)
    sketch[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    shared = prefixes.sparkSession.sparkContext.broadcast(sketch)

    @F.pandas_udf("boolean")
    def alone(h1: pd.Series, h2: pd.Series) -> pd.Series:
        counted = True
        for i, h in enumerate((h1, h2)):
            cell = (h.to_numpy(np.int64) & (cells - 1)) + i * cells
            counted = counted & (shared.value[cell >> 6] >> (cell & 63) & 1).astype(bool)
        return pd.Series(~counted)

    return prefixes.withColumns({"alone": alone(*_NODE), "parent_alone": alone("p1", "p2")})


def _end_digests(ends: DataFrame) -> DataFrame:
    """The SHA-256 of the conv_ids at each node, ascending and joined by commas.

    Ids are sorted and joined in ranges, so that a node where very many conversations end is spread
    over tasks; one task then only feeds the joined parts to the digest.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pandas()
            parts = rows.groupby(_NODE, sort=False)["conv_id"].agg(first="min", ids=lambda x: ",".join(map(str, x))).reset_index()
            yield pa.RecordBatch.from_pandas(parts, preserve_index=False)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for h1, h2, ids in zip(*(batch.column(x).to_pylist() for x in ("h1", "h2", "ids"))):
                if node == (h1, h2):
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = (h1, h2), hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip((*_NODE, "ends_sha256"), x)) for x in done], digests)
        if node:
            yield pa.RecordBatch.from_pylist([dict(zip((*_NODE, "ends_sha256"), (*node, state.hexdigest())))], digests)

    digests = pa.schema([("h1", pa.int64()), ("h2", pa.int64()), ("ends_sha256", pa.string())])
    joined = ends.repartitionByRange(*_NODE, "conv_id").sortWithinPartitions(*_NODE, "conv_id").mapInArrow(join, "h1 long, h2 long, first long, ids string")
    return joined.repartition(*_NODE).sortWithinPartitions(*_NODE, "first").mapInArrow(digest, "h1 long, h2 long, ends_sha256 string")


def _with_parents(nodes: DataFrame, shared: DataFrame, rows: int) -> DataFrame:
    """``nodes`` with their parent's conv_id, where that parent is among the ``shared`` nodes.

    Parents of very many nodes are few, as every node has one parent: at most 10,000 of them are broadcast.
    """
    parents = shared.filter("n_children > 0").select(F.col("h1").alias("p1"), F.col("h2").alias("p2"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    large = F.col("n_children") > max(10_000, rows // 10_000)
    found = nodes.join(F.broadcast(parents.filter(large).drop("n_children")), ["p1", "p2"], "left")
    rest = found.filter(F.col("parent_conv_id").isNull()).drop("parent_conv_id").join(parents.filter(~large).drop("n_children"), ["p1", "p2"], "left")
    return found.filter(F.col("parent_conv_id").isNotNull()).unionByName(rest)


def prefix_trie(turns: DataFrame) -> DataFrame:
    """Every node of the trie of conversations: each distinct sequence of a conversation's first turns.

    ``turns`` has conv_id, position (the order within a conversation), and digest and chars as
    :func:`digest_turns` makes them. A row with a null position adds no turn, but its conversation
    counts even if it has none. Equal positions follow the order of their digests; rows with a null
    conv_id are left out; an empty table has no nodes.

    Returns conv_id (the smallest id that begins so), depth, parent_conv_id (null for the root),
    n_convs, n_children, n_leaves (childless nodes of the subtree, itself included), saved_tokens
    (characters that the subtree's nodes need not repeat), and ends_sha256 (of the ids of the
    conversations that end here, ascending and joined by commas).
    """
    prefixes = written(_prefixes(turns))
    rows = written(_screened(prefixes))
    total = rows.count()
    maybe = rows.filter(~F.col("alone"))
    single = rows.filter("alone")

    def of_parent(df: DataFrame) -> DataFrame:
        return df.filter("depth > 0 and not parent_alone").select(F.col("p1").alias("h1"), F.col("p2").alias("h2"))

    firsts = [F.first(x).alias(x) for x in ("depth", "p1", "p2", "chars", "parent_alone")]
    grouped = written(maybe.groupBy(*_NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.count_if("is_end").alias("n_ends"), *firsts))
    children = of_parent(single).unionAll(of_parent(grouped)).groupBy(*_NODE).agg(F.count("*").alias("n_children"))
    # A single sequence that the sketch couldn't prove so may go on in a proven one, which isn't counted above.
    n_children = F.when(F.col("n_convs") == 1, 1 - F.col("n_ends")).otherwise(F.coalesce("n_children", F.lit(0)))
    shared = written(grouped.join(children, _NODE, "left").withColumn("n_children", n_children))

    # A node hands its savings, and a childless one itself as a leaf, to all beginnings of its smallest conversation.
    given = shared.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"), (F.col("n_children") == 0).cast("long").alias("leaf"))
    given = maybe.select("conv_id", "depth", *_NODE).join(given, ["conv_id", "depth"], "left")
    given = given.unionByName(single.filter("is_end").select("conv_id", "depth", F.lit(1).cast("long").alias("leaf")), allowMissingColumns=True)
    onward = Window.partitionBy("conv_id").orderBy(F.col("depth").desc()).rowsBetween(Window.unboundedPreceding, 0)
    sums = given.select(*_NODE, *(F.sum(F.coalesce(x, F.lit(0))).over(onward).alias(x) for x in ("saved", "leaf"))).filter("h1 is not null")
    sums = sums.groupBy(*_NODE).agg(F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    complete = shared.join(sums, _NODE).join(_end_digests(maybe.filter("is_end").select(*_NODE, "conv_id")), _NODE, "left")

    result = ["conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    own = F.when(F.col("is_end"), F.sha2(F.col("conv_id").cast("string"), 256))
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    single = single.withColumns({"n_convs": one, "n_children": F.when(F.col("is_end"), none).otherwise(one), "n_leaves": one, "saved_tokens": none, "ends_sha256": own})
    nodes = single.select("p1", "p2", "parent_alone", *result).unionByName(complete.select("p1", "p2", "parent_alone", *result))
    local = F.col("parent_alone") | (F.col("depth") == 0)
    linked = nodes.filter(local).withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.col("conv_id"))).unionByName(_with_parents(nodes.filter(~local), shared, total))
    return linked.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))).select(*result[:2], "parent_conv_id", *result[2:])
