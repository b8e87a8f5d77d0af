"""Dealing documents into shards of nearly equal bytes by ranges of a key.

The key puts equal texts side by side, so that copies mostly share a shard, and orders them
by document, so that a text with very many copies can still be cut. Splitters come from a
sample in which a document appears in proportion to its size; exact sums then correct them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.llm.storage import stored

DOC_BITS, TEXT_BITS = 23, 30


def _range_of(key: Column, splitters: list[float]) -> Column:
    """How many splitters are at or below the key, by binary search."""
    bounds = F.lit(splitters)
    steps = F.lit([1 << i for i in reversed(range(len(splitters).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(bounds, at + step - 1) <= key, at + step).otherwise(at))


def shard_by_bytes(docs: DataFrame, shards: int, ranges_per_shard: int = 32, samples_per_range: int = 16, rows_per_part: int = 1_000_000) -> DataFrame:
    """doc_id, size, text_crc32, shard (from 0) and slot (gapless from 0 in its shard) of every document.

    A document's size is its text's UTF-8 bytes plus 8; a null text has no bytes. Shard sizes
    differ by about one document. Repeated rows are dealt like any others; other columns are
    ignored, and an empty table gives an empty result. About ``shards * ranges_per_shard *
    samples_per_range`` keys are sampled, whatever the size of the table; a range of more than
    ``rows_per_part`` documents is split further, so that no task grows with the table.
    """
    text = F.coalesce("text", F.lit(""))
    low = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - DOC_BITS)
    rows = stored(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 8).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            (F.shiftleft(F.shiftrightunsigned(F.xxhash64(text), 64 - TEXT_BITS), DOC_BITS) + low).cast("double").alias("key"),
            low.alias("low"),
        )
    )
    total = rows.agg(F.sum("size")).first()[0] or 1
    ranges = shards * ranges_per_shard
    expected = F.col("size") * (ranges * samples_per_range / total)
    chance = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("sample")), 11) / float(1 << 53)
    sample = rows.filter(chance < expected).select("key", F.greatest(F.lit(1), F.round(expected)).cast("long").alias("weight"))
    splitters = sample.agg(F.percentile("key", [i / ranges for i in range(1, ranges)], F.col("weight"))).first()[0] or []
    ranged = rows.withColumn("range", _range_of(F.col("key"), splitters))

    # A range that the sample left too large is cut by document into parts of about the mean size.
    enough = F.greatest(F.ceil(F.sum("size") * (ranges / total)), F.ceil(F.count("*") / rows_per_part))
    parts = ranged.groupBy("range").agg(enough.alias("parts"))
    ranged = ranged.join(F.broadcast(parts), "range").withColumn("part", F.shiftrightunsigned(F.col("low") * F.col("parts"), DOC_BITS))

    before = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    sums = sums.select("range", "part", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("bytes", "n")))
    inside = Window.partitionBy("range", "part").orderBy("key", "doc_id", "text_crc32")
    placed = (
        ranged.withColumn("end", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("row", F.row_number().over(inside))
        .join(F.broadcast(sums), ["range", "part"])
        .withColumn("row", F.col("n_before") + F.col("row"))
        .withColumn("shard", F.floor((F.col("bytes_before") + F.col("end") - F.col("size") / 2) * (shards / total)).cast("int"))
    )
    first = placed.groupBy("shard").agg(F.min("row").alias("first"))
    return placed.join(F.broadcast(first), "shard").select("doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first")).alias("slot"))
