"""Packing tokenized documents into training sequences of a fixed length.

Lengths are whole numbers up to the sequence length, so the number of pieces of each length
describes a corpus of any size in a small table. A plan over those counts says which
sequences take which pieces; each task then looks its own pieces up in the plan.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.llm.byte_bpe import byte_bpe
from ebbtide.llm.storage import stored
from ebbtide.llm.textblocks import blocks

LEAST_RANK_GROUPS, ROWS_PER_RANK_GROUP = 64, 100_000


def match_large(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int]]:
    """Pair off the pieces above a third of the capacity, of which a sequence takes two at most.

    The longest piece goes with the longest partner that still fits, which gives as many pairs
    as possible. Returns (length, partner's length or 0, number of such sequences).
    """
    lengths = sorted(n for n in counts if 3 * n > capacity)
    left = {n: counts[n] for n in lengths}
    matched = []
    while lengths:
        long = lengths[-1]
        at = bisect_right(lengths, capacity - long) - 1
        if at == len(lengths) - 1 and left[long] == 1:
            at -= 1
        short = lengths[at] if at >= 0 else 0
        n = left[long] // 2 if short == long else min(left[long], left[short]) if short else left[long]
        matched.append((long, short, n))
        for length in (long, short):
            if length:
                left[length] -= n
        lengths = [length for length in (lengths if short else lengths[:-1]) if left[length]]
    return matched


def plan_packing(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Assign ``counts[length]`` pieces of each length to sequences.

    Pieces above a third of the capacity are matched in pairs. The others go from longest to
    shortest, each into the fullest sequence that still takes it.

    Rows of the result: length, rank of the first piece, first sequence, pieces a sequence,
    offset of the first of them; the row holds up to the next row's first rank.
    """
    free: dict[int, list[tuple[int, int]]] = {}
    gaps: list[int] = []
    opened, plan = 0, []
    placed = dict.fromkeys(counts, 0)

    def place(length: int, first: int, used: int, each: int, offset: int) -> None:
        plan.append((length, placed[length], first, each, offset))
        placed[length] += used

    def leave(gap: int, first: int, n: int) -> None:
        if gap and n:
            if gap not in free:
                insort(gaps, gap)
            free.setdefault(gap, []).append((first, n))

    for long, short, n in match_large(counts, capacity):
        place(long, opened, n, 1, 0)
        if short:
            place(short, opened, n, 1, long)
        leave(capacity - long - short, opened, n)
        opened += n

    for length in sorted((n for n in counts if 3 * n <= capacity), reverse=True):
        while left := counts[length] - placed[length]:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                gap, first, n = capacity, opened, -(-left // (capacity // length))
                opened += n
            else:
                gap = gaps[at]
                first, n = free[gap].pop()
                if not free[gap]:
                    del free[gap], gaps[at]
            each = min(gap // length, left)
            used = min(n, left // each)
            place(length, first, used * each, each, capacity - gap)
            leave(gap - each * length, first, used)
            leave(gap, first + used, n - used)
    return np.array(sorted(plan, key=lambda row: (-row[0], row[1])), np.int64).reshape(-1, 5)


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Each document's ids, closed by ``end_id``, as pieces of at most ``capacity`` ids.

    Only a longer document is cut; its first piece takes the remainder. A null or empty text
    is the end id alone. Returns doc_id, piece, start, length and the CRC-32 of the ids.
    """
    load = byte_bpe(docs.sparkSession, vocabulary)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load()
        for batch in batches:
            for row, end, data, offsets in blocks(batch.column(1)):
                ids, at = encoder(data, offsets)
                sizes = np.diff(at) + 1
                pieces = -(-sizes // capacity)
                doc = np.repeat(np.arange(end - row), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                remainder = sizes - (pieces - 1) * capacity
                start = np.where(piece > 0, remainder[doc] + (piece - 1) * capacity, 0)
                length = np.where(piece > 0, capacity, remainder[doc])
                closed = np.insert(ids, at[1:], end_id).astype("<u4")
                first = at[doc] + doc + start
                view = memoryview(closed).cast("B")
                crc = [zlib.crc32(view[4 * a : 4 * b]) for a, b in zip(first.tolist(), (first + length).tolist(), strict=True)]
                yield pa.record_batch(
                    [batch.column(0).slice(row, end - row).take(pa.array(doc)), *(pa.array(x, t) for x, t in ((piece, pa.int32()), (start, pa.int64()), (length, pa.int64()), (crc, pa.int64())))],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long")


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id and offset to rows with a ``length`` of 1 to ``capacity``.

    Equal pieces are told apart by doc_id and piece; which of several pieces of one length
    takes which place doesn't matter to the packing. An empty input gives an empty result.
    Pieces of one length are numbered in groups whose number grows with the table.
    """
    pieces = stored(pieces)
    rank_groups = max(LEAST_RANK_GROUPS, pieces.count() // ROWS_PER_RANK_GROUP)
    pieces = pieces.withColumn("rank_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(rank_groups)).cast("int"))
    groups = pieces.groupBy("length", "rank_group").agg(F.count("*").alias("n"))
    counts = {r.length: r.n for r in groups.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = pieces.sparkSession.sparkContext.broadcast(plan_packing(counts, capacity))
    before = groups.select("length", "rank_group", (F.sum("n").over(Window.partitionBy("length").orderBy("rank_group")) - F.col("n")).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "rank_group").orderBy("doc_id", "piece")) - 1
    ranked = pieces.withColumn("within", within).join(before, ["length", "rank_group"]).withColumn("rank", F.col("before") + F.col("within"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length, rank):
        import pandas as pd

        rows = plan.value
        at = np.searchsorted((-rows[:, 0] << 40) + rows[:, 1], (-length.to_numpy() << 40) + rank.to_numpy(), "right") - 1
        size, start, sequence, each, offset = rows[at].T
        step = rank.to_numpy() - start
        return pd.DataFrame({"sequence_id": sequence + step // each, "offset": offset + step % each * size})

    return ranked.withColumn("place", place("length", "rank")).select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")
