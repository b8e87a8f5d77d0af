"""Packing tokenized documents into sequences with no padding and few cuts, by minimum bin slack.

A long document is cut into whole sequences; what remains of it is shorter than a sequence. The
number of remainders of each length describes them all, so one plan over those counts serves a
corpus of any size. Each step of the plan searches the lengths for the set that fills a sequence
closest to its capacity, and repeats that set as long as the counts allow. Only where no set fills
a sequence is one remainder cut to close the gap.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.llm.byte_bpe import byte_bpe
from ebbtide.llm.storage import written
from ebbtide.llm.textblocks import blocks, gather

_RANK_BITS = 40


def fullest(counts: Counter[int], room: int) -> Counter[int]:
    """How many pieces of each length to take so that their sum comes closest to ``room`` without passing it.

    Bit s of ``sums`` says that some choice adds up to s. Each length joins in powers of two of its
    count, longest first, and the steps are walked back from the highest bit.
    """
    sums, within, steps = 1, (2 << room) - 1, []
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, take = min(counts[length], room // length), 1
        while left and not sums >> room:
            take = min(take, left)
            steps.append((length, take, sums))
            sums |= sums << take * length & within
            left, take = left - take, 2 * take
    at, chosen = sums.bit_length() - 1, Counter()
    for length, take, before in reversed(steps):
        if not before >> at & 1:
            chosen[length] += take
            at -= take * length
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Assign ``counts[length]`` pieces of each length to sequences that are all full.

    Every sequence has ``capacity`` tokens, but for the last few, whose lengths are powers of two.
    The longest piece left always takes part, as it is the hardest to place later.

    Rows: length of the pieces, where in the piece the part starts, rank of the first piece, length
    of the part, first sequence, pieces a sequence, offset of the first, places already taken. A row
    holds up to the first rank of the next row with the same length and start.
    """
    runs: dict[int, list[tuple[int, int, int, int]]] = {n: [(n, 0, 0, k)] for n, k in counts.items() if k}
    left = Counter({n: k for n, k in counts.items() if k})
    tokens, sequence, plan = sum(n * k for n, k in left.items()), 0, []

    def place(length: int, size: int, each: int, windows: int, offset: int) -> None:
        taken = 0
        left[length] -= each * windows
        while taken < each * windows:
            whole, start, rank, n = runs[length].pop()
            used = min(n, each * windows - taken)
            plan.append((whole, start, rank, size, sequence, each, offset, taken))
            if used < n:
                runs[length].append((whole, start, rank + used, n - used))
            if size < length:
                runs.setdefault(length - size, []).append((whole, start + size, rank, used))
                left[length - size] += used
            taken += used
        if not left[length]:
            del left[length]

    while tokens:
        room = capacity if tokens >= capacity else 1 << tokens.bit_length() - 1
        longest = max(left)
        chosen = Counter({longest: 1} if longest <= room else {})
        chosen += fullest(left - chosen, room - chosen.total() * longest)
        gap = room - sum(n * k for n, k in chosen.items())
        cut = max(left - chosen) if gap else 0
        used = chosen + Counter({cut: 1} if gap else {})
        windows, offset = min(left[n] // k for n, k in used.items()), 0
        for length, each in chosen.items():
            place(length, length, each, windows, offset)
            offset += each * length
        if gap:
            place(cut, gap, 1, windows, offset)
        sequence += windows
        tokens -= windows * room
    return np.array(sorted(plan), np.int64).reshape(-1, 8)


def _token_pieces(docs: DataFrame, vocabulary: str, capacity: int, end_id: int) -> DataFrame:
    """Whole sequences of long documents, and each document's remainder with its ids and its rank among equal lengths of its task."""
    load = byte_bpe(docs.sparkSession, vocabulary)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zlib

        import pandas as pd

        encoder, task, row, seen = load(), TaskContext.get().partitionId(), 0, np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for first, end, data, offsets in blocks(batch.column(1)):
                ids, at = encoder(data, offsets)
                closed = np.insert(ids, at[1:], end_id).astype("<u4")
                sizes = np.diff(at) + 1
                rest = sizes % capacity
                pieces = sizes // capacity + (rest > 0)
                doc = np.repeat(np.arange(end - first), pieces)
                order = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                short = (order == 0) & (rest[doc] > 0)
                length = np.where(short, rest[doc], capacity)
                start = np.where(short, 0, rest[doc] + (order - (rest[doc] > 0)) * capacity)
                rank = seen[length] + pd.Series(length).groupby(length).cumcount().to_numpy()
                seen += np.bincount(length, minlength=capacity + 1)
                begin = at[doc] + doc + start
                view = memoryview(closed).cast("B")
                crc = [zlib.crc32(view[4 * a : 4 * b]) for a, b in zip(begin.tolist(), (begin + length).tolist(), strict=True)]
                kept = np.where(short, length, 0)
                ends = np.append(0, np.cumsum(4 * kept)).astype(np.int32)
                blob = pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(ends), pa.py_buffer(gather(closed, begin, kept))])
                numbers = (np.full(len(doc), task), row + np.arange(len(doc)), start, length, rank, crc, sizes[doc])
                yield pa.record_batch(
                    [batch.column(0).slice(first, end - first).take(pa.array(doc)), *(pa.array(x, pa.int64()) for x in numbers), blob],
                    names=["doc_id", "task", "row", "start", "length", "rank", "ids_crc32", "doc_tokens", "ids"],
                )
                row += len(doc)

    numbers = "task long, row long, start long, length long, rank long, ids_crc32 long, doc_tokens long"
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {numbers}, ids binary")


def pack_tightly(docs: DataFrame, vocabulary: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Place each document's ids, closed by ``end_id``, in sequences of ``capacity`` tokens without padding.

    Returns one row per piece: doc_id, start (the document's ids before it), length, ids_crc32,
    doc_tokens (of the whole document), sequence_id and offset. Null and empty texts are the end id
    alone; repeated rows are packed each on their own; other columns of ``docs`` are ignored. The
    last tokens of the corpus fill sequences whose lengths are powers of two. An empty table gives
    an empty result.
    """
    pieces = written(_token_pieces(docs, vocabulary, capacity, end_id))
    short = pieces.filter(F.col("length") < capacity)
    groups = short.groupBy("length", "task").agg(F.count("*").alias("n"))
    counts = {r.length: r.n for r in groups.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = docs.sparkSession.sparkContext.broadcast(plan_sequences(counts, capacity))
    before = groups.select("length", "task", (F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")).alias("before"))
    ranked = short.drop("ids", "start").join(before, ["length", "task"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = plan.value
        keys = (steps[:, 0] * (capacity + 1) + steps[:, 1] << _RANK_BITS) + steps[:, 2]
        for batch in batches:
            length, rank, task, row, crc, tokens = (batch.column(x).to_numpy() for x in ("length", "place", "task", "row", "ids_crc32", "doc_tokens"))
            open_, start = np.arange(len(length)), np.zeros(len(length), np.int64)
            while len(open_):
                at = np.searchsorted(keys, (length[open_] * (capacity + 1) + start << _RANK_BITS) + rank[open_], "right") - 1
                _, _, first, size, sequence, each, offset, taken = steps[at].T
                step = rank[open_] - first + taken
                columns = (task[open_], row[open_], start, size, length[open_], crc[open_], tokens[open_], sequence + step // each, offset + step % each * size)
                names = ["task", "row", "start", "length", "whole", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
                yield pa.record_batch([batch.column("doc_id").take(pa.array(open_)), *map(pa.array, columns)], names=["doc_id", *names])
                more = start + size < length[open_]
                open_, start = open_[more], (start + size)[more]

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    placed = ranked.select("doc_id", "task", "row", "length", (F.col("before") + F.col("rank")).alias("place"), "ids_crc32", "doc_tokens").mapInArrow(
        place, f"doc_id {doc_id}, task long, row long, start long, length long, whole long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    )
    placed = written(placed)
    cut = placed.filter("length < whole").drop("ids_crc32").join(pieces.select("task", "row", "ids"), ["task", "row"])
    cut = cut.withColumn("ids_crc32", F.crc32(F.expr("substring(ids, cast(4 * start + 1 as int), cast(4 * length as int))")))
    full = pieces.filter(F.col("length") == capacity).withColumns({"sequence_id": -1 - (F.shiftleft("task", 32) + F.col("row")), "offset": F.lit(0).cast("long")})
    result = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    return full.select(result).union(placed.filter("length = whole").select(result)).union(cut.select(result))
