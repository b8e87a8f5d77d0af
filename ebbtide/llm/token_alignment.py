"""How the tokens of two tokenizers line up, and how often each pair of tokens meets in the whole corpus.

Tokens of both sides cover the same bytes. A pair is linked where two tokens overlap. Counting every
pair exactly needs more memory than one task has, so the records of pairs are spilled: each section
of documents becomes sorted runs, compressed with zstd and dealt by the second side's token id. A
task merges the runs of its ids through a heap. As all pairs of one second-side token follow each
other, its highest count is known as soon as they have passed, and the counts go back to the
sections that asked, which add them up by document.
"""

from __future__ import annotations

import hashlib
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from heapq import merge
from itertools import groupby, repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.llm.byte_bpe import byte_bpe
from ebbtide.llm.piece_codec import PieceCodec
from ebbtide.llm.storage import written
from ebbtide.llm.textblocks import UnitEncoder, blocks, gather, span_hashes, unit_starts

SECTION_BYTES = 16 << 20
_UNITS = -1


def align(a: list[int], b: list[int], a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[list[tuple[list[int], list[int]]], list[tuple[int, int]]]:
    """The smallest groups of tokens that cover the same bytes, and all overlapping pairs as (b, a).

    Both lists must cover the same bytes, and no token is empty.
    """
    groups, links, i, j, first = [], [], 0, 0, (0, 0)
    a_end, b_end = a_sizes[a[0]], b_sizes[b[0]]
    while True:
        links.append((b[j], a[i]))
        step_a, step_b = a_end <= b_end, b_end <= a_end
        i, j = i + step_a, j + step_b
        if step_a and step_b:
            groups.append((a[first[0] : i], b[first[1] : j]))
            first = i, j
            if i == len(a):
                return groups, links
        if step_a:
            a_end += a_sizes[a[i]]
        if step_b:
            b_end += b_sizes[b[j]]


@lru_cache(maxsize=2)
def _piece_units(model: bytes) -> tuple[UnitEncoder, list[bytes]]:
    """The encoder of a sentence-piece model, and the bytes that each piece stands for."""
    codec = PieceCodec(model)
    if codec.map.trie:
        raise ValueError("the model must leave characters as they are")
    return codec.units, codec.piece_bytes


class _Aligned:
    """What a task knows of each distinct unit of text: its tokens, groups and links."""

    def __init__(self, a: UnitEncoder, b: UnitEncoder, b_bytes: list[bytes]):
        self.a, self.b, self.b_bytes = a, b, b_bytes
        self.forget()

    def forget(self) -> None:
        self.slots: dict[int, int] = {}
        self.groups: list[bytes] = []
        self.figures = np.zeros((0, 5), np.int64)
        self.links = np.zeros(0, np.int64)
        self.link_ends = np.zeros(0, np.int64)

    def _learn(self, data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        sizes = ends - starts
        offsets = np.append(0, np.cumsum(sizes))
        text = gather(data, starts, sizes)
        (a_ids, a_at), (b_ids, b_at) = self.a(text, offsets), self.b(text, offsets)
        a_ids, b_ids, raw = a_ids.tolist(), b_ids.tolist(), text.tobytes()
        figures, links, link_counts = [], [], []
        for k in range(len(hashes)):
            a, b = a_ids[a_at[k] : a_at[k + 1]], b_ids[b_at[k] : b_at[k + 1]]
            same = b"".join(map(self.b_bytes.__getitem__, b)) == raw[offsets[k] : offsets[k + 1]]
            groups, pairs = align(a, b, self.a.id_bytes, self.b.id_bytes) if same else ([], [])
            self.groups.append(";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups).encode())
            figures.append((len(a), len(b), len(groups), len(pairs), not same))
            links += [y << 32 | x for y, x in pairs]
            link_counts.append(len(pairs))
        self.slots.update(zip(hashes.tolist(), range(len(self.slots), len(self.slots) + len(hashes)), strict=True))
        self.figures = np.concatenate([self.figures, np.array(figures, np.int64)])
        self.link_ends = np.concatenate([self.link_ends, len(self.links) + np.cumsum(link_counts)])
        self.links = np.concatenate([self.links, np.array(links, np.int64)])

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The unit of each place in a block of texts that start with a space, and the texts' offsets in them."""
        import pandas as pd

        starts = unit_starts(data, offsets)
        ends = np.append(starts[1:], len(data))
        codes, hashes = pd.factorize(span_hashes(data, starts, ends))
        new = np.array([h not in self.slots for h in hashes.tolist()], bool)
        if new.any():
            first = np.zeros(len(hashes), np.int64)
            first[codes[::-1]] = np.arange(len(codes))[::-1]
            self._learn(data, hashes[new], starts[first[new]], ends[first[new]])
        slots = np.fromiter(map(self.slots.__getitem__, hashes.tolist()), np.int64, len(hashes))
        return slots[codes], np.searchsorted(starts, offsets)

    def pairs(self, uses: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Pairs and counts of a section, by part and then by key, and for each unit in use where its links are among them."""
        units = np.flatnonzero(uses)
        counts = self.figures[units, 3]
        links = gather(self.links, self.link_ends[units] - counts, counts)
        keys, at = np.unique(links, return_inverse=True)
        totals = np.bincount(at, np.repeat(uses[units], counts), len(keys)).astype(np.int64)
        order = np.argsort((keys >> 32) % parts, kind="stable")
        place = np.empty(len(keys), np.int64)
        place[order] = np.arange(len(keys))
        return keys[order], totals[order], units, counts, place[at]


def _sections(docs: DataFrame, byte_vocabulary: str, piece_model: str, parts: int, digest: bool) -> DataFrame:
    """Rows of documents (part is null), of each section's units (part -1), and of its runs of pairs (part 0 and up)."""
    spark = docs.sparkSession
    load = byte_bpe(spark, byte_vocabulary, marks=False)
    with open(piece_model, "rb") as file:
        model = spark.sparkContext.broadcast(file.read())
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    names = ["section", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "part", "payload"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        known, section, done, uses = _Aligned(load(), *_piece_units(model.value)), TaskContext.get().partitionId() << 24, 0, np.zeros(0, np.int64)
        no_id = None

        def spilled() -> pa.RecordBatch:
            keys, totals, units, counts, at = known.pairs(uses, parts)
            pack = zstandard.ZstdCompressor(level=1).compress
            part_of = (keys >> 32) % parts
            cuts = np.flatnonzero(np.diff(part_of, prepend=-1, append=-1)).tolist() if len(keys) else [0]
            records = np.stack([keys, totals], 1)
            runs = [pack(records[x:y].tobytes()) for x, y in zip(cuts, cuts[1:])]
            table = pack(np.concatenate([[len(units)], units, counts, at]).astype("<i8").tobytes())
            n = len(runs) + 1
            empty = [pa.nulls(n, t) for t in (pa.int64(),) * 4]
            return pa.record_batch([pa.array([section] * n), pa.nulls(n, no_id), *empty, pa.nulls(n, pa.string()), pa.array([_UNITS, *part_of[cuts[:-1]].tolist()], pa.int32()), pa.array([table, *runs], pa.binary())], names=names)

        for batch in batches:
            no_id = batch.column(0).type
            for first, end, data, offsets in blocks(batch.column(1)):
                filled = np.diff(offsets) > 0
                data = np.insert(data, offsets[:-1][filled], 0x20)
                offsets = offsets + np.append(0, np.cumsum(filled))
                units, at = known(data, offsets) if len(data) else (np.zeros(0, np.int64), np.zeros(len(offsets), np.int64))
                sums = np.concatenate([np.zeros((1, 5), np.int64), np.cumsum(known.figures[units], 0)])
                figures = sums[at[1:]] - sums[at[:-1]]
                usable = figures[:, 4] == 0
                figures[~usable] = 0
                kept = np.repeat(usable, np.diff(at))
                uses = np.bincount(units[kept], minlength=len(known.slots)) + np.pad(uses, (0, len(known.slots) - len(uses)))
                texts, payload = [], []
                stored, slots = units.astype("<i4"), units.tolist()
                for x, y, ok in zip(at[:-1].tolist(), at[1:].tolist(), usable.tolist()):
                    text = b";".join(map(known.groups.__getitem__, slots[x:y])) if ok else b""
                    texts.append(hashlib.sha256(text).hexdigest() if digest and text else text.decode())
                    payload.append(stored[x:y].tobytes() if ok else b"")
                n = end - first
                numbers = [pa.array(figures[:, i]) for i in range(4)]
                yield pa.record_batch([pa.array([section] * n, pa.int64()), batch.column(0).slice(first, n), *numbers, pa.array(texts, pa.string()), pa.nulls(n, pa.int32()), pa.array(payload, pa.binary())], names=names)
                done += len(data)
                if done >= SECTION_BYTES:
                    yield spilled()
                    section, done, uses = section + 1, 0, np.zeros(0, np.int64)
                    if len(known.slots) > known.a.limit:
                        known.forget()
        if done:
            yield spilled()

    schema = f"section long, doc_id {doc_type}, n_a long, n_b long, n_groups long, n_links long, groups string, part int, payload binary"
    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def _count(runs: pa.Table) -> pa.Table:
    """The corpus-wide count of every pair in the runs of one part, doubled, plus one for the highest of its second token."""
    import zstandard

    def records(run: int, payload: bytes) -> Iterator[tuple[int, int, int]]:
        with zstandard.ZstdDecompressor().stream_reader(payload) as reader:
            while chunk := reader.read(1 << 16):
                keys, counts = np.frombuffer(chunk, "<i8").reshape(-1, 2).T.tolist()
                yield from zip(keys, repeat(run), counts)

    answers = [array("q") for _ in range(len(runs))]
    ordered = merge(*(records(i, x) for i, x in enumerate(runs["payload"].to_pylist())))
    for _, group in groupby(ordered, lambda record: record[0] >> 32):
        group, totals = list(group), defaultdict(int)
        for key, _, n in group:
            totals[key] += n
        highest = max(totals.values())
        for key, run, _ in group:
            answers[run].append(2 * totals[key] + (totals[key] == highest))
    pack = zstandard.ZstdCompressor(level=1).compress
    return pa.table({"section": runs["section"], "part": runs["part"], "payload": pa.array([pack(x.tobytes()) for x in answers], pa.binary())})


def _add_up(docs: pa.Table, answers: pa.Table) -> pa.Table:
    """The documents of one section, with the counts of their links added up."""
    import zstandard

    unpack = zstandard.ZstdDecompressor().decompressobj
    rows = sorted(zip(answers["part"].to_pylist(), answers["payload"].to_pylist()))
    parts = [np.frombuffer(unpack().decompress(x), "<i8") for _, x in rows]
    by_unit = np.zeros((1, 2), np.int64)
    if parts:
        n, counts = parts[0][0], np.concatenate([np.zeros(0, np.int64), *parts[1:]])
        units, sizes, at = np.split(parts[0][1:], [n, 2 * n])
        sums = np.concatenate([np.zeros((1, 2), np.int64), np.cumsum(np.stack([counts[at] & 1, counts[at] >> 1], 1), 0)])
        ends = np.cumsum(sizes)
        by_unit = np.zeros((int(units.max(initial=0)) + 1, 2), np.int64)
        by_unit[units] = sums[ends] - sums[ends - sizes]
    used = [np.frombuffer(x, "<i4") for x in docs["payload"].to_pylist()]
    found = np.array([by_unit[x].sum(0) for x in used], np.int64).reshape(-1, 2)
    kept = docs.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"])
    return kept.append_column("n_best", pa.array(found[:, 0])).append_column("count_sum", pa.array(found[:, 1])).append_column("groups", docs["groups"])


def align_tokenizers(docs: DataFrame, byte_vocabulary: str, piece_model: str, digest: bool = False) -> DataFrame:
    """Per document, how its byte-level BPE tokens (a) and sentence pieces (b) line up, and how common their links are.

    Both sides encode the text after a space, and marks of special tokens are ordinary text. Returns
    doc_id, the numbers of tokens n_a and n_b, of groups and of links, n_best (links whose pair is the
    most common one of its piece in the corpus, ties included), count_sum (the corpus-wide counts of
    all links), and groups: ``a1,a2|b1;a3|b2,b3`` or, with ``digest``, its SHA-256.

    A text that is null or empty, or that the pieces don't spell byte by byte, has no tokens: zeros and
    an empty string. Repeated rows each count and keep their row; other columns are ignored.
    """
    parts = max(docs.rdd.getNumPartitions(), 16)
    rows = written(_sections(docs, byte_vocabulary, piece_model, parts, digest))
    runs = rows.filter(F.col("part") >= 0).select("section", "part", "payload")
    answers = runs.groupBy("part").applyInArrow(_count, "section long, part int, payload binary")
    answers = answers.union(rows.filter(F.col("part") == _UNITS).select("section", "part", "payload"))
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    result = f"doc_id {doc_type}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
    texts = rows.filter(F.col("part").isNull()).drop("part")
    return texts.groupBy("section").cogroup(answers.groupBy("section")).applyInArrow(_add_up, result)
