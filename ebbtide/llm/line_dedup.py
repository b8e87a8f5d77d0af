"""Removing passages that earlier documents already have, by overlapping windows of three lines.

A line ends at a line break or, since a paragraph often is one long line, at the end of a
sentence. Long ones are cut further into parts at words that their neighbours decide, so copies
are cut alike wherever they stand, and any 50 words hold three whole parts. Every run of three
parts is hashed. Where another document with a smaller id has the same three, all three are
covered, and what overlapping windows cover together is removed unless it is very short.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ebbtide.llm.storage import unused_name
from ebbtide.llm.textblocks import blocks, mix, span_hashes

LINES = 3
LEAST_BYTES = 40
# Parts have at most 8 words. Of 50 words, 7 at each end may be cut by what stands outside; the 36 between hold four cuts,
# and the first and last of all cuts there are at least 21 words apart.
PART_WORDS = 8
LEAST_WORDS = 20
# First and next-after-last letters of scripts without spaces: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
UNSPACED = np.array([0x0E01, 0x0E2F, 0x0E40, 0x0E45, 0x0E81, 0x0EAF, 0x0EC0, 0x0EC5, 0x1000, 0x102B, 0x1780, 0x17B4, 0x3041, 0xA000])


class Parts(NamedTuple):
    """Places of all parts of a block: start, end without white space, whether a line starts there, and words before it (last, all words)."""

    starts: np.ndarray
    ends: np.ndarray
    opens: np.ndarray
    words: np.ndarray


def _word_starts(data: np.ndarray, space: np.ndarray, cut: np.ndarray) -> np.ndarray:
    """Starts of all words; each letter of a script without spaces counts as one."""
    word = ~space & (cut[:-1] | np.append(True, space[:-1]))
    long = np.flatnonzero((data >= 0xE0) & (data < 0xF0))
    if len(long):
        high, middle, low = (data[long + i].astype(np.int32) for i in range(3))
        letter = (high & 15) << 12 | (middle & 63) << 6 | low & 63
        word[long[np.searchsorted(UNSPACED, letter, "right") % 2 == 1]] = True
    return np.flatnonzero(word)


def _word_keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Numbers that order words in a fixed but arbitrary way, from their first 8 bytes."""
    eights = np.ndarray(len(data), "<u8", np.append(data, np.zeros(8, np.uint8)).tobytes(), strides=(1,))
    beyond = np.uint64(8) * (8 - np.minimum(ends - starts, 8)).astype(np.uint64)
    return mix(eights[starts] << beyond)


def _inner_cuts(keys: np.ndarray, line: np.ndarray) -> np.ndarray:
    """Marks words with the smallest key of some PART_WORDS words in a row of their line, but for a line's first word."""
    n, width = len(keys), PART_WORDS - 1
    if n <= width:
        return np.zeros(n, bool)
    smallest = keys[: n - width].copy()
    for i in range(1, PART_WORDS):
        np.minimum(smallest, keys[i : n - width + i], out=smallest)
    smallest[line[: n - width] != line[width:]] = 0
    largest = np.zeros(n, np.uint64)
    for i in range(PART_WORDS):
        np.maximum(largest[i : n - width + i], smallest, out=largest[i : n - width + i])
    return (keys == largest) & np.append(False, line[1:] == line[:-1])


def _windows(data: np.ndarray, offsets: np.ndarray) -> tuple[Parts, np.ndarray, np.ndarray]:
    """The parts of a block, then hash and first part of each window that doesn't cross texts.

    White space at the end of a part doesn't count.
    """
    space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    stop = (data == 0x2E) | (data == 0x21) | (data == 0x3F)
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = (data[:-1] == 0x0A) & (data[1:] != 0x0A)
    cut[2:-1] |= stop[:-2] & (data[1:-1] == 0x20) & ~space[2:]
    cut[offsets[:-1]] = True
    opens = cut[:-1].copy()
    solid = np.maximum.accumulate(np.where(space, 0, np.arange(1, len(data) + 1)))
    words = _word_starts(data, space, cut)
    keys = _word_keys(data, words, solid[np.append(words[1:], len(data)) - 1])
    cut[words[_inner_cuts(keys, np.cumsum(opens)[words])]] = True
    starts = np.flatnonzero(cut[:-1])
    ends = np.maximum(solid[np.append(starts[1:], len(data)) - 1], starts)
    parts = Parts(starts, ends, opens[starts], np.searchsorted(words, np.append(starts, len(data))))
    hashes = span_hashes(data, starts, ends)
    n = max(len(starts) - LINES + 1, 0)
    text = np.searchsorted(offsets, starts, "right")
    whole = np.flatnonzero(text[:n] == text[LINES - 1 :]) if n else np.zeros(0, int)
    window = np.zeros(len(whole), np.uint64)
    for i in range(LINES):
        window = mix(window * np.uint64(31) + hashes[whole + i])
    return parts, window.view(np.int64), whole


def _first_in_text(text: np.ndarray, window: np.ndarray) -> np.ndarray:
    """Marks the first of equal windows of a text."""
    return ~pd.Series(mix(window.view(np.uint64) ^ mix(text.astype(np.uint64)))).duplicated().to_numpy()


def _list_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in blocks(batch.column(1)):
            if len(data):
                parts, window, part = _windows(data, offsets)
                text = np.searchsorted(offsets, parts.starts[part], "right") - 1
                first = _first_in_text(text, window)
                ids = batch.column(0).slice(row, end - row).take(pa.array(text[first]))
                yield pa.record_batch([ids, pa.array(window[first])], names=["doc_id", "window"])


def _runs(covered: np.ndarray, parts: Parts, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First part, and the one after the last, of each run of covered parts that is long enough to mean anything.

    It has three whole lines and LEAST_BYTES, or else LEAST_WORDS, as shorter phrases are common in any text.
    """
    text = np.searchsorted(offsets, parts.starts, "right")
    new = np.append(True, ~covered[1:] | ~covered[:-1] | (text[1:] != text[:-1]))
    first = np.flatnonzero(new)
    after = np.append(first[1:], len(covered))
    opened = np.append(0, np.cumsum(np.append(parts.opens, True)))
    lines = opened[after + 1] - opened[first] - 1
    long = (lines >= LINES) & (parts.ends[after - 1] - parts.starts[first] >= LEAST_BYTES)
    long |= parts.words[after] - parts.words[first] >= LEAST_WORDS
    long &= covered[first]
    return first[long], after[long]


def _remove(data: np.ndarray, offsets: np.ndarray, known: list[np.ndarray | None]) -> tuple[list[bytes], np.ndarray]:
    """The texts without repeated passages, and how many lines of each went, whole or in part."""
    parts, window, part = _windows(data, offsets)
    text = np.searchsorted(offsets, parts.starts[part], "right") - 1
    gone = ~_first_in_text(text, window)
    bounds = np.searchsorted(text, np.arange(len(offsets)))
    for i, hashes in enumerate(known):
        if hashes is not None:
            own = slice(bounds[i], bounds[i + 1])
            gone[own] |= np.isin(window[own], hashes)
    covered = np.zeros(len(parts.starts), bool)
    for i in range(LINES):
        covered[part[gone] + i] = True
    first, after = _runs(covered, parts, offsets)
    change = np.zeros(len(covered) + 1, np.int64)
    change[first] += 1
    change[after] -= 1
    covered = np.cumsum(change[:-1]) > 0
    # Each part and the white space behind it. Where a passage starts within a line, the white space behind it, maybe a line break, replaces that before it.
    keep = np.column_stack([~covered, ~covered])
    within = ~parts.opens[first]
    keep[first[within] - 1, 1], keep[after[within] - 1, 1] = False, True
    sizes = np.column_stack([parts.ends - parts.starts, np.append(parts.starts[1:], len(data)) - parts.ends])
    kept = np.repeat(keep.ravel(), sizes.ravel())
    left, at = data[kept].tobytes(), np.append(0, np.cumsum(kept))[offsets]
    touched = np.maximum.reduceat(covered, np.flatnonzero(parts.opens))
    lost = np.append(0, np.cumsum(touched))[np.searchsorted(parts.starts[parts.opens], offsets)]
    return [left[a:b] for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)], np.diff(lost)


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages removed from ``text``, and ``lines_removed``.

    The document with the smallest doc_id keeps a passage, at its first place there; rows of
    equal doc_id count as one document. A null text stays null, and a document whose every line
    is known keeps an empty text. Other columns stay; a column named lines_removed is replaced.
    """
    docs = docs.drop("lines_removed")
    windows = docs.select("doc_id", "text").mapInArrow(_list_windows, f"doc_id {dict(docs.dtypes)['doc_id']}, window long")
    first = windows.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
    later = windows.join(first, "window").filter(F.col("doc_id") > F.col("first"))
    extra = unused_name(docs, "known_windows")
    known = later.groupBy("doc_id").agg(F.collect_set("window").alias(extra))
    columns, text = docs.columns, docs.columns.index("text")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in blocks(batch.column(text)):
                part = batch.slice(row, end - row)
                known = [x.values.to_numpy() if x.is_valid else None for x in part.column(len(columns))]
                texts, lost = _remove(data, offsets, known) if len(data) else ([b""] * len(part), np.zeros(len(part), np.int64))
                cleaned = pa.array([x.decode() if valid else None for x, valid in zip(texts, part.column(text).is_valid().to_pylist(), strict=True)], pa.string())
                arrays = [*part.columns[: len(columns)], pa.array(lost, pa.int64())]
                arrays[text] = cleaned
                yield pa.record_batch(arrays, names=[*columns, "lines_removed"])

    schema = StructType([*docs.schema.fields, StructField("lines_removed", LongType())])
    return docs.join(known, "doc_id", "left").select(*columns, extra).mapInArrow(remove, schema)
