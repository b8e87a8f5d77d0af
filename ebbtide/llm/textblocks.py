"""Array views of Arrow text columns, for tasks that work on whole batches of text at once.

A block is a run of rows whose texts lie one after the other in one byte array.
Functions here cut blocks into spans (words, or units that a tokenizer treats
alone), hash the spans, and gather stored values span by span, so that no task
loops over words in Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the n + 1 offsets of its rows; null counts as empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), ends


def blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets from 0) of runs of rows of at most ``max_bytes``, or of one longer row."""
    data, offsets = text_bytes(column)
    row, n = 0, len(offsets) - 1
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        for key, base in (("up", _BASE), ("down", inverse)):
            table = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
            table[0] = 1
            _powers[key] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes, from one running sum over the block."""
    up, down = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``values[start : start + length]``, one after the other."""
    before = np.cumsum(lengths) - lengths
    return values[np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))]


def unit_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Starts of the units of a block: each text's start, and each space right after a visible ASCII or Latin-1 character.

    Tokenizers whose pieces never hold a space behind another character treat such units
    alone, so a text's ids are its units' ids in order. Other scripts only make units longer.
    """
    visible = (data > 0x20) & (data < 0x7F)
    visible[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80)
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = (data[1:] == 0x20) & visible[:-1]
    cut[offsets[:-1]] = True
    cut[-1] = False
    return np.flatnonzero(cut)


class UnitEncoder:
    """Encodes texts by encoding each distinct unit once and gathering the stored ids.

    ``encode`` maps a list of strings to a list of id sequences; ``id_bytes`` has the number of
    text bytes behind each id. At most ``limit`` units are remembered, then the memory starts anew.
    """

    def __init__(self, encode, id_bytes: np.ndarray, limit: int = 400_000):
        self.encode, self.id_bytes, self.limit = encode, id_bytes, limit
        self._forget()

    def _forget(self) -> None:
        self.slots: dict[int, int] = {}
        self.ids = np.zeros(1 << 16, np.int32)
        self.used = 0
        self.starts = np.zeros(1 << 14, np.int64)
        self.lengths = np.zeros(1 << 14, np.int64)

    def _store(self, hashes: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> None:
        n, first = len(self.slots), len(self.slots) + len(hashes)
        if first > len(self.starts):
            self.starts, self.lengths = (np.concatenate([x, np.zeros(first, np.int64)]) for x in (self.starts, self.lengths))
        if self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(self.used + len(ids), np.int32)])
        self.ids[self.used : self.used + len(ids)] = ids
        self.lengths[n:first] = lengths
        self.starts[n:first] = self.used + np.cumsum(lengths) - lengths
        self.used += len(ids)
        self.slots.update(zip(hashes.tolist(), range(n, first), strict=True))

    def _learn(self, data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Encode new units: regular ones joined to long strings, which cut apart again at unit ends; others alone."""
        last = data[ends - 1]
        regular = (data[starts] == 0x20) & (last > 0x20) & (last < 0x7F)
        for i in range(0, len(at := np.flatnonzero(regular)), 4096):
            part = at[i : i + 4096]
            sizes = ends[part] - starts[part]
            text = gather(data, starts[part], sizes).tobytes().decode()
            ids = np.asarray(self.encode([text])[0], np.int32)
            done = np.cumsum(self.id_bytes[ids])
            cuts = np.searchsorted(done, np.cumsum(sizes)) + 1
            if done[-1] != sizes.sum() or not np.array_equal(done[cuts - 1], np.cumsum(sizes)):
                regular[part] = False
                continue
            self._store(hashes[part], ids, np.diff(cuts, prepend=0))
        if len(at := np.flatnonzero(~regular)):
            found = self.encode([data[s:e].tobytes().decode() for s, e in zip(starts[at], ends[at], strict=True)])
            self._store(hashes[at], np.concatenate([np.asarray(x, np.int32) for x in found]), np.array([len(x) for x in found]))

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a block, and the n + 1 offsets of its rows in them."""
        import pandas as pd

        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        starts = unit_starts(data, offsets)
        ends = np.append(starts[1:], len(data))
        codes, hashes = pd.factorize(span_hashes(data, starts, ends))
        if len(self.slots) > self.limit:
            self._forget()
        new = np.array([h not in self.slots for h in hashes.tolist()], bool)
        if new.any():
            first = np.zeros(len(hashes), np.int64)
            first[codes[::-1]] = np.arange(len(codes))[::-1]
            self._learn(data, hashes[new], starts[first[new]], ends[first[new]])
        slots = np.fromiter(map(self.slots.__getitem__, hashes.tolist()), np.int64, len(hashes))[codes]
        lengths = self.lengths[slots]
        before = np.append(0, np.cumsum(lengths))
        return gather(self.ids, self.starts[slots], lengths), before[np.searchsorted(starts, offsets)]
