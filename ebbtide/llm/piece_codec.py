"""Encoding text as sentence pieces that keep their place in the original bytes, and decoding them.

A model's compiled character map says how text is normalised: at each position the longest
prefix in the map is replaced. Recording where each replacement came from projects every
piece back to a span of the original text, whatever normalisation did to it.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.llm.textblocks import UnitEncoder, blocks

SPACE = "▁".encode()


class CharacterMap:
    """A compiled map of replacements: a double-array trie over UTF-8 prefixes, then the replacement strings."""

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.trie = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else []
        self.strings = compiled[4 + size :]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest prefix of ``text[at:]`` in the map, if any."""
        if not self.trie:
            return None
        found, node = None, self._step(0)
        for i in range(at, len(text)):
            node ^= text[i]
            unit = self.trie[node] if node < len(self.trie) else 0
            if unit & 0x800000FF != text[i]:
                break
            node ^= self._offset(unit)
            if unit >> 8 & 1:
                found = i + 1 - at, self.trie[node] & 0x7FFFFFFF
        if not found:
            return None
        return found[0], self.strings[found[1] : self.strings.index(0, found[1])]

    def _step(self, node: int) -> int:
        return node ^ self._offset(self.trie[node])

    @staticmethod
    def _offset(unit: int) -> int:
        return unit >> 10 << ((unit & 1 << 9) >> 6)

    def normalise(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised text, and for each of its bytes (and its end) the original byte that it came from."""
        if not self.trie:
            return text, np.arange(len(text) + 1)
        out, origin, at = bytearray(), [], 0
        while at < len(text):
            size = next(n for n, low in ((1, 0), (2, 0xC0), (3, 0xE0), (4, 0xF0)) if text[at] < (0x80, 0xE0, 0xF0, 0x100)[n - 1] and text[at] >= low)
            length, new = self.longest(text, at) or (size, text[at : at + size])
            out += new
            origin += [at] * len(new)
            at += length
        return bytes(out), np.array([*origin, at])


class PieceCodec:
    """Encodes exactly as the model's own library does, and adds where each piece ends in the original bytes.

    The model must keep white space, start every text with a space and fall back to bytes.
    """

    def __init__(self, model: bytes):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        spec = sentencepiece_model_pb2.ModelProto()
        spec.ParseFromString(model)
        norm = spec.normalizer_spec
        if norm.remove_extra_whitespaces or not (norm.add_dummy_prefix and spec.trainer_spec.byte_fallback):
            raise ValueError("the model must keep white space, start texts with a space and fall back to bytes")
        if any("▁" in p.piece.lstrip("▁") for p in spec.pieces):
            raise ValueError("a piece of the model holds a space behind another character")
        self.map = CharacterMap(norm.precompiled_charsmap)
        norm.precompiled_charsmap = b""
        library = sentencepiece.SentencePieceProcessor(model_proto=spec.SerializeToString())
        self.piece_bytes = [bytes([int(p.piece[3:5], 16)]) if p.type == p.BYTE else p.piece.replace("▁", " ").encode() for p in spec.pieces]
        self.sizes = np.array([len(x) for x in self.piece_bytes], np.int64)
        space = [library.piece_to_id("▁")]
        # The library puts a space before each text but an empty one, which here is the unit's own first one.
        self.units = UnitEncoder(lambda texts: [ids or space for ids in library.encode([x[1:] for x in texts], num_threads=1)], self.sizes)

    def normalise(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The text as the model sees it, and the original byte behind each of its bytes and its end.

        The mark that stands for a space in pieces counts as a space where a text spells it out.
        """
        text, origin = self.map.normalise(text)
        if SPACE in text:
            marks = np.array([m.start() for m in re.finditer(SPACE, text)])
            keep = np.ones(len(origin), bool)
            keep[marks + 1] = keep[marks + 2] = False
            text, origin = text.replace(SPACE, b" "), origin[keep]
        return text, origin

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of a block of texts, each piece's end in its own original text, and the texts' offsets in both."""
        origins = None
        if self.map.trie or SPACE in data.tobytes():
            found = [self.normalise(data[a:b].tobytes()) for a, b in pairwise(offsets.tolist())]
            origins = [x[1] for x in found]
            data = np.frombuffer(b"".join(x[0] for x in found), np.uint8)
            offsets = np.cumsum([0, *(len(x[0]) for x in found)])
        filled = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][filled], 0x20)
        offsets = offsets + np.append(0, np.cumsum(filled))
        ids, at = self.units(data, offsets)
        ends = np.cumsum(self.sizes[ids]) - np.repeat(offsets[:-1] + 1, np.diff(at))
        if origins:
            ends = np.concatenate([o[ends[a:b]] for o, a, b in zip(origins, at[:-1], at[1:], strict=True)])
        return ids, ends, at


@lru_cache(maxsize=2)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


@lru_cache(maxsize=2)
def _library(model: bytes):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=model)


def _shared(df: DataFrame, model_path: str):
    with open(model_path, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """doc_id, ids and ends of every text: piece i covers bytes ends[i - 1] (or 0) to ends[i] of the original UTF-8.

    A null or empty text has no ids. Repeated doc_ids each keep their row; other columns are ignored.
    """
    model = _shared(docs, model_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model.value)
        for batch in batches:
            for row, end, data, offsets in blocks(batch.column(1)):
                ids, ends, at = codec.encode(data, offsets)
                at = pa.array(at, pa.int32())
                lists = [pa.ListArray.from_arrays(at, pa.array(x, pa.int32())) for x in (ids, ends)]
                yield pa.record_batch([batch.column(0).slice(row, end - row), *lists], names=["doc_id", "ids", "ends"])

    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>, ends array<int>")


def decode_pieces(ids: Column, model_path: str) -> Column:
    """The text that a column of id lists stands for; null stays null."""
    with open(model_path, "rb") as file:
        model = SparkSession.active().sparkContext.broadcast(file.read())

    @F.pandas_udf("string")
    def decode(lists: pd.Series) -> pd.Series:
        library = _library(model.value)
        return lists.map(lambda x: None if x is None else library.decode(x.tolist()))

    return decode(ids)
