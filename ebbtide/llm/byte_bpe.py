"""A byte-level BPE vocabulary, loaded once in each Python process."""

from __future__ import annotations

import base64
from collections.abc import Callable
from functools import lru_cache

import numpy as np
from pyspark.sql import SparkSession

from ebbtide.llm.textblocks import UnitEncoder

# Contractions, words, numbers, other marks and white space, as byte-level BPE splits text.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


@lru_cache(maxsize=2)
def _encoder(ranks_file: bytes, marks: bool) -> UnitEncoder:
    import tiktoken

    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
    special = {END_OF_TEXT: len(ranks)}
    encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
    sizes = np.zeros(len(ranks) + 1, np.int64)
    for token, rank in ranks.items():
        sizes[rank] = len(token)
    sizes[-1] = len(END_OF_TEXT)
    if marks:
        return UnitEncoder(lambda texts: [encoding.encode(x, allowed_special="all") for x in texts], sizes)
    return UnitEncoder(lambda texts: [encoding.encode_ordinary(x) for x in texts], sizes)


def byte_bpe(spark: SparkSession, ranks_path: str, marks: bool = True) -> Callable[[], UnitEncoder]:
    """A function that gives tasks the encoder of a rank file, which the driver reads and broadcasts.

    The end-of-text mark takes the id after the last rank, also where a text spells it out;
    without ``marks`` such a text is ordinary.
    """
    with open(ranks_path, "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())
    return lambda: _encoder(ranks.value, marks)
