"""Padding-free packing: the plan against exhaustive search, and the rows against the tokenizer library."""

import itertools
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ebbtide.llm.slack_packing import fullest, pack_tightly, plan_sequences

TEXTS = ["The quick brown fox.", "", None, "word " * 700, "a<|endoftext|> b", "naïve café – 日本語 🙂", "The quick brown fox.", "one two three " * 40, " ", "x" * 3000]


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(1, 12), st.integers(1, 3), max_size=4), st.integers(1, 30))
def test_fullest_is_the_best_of_all_choices(counts, room):
    sums = [sum(n * k for n, k in zip(counts, chosen)) for chosen in itertools.product(*(range(k + 1) for k in counts.values()))]
    chosen = fullest(Counter(counts), room)
    assert all(k <= counts[n] for n, k in chosen.items())
    assert sum(n * k for n, k in chosen.items()) == max(s for s in sums if s <= room)


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(1, 63), st.integers(1, 40), max_size=20))
def test_plan_leaves_no_padding(counts):
    plan, filled = plan_sequences(counts, 64).tolist(), defaultdict(list)
    for whole, n in counts.items():
        for rank in range(n):
            start = 0
            while start < whole:
                _, _, first, size, sequence, each, offset, taken = max(p for p in plan if p[:2] == [whole, start] and p[2] <= rank)
                step = rank - first + taken
                filled[sequence + step // each].append((offset + step % each * size, size))
                start += size
            assert start == whole
    for sequence, parts in filled.items():
        ends = [a + n for a, n in sorted(parts)]
        assert [a for a, _ in sorted(parts)] == [0, *ends[:-1]]
        assert ends[-1] == 64 or ends[-1] & (ends[-1] - 1) == 0 and sequence > max(filled) - 6


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.mark.parametrize("capacity", [16, 1024])
def test_pieces_hold_every_id_once_and_fill_their_sequences(spark, folder, capacity):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, length int").repartition(3)
    library = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    ids = {i: [*library.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(TEXTS)}
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in pack_tightly(docs, f"{folder}/byte_bpe_50k.tiktoken", capacity).collect():
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4").tobytes())
        assert r.doc_tokens == len(ids[r.doc_id])
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.start, r.length))
    for parts, total in [*((p, None) for p in sequences.values()), *((pieces[i], len(x)) for i, x in ids.items())]:
        at = 0
        for start, length in sorted(parts):
            assert start == at
            at += length
        assert at == total if total else at == capacity or at & (at - 1) == 0
    assert sum(sum(n for _, n in p) < capacity for p in sequences.values()) <= capacity.bit_length()


def test_an_empty_table_gives_no_pieces(spark, folder):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_tightly(docs, f"{folder}/byte_bpe_50k.tiktoken", 1024).count() == 0
