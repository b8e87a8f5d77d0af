"""Sentence pieces and packed token sequences against the tokenizer libraries themselves."""

import os
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from ebbtide.llm.packing import match_large, pack, plan_packing, token_pieces
from ebbtide.llm.piece_codec import CharacterMap, decode_pieces, encode_pieces

TEXTS = [
    "The quick brown fox.", "", None, "  two  spaces \n\n\ttab ", "naïve café – 日本語 テスト 🙂 x", "▁mark ▁ x▁ y", "a<|endoftext|> b", "x\u00a0 \u3000  y", " ", "word " * 3000, "I'll we've  \r\n don't", "The quick brown fox.",
]


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string").repartition(3)


def test_pieces_equal_the_library(docs):
    path = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    encoded = encode_pieces(docs, path)
    rows = {r.doc_id: r for r in encoded.withColumn("text", decode_pieces(encoded.ids, path)).collect()}
    for i, text in enumerate(TEXTS):
        assert rows[i].ids == library.encode(text or "")
        assert rows[i].text == library.decode(library.encode(text or ""))


def test_piece_ends_cover_the_original_bytes(docs):
    path = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for row in encode_pieces(docs, path).collect():
        raw = (TEXTS[row.doc_id] or "").encode()
        assert (row.ends[-1] if row.ends else 0) == len(raw)
        for piece, a, b in zip(row.ids, [0, *row.ends], row.ends):
            shown = library.id_to_piece(piece).replace("▁", " ").encode()
            part = raw[a:b].replace("▁".encode(), b" ")
            assert part == shown or part == shown[1:] or library.is_byte(piece) and b - a == 1


def test_character_map_replaces_the_longest_prefix_and_keeps_its_origin():
    spec = sentencepiece.SentencePieceNormalizer(rule_name="nfkc") if hasattr(sentencepiece, "SentencePieceNormalizer") else None
    if spec is None:
        pytest.skip("the library has no ready-made character maps")
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    model.ParseFromString(spec.serialized_model_proto())
    table = CharacterMap(model.normalizer_spec.precompiled_charsmap)
    text = "ﬁn e\u0301 ① ｶﾞ x"
    normal, origin = table.normalise(text.encode())
    assert normal.decode() == "fin é 1 ガ x"
    assert len(origin) == len(normal) + 1 and origin[-1] == len(text.encode())
    assert origin[:3].tolist() == [0, 0, 3]


def test_token_pieces_equal_the_library(docs):
    library, capacity = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")), 64
    rows = {(r.doc_id, r.piece): r for r in token_pieces(docs, tokenizer_file("byte_bpe_50k.tiktoken"), capacity).collect()}
    for i, text in enumerate(TEXTS):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        start, end, piece = 0, len(ids) % capacity or capacity, 0
        while start < len(ids):
            row = rows.pop((i, piece))
            assert (row.start, row.length, row.ids_crc32) == (start, end - start, zlib.crc32(np.array(ids[start:end], "<u4").tobytes()))
            start, end, piece = end, end + capacity, piece + 1
    assert not rows


def test_packing_fills_sequences_without_gaps(spark):
    lengths = [10] * 7 + [6, 4, 4, 3, 3, 3, 2, 1, 1, 9, 7, 5, 5]
    pieces = spark.createDataFrame([(i, 0, 0, n, 0) for i, n in enumerate(lengths)], "doc_id long, piece int, start long, length long, ids_crc32 long")
    used = {}
    for row in pack(pieces, 10).collect():
        used.setdefault(row.sequence_id, []).append((row.offset, lengths[row.doc_id]))
    for parts in used.values():
        at = 0
        for offset, n in sorted(parts):
            assert offset == at
            at += n
        assert at <= 10
    assert len(used) == -(-sum(lengths) // 10)
    assert pack(pieces.limit(0), 10).count() == 0


def spread(plan, counts):
    """(sequence, offset, length) of every piece that the plan places."""
    for length, n in counts.items():
        rows = plan[plan[:, 0] == length].tolist()
        for (_, rank, first, each, offset), end in zip(rows, [*(r[1] for r in rows[1:]), n]):
            for step in range(end - rank):
                yield first + step // each, offset + step % each * length, length


@pytest.mark.parametrize("seed", range(20))
def test_plan_places_every_piece_once_without_gaps(seed):
    rng = np.random.default_rng(seed)
    counts = {int(n): int(rng.integers(1, 30)) for n in rng.integers(1, 101, 25)}
    sequences = {}
    for sequence, offset, length in spread(plan_packing(counts, 100), counts):
        sequences.setdefault(sequence, []).append((offset, length))
    assert sum(map(len, sequences.values())) == sum(counts.values())
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 100


def most_pairs(lengths, capacity):
    """By trying every partner of the first piece, and none."""
    if len(lengths) < 2:
        return 0
    first, rest = lengths[0], lengths[1:]
    return max(most_pairs(rest, capacity), *(1 + most_pairs(rest[:i] + rest[i + 1 :], capacity) if first + x <= capacity else 0 for i, x in enumerate(rest)))


@pytest.mark.parametrize("seed", range(20))
def test_large_pieces_form_as_many_pairs_as_possible(seed):
    lengths = np.random.default_rng(seed).integers(34, 75, 8).tolist()
    matched = match_large({n: lengths.count(n) for n in lengths}, 100)
    assert sorted(x for a, b, n in matched for x in [a, b] * n if x) == sorted(lengths)
    assert all(a + b <= 100 for a, b, _ in matched)
    assert sum(n for _, b, n in matched if b) == most_pairs(lengths, 100)
