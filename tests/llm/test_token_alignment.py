"""Alignment of two tokenizers against the libraries and a plain count of all overlapping pairs."""

import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from ebbtide.llm import token_alignment
from ebbtide.llm.token_alignment import align_tokenizers

TEXTS = ["The quick brown fox.", "", None, "  two  spaces \n\n\ttab ", "naïve café – 日本語 テスト 🙂 x", "▁mark x", "a<|endoftext|> b <s>", " ", "unbelievable " * 300, "The quick brown fox.", "quick foxes, unbelievably", "\u0000 nul"]


def token_bytes():
    """The byte behind each character of a byte-level vocabulary: visible ones stand for themselves, others follow from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    table = {chr(b): b for b in shown}
    return table | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}


def expected(texts, folder):
    a_side, b_side = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    a_side.encode_special_tokens = True
    letters, found = token_bytes(), []
    for text in texts:
        a = b = []
        if text:
            a, b = a_side.encode(f" {text}", add_special_tokens=False).ids, b_side.encode(text)
        a_bytes = [bytes(letters[c] for c in a_side.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(b_side.id_to_piece(i)[3:5], 16)]) if b_side.is_byte(i) else b_side.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if text and not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
            a, b, a_bytes, b_bytes = [], [], [], []
        a_ends, b_ends = ([sum(map(len, x[: i + 1])) for i in range(len(x))] for x in (a_bytes, b_bytes))
        links = [(x, y) for x, e, s in zip(a, a_ends, map(len, a_bytes)) for y, f, t in zip(b, b_ends, map(len, b_bytes)) if e - s < f and f - t < e]
        groups, at = [], 0
        for end in sorted(set(a_ends) & set(b_ends)):
            groups.append("|".join(",".join(str(x) for x, e in zip(ids, ends) if at < e <= end) for ids, ends in ((a, a_ends), (b, b_ends))))
            at = end
        found.append((len(a), len(b), groups, links))
    counts = Counter(x for *_, links in found for x in links)
    highest = {}
    for (_, y), n in counts.items():
        highest[y] = max(n, highest.get(y, 0))
    return [(n_a, n_b, len(groups), len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links), ";".join(groups)) for n_a, n_b, groups, links in found]


@pytest.mark.parametrize("section_bytes", [1, 16 << 20])
def test_equals_a_plain_count(spark, monkeypatch, section_bytes):
    monkeypatch.setattr(token_alignment, "SECTION_BYTES", section_bytes)
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a int").repartition(3)
    rows = align_tokenizers(docs, f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model").collect()
    assert [tuple(r)[1:] for r in sorted(rows)] == expected(TEXTS, folder)
    assert align_tokenizers(docs.limit(0), f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model").count() == 0
