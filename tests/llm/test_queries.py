"""Each job over small tables against plain Python: nulls, empty texts, ties, equal texts and a repeated row.

Texts, credentials and urls are made up for the tests.
"""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from ebbtide.llm import queries

WORDS = {
    "en": "the river runs under old stone bridges while people walk home from work and talk about rain".split(),
    "de": "der alte Fluss fließt unter steinernen Brücken während Leute nach Hause gehen und über Regen sprechen".split(),
}


def made_up_documents():
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choice(WORDS[lang]) for _ in range(rng.randint(30, 90))), lang) for i in range(1, 61) for lang in [("en", "de")[i % 2]]]
    for i, source in enumerate((3, 3, 10, 10, 10), 100):
        words = rows[source][1].split()
        words[i % 7] = "Changed"
        rows.append((i, " ".join(words[: len(words) - i % 3]), None))
    odd = [None, "", " \t\n", "Two words", "two  WORDS", 'password = "hunter2hunter2" AKIA' + "Q7" * 10, "key " + "0123456789abcdef" * 2 + " token:abc api_key=Zz9/Zz9+xx", "word " * 5000, "é▁ x 🙂"]
    rows += [(200 + i, text, None) for i, text in enumerate(odd)]
    return [*rows, rows[7]]


DOCS = made_up_documents()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    spark.createDataFrame(DOCS, "doc_id long, text string, lang string").repartition(3).write.parquet(f"{path}/documents.parquet")
    return str(path)


def rows_of(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def library(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_near_copy_components(spark, folder):
    sets = {}
    for i, text, _ in DOCS:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:  # long enough for the smallest id to reach everyone
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    group[a] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    assert len(set(group.values())) < len(group) - 3
    expected = sorted(((i, len(sets[i]), group[i]) for i, _, _ in DOCS), key=repr)
    assert rows_of(queries.near_copy_components(spark, folder), "doc_id", "n_shingles", "component_id") == expected


def test_piece_round_trip(spark, folder):
    model = sentencepiece.SentencePieceProcessor(model_file=library("piece_bpe_32k.model"))
    expected = []
    for i, text, _ in DOCS:
        ids = model.encode(text or "")
        expected.append((i, len(ids), sha(",".join(map(str, ids))), sha(model.decode(ids))))
    assert rows_of(queries.piece_round_trip(spark, folder), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == sorted(expected, key=repr)


def test_secret_spans(spark, folder):
    forms = {
        "assign": (r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", lambda m: len(m[2]) >= 6),
        "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
        "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
    }
    expected = []
    for i, text, _ in DOCS:
        found = [(m.start(), k, m.end(), kind) for k, (kind, (form, long)) in enumerate(forms.items()) for m in re.finditer(form, text or "") if long(m)]
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))
        expected.append((i, *(sum(f[3] == kind for f in found) for kind in forms), sha(listed)))
    assert sum(map(sum, (e[1:4] for e in expected))) >= 4
    assert rows_of(queries.secret_spans(spark, folder), "doc_id", "n_assign", "n_access", "n_hex", "base_sha256") == sorted(expected, key=repr)


def test_document_languages(spark, folder):
    rows = queries.document_languages(spark, folder).collect()
    lang = {i: known for i, _, known in DOCS}
    assert sorted(r.doc_id for r in rows) == sorted(i for i, _, _ in DOCS)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in rows)
    assert {r.doc_id for r in rows if r.lang_pred == "und"} == {200, 201, 202}
    assert all(r.lang_pred == lang[r.doc_id] for r in rows if r.held_out and lang[r.doc_id])


def test_packed_sequences(spark, folder):
    tokenizer, expected, sequences = Tokenizer.from_file(library("byte_bpe_50k.json")), [], {}
    for i, text, _ in DOCS:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        ends = range(len(ids) % 2048 or 2048, len(ids) + 1, 2048)
        for piece, end in enumerate(ends):
            start = ends[piece - 1] if piece else 0
            expected.append((i, piece, start, end - start, zlib.crc32(np.array(ids[start:end], "<u4").tobytes())))
    packed = queries.packed_sequences(spark, folder)
    assert rows_of(packed, "doc_id", "piece", "start", "length", "ids_crc32") == sorted(expected, key=repr)
    for r in packed.collect():
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert len(sequences) == -(-sum(e[3] for e in expected) // 2048)


def test_balanced_shards(spark, folder):
    shards, dealt = {}, queries.balanced_shards(spark, folder)
    raw = [(i, (text or "").encode()) for i, text, _ in DOCS]
    assert rows_of(dealt, "doc_id", "size", "text_crc32", "law", "grown_shard") == sorted(((i, len(b) + 8, zlib.crc32(b), "bytes", None) for i, b in raw), key=repr)
    for r in dealt.collect():
        shards.setdefault(r.shard, []).append(r.slot)
    assert set(shards) <= set(range(24)) and all(sorted(s) == list(range(len(s))) for s in shards.values())


@pytest.fixture(scope="module")
def vectors(spark, tmp_path_factory):
    rng = np.random.default_rng(8)
    rows = {i: rng.normal(size=8).astype("float32").tolist() for i in range(1200)} | {i: [0.5] * 8 for i in range(1200, 1230)}
    unusable = [(2000, None), (2100, [None] + [1.0] * 7), (2200, [float("nan")] * 8), (2300, [float("-inf")] * 8)]
    path = tmp_path_factory.mktemp("vectors")
    spark.createDataFrame([*rows.items(), *unusable], "vec_id long, embedding array<float>").write.parquet(f"{path}/embeddings.parquet")
    return str(path), rows


def nearest(rows, every, k):
    ids, matrix = np.array(list(rows)), np.array(list(rows.values()), float)
    for query in ids[ids % every == 0]:
        scores = matrix @ matrix[query]
        order = [j for j in np.lexsort((ids, -scores)) if j != query][:k]
        yield from ((int(query), rank, int(ids[j]), float(scores[j])) for rank, j in enumerate(order, 1))


def test_highest_products(spark, vectors):
    path, rows = vectors
    scaled = {i: np.floor(1024 * np.array(v, float)) for i, v in rows.items()}
    assert rows_of(queries.highest_products(spark, path), "query_id", "rank", "vec_id", "score") == sorted(((q, r, i, int(s)) for q, r, i, s in nearest(scaled, 100, 10)), key=repr)


def test_similar_vectors(spark, vectors):
    path, rows = vectors
    found = queries.similar_vectors(spark, path).collect()
    wanted = {(q, i) for q, _, i, _ in nearest(rows, 20, 20)}
    assert len(found) == len(wanted) and len(wanted & {(r.query_id, r.vec_id) for r in found}) >= 0.9 * len(wanted)
    assert all(abs(r.score - np.dot(rows[r.query_id], rows[r.vec_id])) < 1e-9 for r in found)


def test_url_verdicts(spark, tmp_path):
    wanted = {
        "https://Blog.Example.ORG/es/7?x=1": ("blog.example.org", "/es/7", "example.org/es/", "block"), "http://example.org/en/17.html#top": ("example.org", "/en/17.html", "example.org/en/1", "block"),
        "http://example.org/en/7": ("example.org", "/en/7", "org/", "allow"), "http://a.com/fr/": ("a.com", "/fr/", "com/fr/", "allow"), "http://a.com/de/x": ("a.com", "/de/x", "com/de/", "block"),
        "http://a.com/de": ("a.com", "/de", None, "allow"), "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    spark.createDataFrame(list(enumerate(wanted)), "page_id long, url string").write.parquet(str(tmp_path / "pages.parquet"))
    assert rows_of(queries.url_verdicts(spark, str(tmp_path)), "page_id", "host", "path", "rule", "verdict") == [(i, *row) for i, row in enumerate(wanted.values())]
