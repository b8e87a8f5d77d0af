"""The prefix trie against a plain one of nested sequences."""

import hashlib

import pytest

from ebbtide.llm import prefix_trie as module
from ebbtide.llm.prefix_trie import digest_turns, prefix_trie

# Made-up chat turns for the test.
CONVERSATIONS = {
    1: [("user", "hi"), ("bot", "hello"), ("user", "bye")],
    2: [("user", "hi"), ("bot", "hello")],
    3: [("user", "hi"), ("bot", "hello"), ("user", "why?"), ("bot", "so")],
    4: [("user", "hi"), ("bot", "hello"), ("user", "bye")],
    5: [("us", "erhi")],
    6: [],
    7: [(None, None), ("user", "é" * 5000)],
    8: [("", ""), ("user", "é" * 5000), ("bot", "x")],
    10: [("user", "hi"), ("bot", "hello")],
}


def expected(conversations):
    nodes = {}
    for conv, turns in conversations.items():
        turns = [(role or "", text or "") for role, text in turns]
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(conv)
    full = {c: tuple((r or "", t or "") for r, t in turns) for c, turns in conversations.items()}
    rows = []
    for key, members in nodes.items():
        below = [k for k in nodes if k[: len(key)] == key]
        children = [k for k in below if len(k) == len(key) + 1]
        leaves = [k for k in below if not any(len(x) == len(k) + 1 and x[:-1] == k for x in nodes)]
        saved = sum((len(nodes[k]) - 1) * len(k[-1][1]) for k in below if k)
        ends = ",".join(str(c) for c in sorted(members) if full[c] == key)
        rows.append((min(members), len(key), min(nodes[key[:-1]]) if key else None, len(members), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=lambda r: r[:2])


@pytest.mark.parametrize("cells", [4, 1 << 27])
def test_equals_a_plain_trie(spark, monkeypatch, cells):
    """Also where the sketch is far too small to prove anything."""
    monkeypatch.setattr(module, "MOST_CELLS", max(cells, 32))
    rows = [(c, i, role, text) for c, turns in CONVERSATIONS.items() for i, (role, text) in enumerate(turns)] + [(6, None, None, None), (None, 1, "user", "lost")]
    rows += [(c, i, "user", f"turn {i}") for c in range(100, 130) for i in range(c % 7)] + [(c, None, None, None) for c in range(100, 130)]
    more = {c: [("user", f"turn {i}") for i in range(c % 7)] for c in range(100, 130)}
    turns = digest_turns(spark.createDataFrame(rows, "conv_id long, position int, role string, text string").repartition(4))
    found = sorted((tuple(r) for r in prefix_trie(turns).collect()), key=lambda r: r[:2])
    assert found == expected(CONVERSATIONS | more)
    assert prefix_trie(turns.limit(0)).count() == 0
