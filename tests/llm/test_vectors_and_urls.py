"""Vector searches against brute force, and url verdicts on hand-made urls."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ebbtide.llm.exact_search import top_products
from ebbtide.llm.tree_search import nearest_neighbours
from ebbtide.llm.url_templates import Rule, judge_urls
from ebbtide.llm.vectors import usable


def brute_force(rows, asked, k):
    scores = {q: sorted((-float(np.dot(rows[q], v)), i) for i, v in rows.items() if i != q)[:k] for q in asked}
    return {q: [(i, -s) for s, i in found] for q, found in scores.items()}


def answers(df):
    found = {}
    for r in df.orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(found[r.query_id])
    return found


@pytest.mark.parametrize("n", [700, 4, 1])
def test_threshold_search_equals_brute_force_with_ties(spark, n):
    rng = np.random.default_rng(2)
    rows = {i: rng.integers(-3, 4, 6) for i in range(n)} | {0: np.zeros(6, int)}
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in rows.items()], "vec_id long, embedding array<long>")
    found = answers(top_products(vectors, F.col("vec_id") % 50 == 0, k=7))
    assert found == {q: x for q, x in brute_force(rows, range(0, n, 50), 7).items() if x}


def test_tree_search_recall_and_repeated_vectors(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 16))
    rows = {i: centres[i % 40] + 0.3 * rng.normal(size=16) for i in range(3000)} | {i: centres[0] for i in range(3000, 3400)}
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in rows.items()], "vec_id long, embedding array<double>")
    found, wanted = answers(nearest_neighbours(vectors, F.col("vec_id") % 100 == 0, k=10)), brute_force(rows, range(0, 3400, 100), 10)
    assert all(len(found[q]) == 10 for q in wanted)
    assert np.mean([len({i for i, _ in found[q]} & {i for i, _ in x}) / 10 for q, x in wanted.items()]) >= 0.9
    assert all(abs(s - np.dot(rows[q], rows[i])) < 1e-9 for q, x in found.items() for i, s in x)


def test_unusable_vectors_take_no_part(spark):
    rows = [(1, [1.0, 2.0]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]), (6, [1.0]), (7, []), (8, [0.0, 0.0])]
    vectors = usable(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert {r.vec_id for r in vectors.collect()} == {1, 8}
    assert nearest_neighbours(vectors.limit(0), F.lit(True), k=3).count() == 0
    assert top_products(vectors.limit(0), F.lit(True), k=3).count() == 0


RULES = [Rule("allow", "org", "/"), Rule("block", "shop.org", "/sale/"), Rule("block", "shop.org", "/sale/old"), Rule("allow", "shop.org", "/sale/old/1")]


def test_longest_rule_decides(spark):
    urls = ["https://Shop.ORG/sale/x?q=/a", "http://a.shop.org/sale/old/12#f", "http://a.shop.org/sale/old/2", "http://workshop.org/sale/1", "http://x.com", None, "no scheme", "ftp://h?x://y/z"]
    rows = {r.page_id: r for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), RULES).collect()}
    assert [(rows[i].host, rows[i].path, rows[i].rule, rows[i].verdict) for i in range(8)] == [
        ("shop.org", "/sale/x", "shop.org/sale/", "block"), ("a.shop.org", "/sale/old/12", "shop.org/sale/old/1", "allow"), ("a.shop.org", "/sale/old/2", "shop.org/sale/old", "block"),
        ("workshop.org", "/sale/1", "org/", "allow"), ("x.com", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("h", "", None, "allow"),
    ]


def test_templates_spread_verdicts_to_similar_urls(spark):
    """Rules block nearly all numbered offers of a host, so its other numbered offers are blocked and its articles aren't."""
    rules = [Rule("block", "x.com", f"/offer/{d}") for d in range(1, 9)] + [Rule("allow", "x.com", "/news/1")]
    urls = [f"http://x.com/{kind}/{n}" for kind in ("offer", "news") for n in range(100, 1000, 7)]
    rows = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    assert {r.template for r in rows} == {"/offer/*", "/news/*"}
    assert {r.verdict for r in rows if r.rule is None and "/offer/" in r.path} == {"block"}
    assert {r.verdict for r in rows if "/news/" in r.path} == {"allow"}


def test_hosts_without_labels_follow_the_same_template_elsewhere(spark):
    """Two small hosts have no rule; one kind of their pages is blocked wherever a rule decides, the other isn't."""
    rules = [Rule("block", "a.com", "/promo/"), Rule("block", "b.com", "/promo/"), Rule("allow", "a.com", "/text/")]
    urls = [f"http://{host}/{kind}/{n}{end}" for kind in ("promo", "text") for host, count in (("a.com", 30), ("b.com", 4), ("c.com", 2), ("d.com", 1)) for n in range(count) for end in ("", "/")[: 1 + n % 2]]
    rows = judge_urls(spark.createDataFrame([*enumerate(urls), (0, urls[0])], "page_id long, url string"), rules).collect()
    assert len(rows) == len(urls) + 1
    assert {(r.template, r.verdict) for r in rows if r.host in ("c.com", "d.com")} == {("/promo/*", "block"), ("/text/*", "allow")}


def test_no_urls_no_verdicts(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), RULES).count() == 0
