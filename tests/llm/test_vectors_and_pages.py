"""Vector search, URL filter and archives against brute force on small built rows; all made up for the tests."""

from __future__ import annotations

import hashlib

import numpy as np

from bagtrail.llm import neighbours, urls, warc
from bagtrail.llm.common import run_dir


def test_neighbours_reach_the_recall_and_skip_unusable_vectors(spark):
    rng = np.random.default_rng(1)
    v = (rng.normal(size=(20, 8))[rng.integers(0, 20, 1500)] + 0.2 * rng.normal(size=(1500, 8))).astype("float32")
    rows = [(k, x.tolist()) for k, x in enumerate(v)]
    odd = [(5000, None), (5100, [0.0] * 8), (5200, [float("nan")] * 8), (5300, [None] * 8), (5400, [float("inf")] * 8), (5500, [])]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>")
    found = neighbours.nearest(table, table.where("vec_id % 100 = 0")).toPandas()
    hits = 0
    for q in range(0, 1500, 100):
        d = np.sqrt(((v.astype(float) - v[q].astype(float)) ** 2).sum(1))
        d[q] = np.inf
        mine = found[found.query_id == q].sort_values("rank")
        assert len(mine) == 10 and np.allclose(mine.score, d[mine.vec_id], rtol=1e-12) and mine.score.is_monotonic_increasing
        hits += len(set(mine.vec_id) & set(np.argsort(d)[:10]))
    assert hits >= 0.9 * 150 and found.vec_id.max() < 1500 and found.query_id.max() < 1500
    assert neighbours.nearest(table.limit(0), table).count() == 0
    few = table.where("vec_id < 3")
    assert neighbours.nearest(few, few).count() == 6


def test_queries_that_visit_most_cells_find_few_rows_more(spark):
    """Vectors without clusters: what leaves the index stays in proportion to the queries."""
    v = np.random.default_rng(2).normal(size=(6000, 16))
    table = spark.createDataFrame([(k, x.tolist()) for k, x in enumerate(v)], "vec_id long, embedding array<double>")
    found = neighbours.found_in_blocks(table, table.where("vec_id % 100 = 0"), 10, "vec_id", "embedding", 0.95)
    rows = found.toPandas()
    assert 600 <= len(rows) <= 60 * 10 * neighbours.BLOCKS and not rows.duplicated(["query_id", "vec_id"]).any()


def test_ties_and_copies_go_to_the_smaller_id():
    v = np.array([[1.0, 1.0]] * 50 + [[3.0, 4.0], [1e200, 0.0]])
    got = list(neighbours.closest(np.arange(52)[::-1], v, np.array([51, 99]), v[[0, 51]], 3))
    assert got[0].vec_id.tolist() == [2, 3, 4] and got[0].score.tolist() == [0.0] * 3
    assert got[1].vec_id.tolist()[0] == 0 and got[1].score[0] == 0


PAGES = [(1, "https://A.Example.NET/en/1?x", "block"), (2, "http://example.com/de/#t", "block"), (3, "http://x.org/fr/2", "allow"),
         (4, None, "allow"), (5, "no scheme/de/", "allow"), (6, "http://net", "allow"), (7, "http://b.net/q", "block"),
         (8, "http://notexample.com/de/1", "allow"), (9, "http://h?a/b", "allow")]


def test_labels_from_elsewhere_block_unlabelled_urls_by_template(spark):
    pages = [(k, f"http://shop.test/{'casino' if k % 2 else 'tools'}/{k}") for k in range(400)]
    table = spark.createDataFrame([*pages, (None, None)], "page_id long, url string")
    known = spark.createDataFrame([(k, k % 2) for k in range(200)] + [(1, 1)], "page_id long, blocked int")
    got = {r.page_id: r.verdict for r in urls.judge_urls(table, labels=known).collect()}
    assert got == {k: "block" if k % 2 else "allow" for k, _ in pages} | {None: "allow"}
    assert urls.judge_urls(table.limit(0), labels=known).count() == 0
    assert {r.verdict for r in urls.judge_urls(table.limit(400)).collect()} == {"allow"}


def test_url_rules_and_templates(spark):
    got = {r.page_id: r for r in urls.judge_urls(spark.createDataFrame([p[:2] for p in PAGES], "page_id long, url string")).collect()}
    want = {k: v for k, _, v in PAGES} | {1: "allow"}
    assert {k: r.verdict for k, r in got.items()} == want
    assert (got[1].host, got[1].path, got[1].rule) == ("a.example.net", "/en/1", "example.net/en/")
    assert (got[4].host, got[5].path, got[9].host, got[9].path) == ("", "", "h", "")


def test_pure_templates_block_their_unlabelled_urls(spark):
    rules = tuple((f"site.com/ads/{k}", "block") for k in range(1, 8)) + tuple((f"site.com/news/{k}", "allow") for k in range(1, 8))
    rows = [(k, f"http://site.com/{'ads' if k % 2 else 'news'}/{k * 7919 % 100000:05d}") for k in range(2000)]
    rows += [(5000 + k, f"http://site.com/{'ads' if k % 2 else 'news'}/{1 + k % 7}{k:04d}") for k in range(2000)]
    got = urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules=rules).where("rule IS NULL")
    assert {(r.path.split("/")[1], r.verdict) for r in got.collect()} == {("ads", "block"), ("news", "allow")}


def test_archives_give_back_every_page(spark):
    long = "payload \r\n\r\n é " * 200
    rows = [(1, "http://a.com/1", long), (2, "http://a.com/2", long), (3, "http://b.com/\r\nX: y", long), (4, "http://a.com/1", "short"),
            (5, None, "short"), (6, "http://c.org", None), (7, "http://c.org", "")]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, digest string")
    folder = run_dir(spark, "warc-test")
    directory = warc.write_archives(pages, folder)
    got = {r.page_id: r for r in warc.read_captures(directory, folder).collect()}
    assert sorted(got) == [r[0] for r in rows]
    for k, _, html in rows:
        data = (html or "").encode()
        assert (got[k].payload_bytes, got[k].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert got[k].refers_to == (3 if k in (1, 2) else None) and got[k].record_type == ("revisit" if k in (1, 2) else "response")
        assert got[k].payload is None if k in (1, 2) else bytes(got[k].payload) == data
    assert sorted(r.page_id for r in warc.read_captures(directory, folder, ["http://a.com/1", "http://none"]).collect()) == [1, 4]
    odd = spark.createDataFrame([(1, None, long), (1, None, long), (2, None, long), (2, None, long), (None, None, long),
                                 (None, None, "short"), (1, "http://a.com", "short")], "page_id long, url string, html string")
    got = warc.read_captures(warc.write_archives(odd, run_dir(spark, "warc-test")), folder).collect()
    assert sorted((r.page_id or 0, r.refers_to or 0, r.payload_bytes < 1000) for r in got) == [
        (0, 0, True), (0, 2, False), (1, 0, True), (1, 2, False), (1, 2, False), (2, 0, False), (2, 0, False)]
    assert warc.read_captures(warc.write_archives(pages.limit(0), run_dir(spark, "warc-test")), folder).count() == 0
