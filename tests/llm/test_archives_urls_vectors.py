import hashlib

import numpy as np

from matchform.llm.neighbours import nearest
from matchform.llm.url_filter import Cascade, judge_urls
from matchform.llm.warc import read_archives, write_archives


def test_pages_come_back_from_archives_at_any_split(spark):
    same = "<p>" + "same " * 40
    # Made-up pages; one holds the marks that a reader looks for.
    html = {1: None, 2: "", 3: "short", 4: "short", 5: same, 6: same, 7: same, 8: "\x1f\x8b\x08 WARC/1.1\r\n\r\n" * 20,
            9: "é" * 70_000}
    pages = spark.createDataFrame([(i, f"http://a b/{i}" if i != 3 else None, h) for i, h in html.items()],
                                  "page_id long, url string, html string").repartition(3)
    archives = write_archives(pages)
    for split in (97, 16_000_000):
        rows = {r.page_id: r for r in read_archives(archives, split).collect()}
        assert rows.keys() == html.keys()
        for i, r in rows.items():
            payload = (html[i] or "").encode()
            assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
            assert (r.record_type, r.refers_to) == (("revisit", 5) if i in (6, 7) else ("response", None))
    assert rows[3].url is None and rows[4].url == "http://a%20b/4"
    assert read_archives(write_archives(pages.limit(0))).count() == 0


def test_longest_fitting_rule_decides(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("x.com", "/a", "block"), ("www.x.com", "/a/", "allow"),
                                   ("dup.org", "/", "allow"), ("dup.org", "/", "block"), (None, "/", "block")],
                                  "host string, path string, action string")
    urls = {"http://X.com/a?q=/b": ("x.com/a", "block"), "https://www.x.com/a/b": ("www.x.com/a/", "allow"),
            "http://yx.com/a": ("com/", "allow"), "http://x.com": (None, "allow"), "no scheme": (None, "allow"),
            "http://sub.dup.org/#/": ("dup.org/", "block"), None: (None, "allow")}
    pages = spark.createDataFrame([(u, "old") for u in urls], "url string, verdict string")
    assert {r.url: (r.rule, r.verdict) for r in judge_urls(pages, rules).collect()} == urls
    assert {r.verdict for r in judge_urls(pages, rules.limit(0), default="block").collect()} == {"block"}


def test_cascade_is_exact_over_its_universe(spark):
    keys = spark.range(60_000).selectExpr("concat('k', id) key", "id % 7 = 0 listed")
    cascade = Cascade.build(keys.where("listed").select("key"), keys.select("key"))
    assert len(cascade.levels) > 1
    assert keys.where(cascade.contains(keys.key) != keys.listed).count() == 0


def test_neighbours_are_those_of_a_full_search(spark):
    rng = np.random.default_rng(2)
    x = rng.standard_normal((3000, 24)).astype("f4")
    x[500:560] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [
        (9001, None), (9002, [0.0] * 24), (9003, [float("nan")] * 24), (9004, [None] * 24), (9005, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest(vectors, vectors.where("vec_id % 20 = 0 or vec_id > 9000"), k=10).toPandas()
    assert sorted(found["rank"].unique()) == list(range(1, 11)) and set(found.query_id) == set(range(0, 3000, 20))
    exact, hits = x.astype("f8"), 0
    for q, rows in found.groupby("query_id"):
        score = exact @ exact[q]
        score[q] = -np.inf
        hits += len(set(rows.vec_id) & set(np.lexsort((np.arange(3000), -score.round(9)))[:10]))
        np.testing.assert_allclose(rows.score, score[rows.vec_id], rtol=1e-12)
    assert hits >= 0.9 * len(found)
    assert found[found.query_id == 0].vec_id.tolist() == list(range(500, 510))
    again = vectors.where("vec_id = 20")
    assert nearest(vectors, again.union(again), k=10).select("vec_id").distinct().count() == 10
    assert nearest(vectors.limit(0), vectors).count() == 0
