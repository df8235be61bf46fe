"""URL rules, main text and nearest neighbours, against plain versions and brute force."""

from __future__ import annotations

import re
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from shelterlens.llm import main_text, neighbours, url_filter

URLS = ["https://a.example.org/es/1", "https://example.org/en/12?x=1", "http://EXAMPLE.org/en/2", "https://b.com/fr/9#top",
        "https://b.com/de/", "https://b.com/de", "https://xcom/fr/", "https://example.org", "https://notexample.org/es/",
        "mailto:x", "", None, "https://example.org:80/es/", "a://b://example.org/es/", "https://com/fr/", "https:///fr/"]


def _verdict(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fits = [(len(rule), rule, verdict) for verdict, rule in url_filter.PAGE_RULES for h, p in [rule.split("/", 1)]
            if (host == h or host.endswith("." + h)) and path.startswith("/" + p)]
    best = max(fits, default=(0, None, "allow"))
    return host, path, best[1], best[2]


def test_url_verdicts(spark):
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(URLS + URLS[:2])], "page_id long, url string, host string")
    rules = url_filter.rule_table(spark, url_filter.PAGE_RULES)
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert got == {i: _verdict(u) for i, u in enumerate(URLS + URLS[:2])}
    assert url_filter.judge_urls(pages, rules.limit(0)).where("verdict = 'allow'").count() == len(got)
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_main_text(spark):
    page = """<html><head><title>T</title><script>var t = "</p>";</script></head><body class="has-sidebar">
    <header><h1>Site</h1></header><nav><a href=x>Home</a></nav><div id="cookie-notice"><p>We use cookies here.</p></div>
    <article><h1>Head &amp; line</h1><p>One <b>bold</b>word
    &lt;tag&gt;.<br>Two</p><p>Ok.</p><aside>See also</aside><div class="comments"><p>First!</p></div>
    <p>Last <a href="x>y">link</a></p></article><form><label>Mail</label></form><footer>(c)</footer></body></html>"""
    plain = "<ul><li><a>Home</a><li><a>News</a></ul><p>" + "many words here " * 12 + "</p><p><a>next</a></p>"
    rows = [(1, page), (2, plain), (3, None), (4, ""), (5, "<p>open <b"), (6, "<<>>" * 1000)]
    got = {r.page_id: r for r in main_text.extract(spark.createDataFrame(rows, "page_id long, html string")).collect()}
    assert got[1].text == "Head & line\n\nOne boldword <tag>. Two\n\nOk.\n\nLast link"
    assert got[2].text == ("many words here " * 12).strip()
    assert got[3].text == got[4].text == "" and len(got) == 6
    assert all(r.n_chars == len(r.text) for r in got.values())


def test_neighbours_reach_nine_tenths_of_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(600, 24)) * rng.uniform(0.5, 1.5, (600, 1))
    vectors[1::50] = vectors[1]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1020, [0.0] * 24), (1040, [float("nan")] + [1.0] * 23), (1060, [None] + [1.0] * 23), (1080, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest(df, F.col("vec_id") % 20 == 0).collect()
    hits = 0
    for q in range(0, 600, 20):
        scores = (vectors * vectors[q]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(600), -scores)) if i != q][:20]
        mine = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == q)
        assert [r[0] for r in mine] == list(range(1, 21))
        assert all(score == scores[i] for _, i, score in mine)
        hits += len({i for _, i, _ in mine} & set(best))
    assert hits >= 0.9 * 20 * 30 and len(got) == 600
    assert neighbours.nearest(df.limit(0), F.lit(True)).count() == 0


def test_small_tables_give_all_their_vectors():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(15, 24))
    vectors[8:] -= 2 * vectors[:7]  # many point away from each other
    vectors[0] *= 1000  # and one is far longer than the rest
    rows = pd.DataFrame({"id": range(15), "vector": list(vectors)})
    found = neighbours.search(rows, rows)
    assert found.groupby("query_id")["vec_id"].nunique().tolist() == [14] * 15


def test_queries_visit_the_nearest_buckets():
    rng = np.random.default_rng(3)
    vectors, queries = rng.normal(size=(400, 6)), rng.normal(size=(7, 6))
    index, want = neighbours.Index(vectors), np.zeros((7, 400), bool)
    squares = (vectors ** 2).sum(axis=1)
    level = np.column_stack([vectors, np.sqrt(squares.max() - squares)]) / np.sqrt(squares.max())
    for direction, shift in zip(index.directions, index.shifts, strict=True):
        cells = np.floor(level @ direction + shift)
        for i, query in enumerate(queries):
            place = query / np.sqrt(query @ query) @ direction[:-1] + shift
            around = np.array(list(product(range(-2, 3), repeat=neighbours.HASHES))) + np.floor(place)
            far = (np.maximum(np.maximum(around - place, place - around - 1), 0) ** 2).sum(axis=1)
            for cell in around[np.argsort(far)[:9]]:
                want[i] |= (cells == cell).all(axis=1)
    assert 0 < want.mean() < 1 and (index.candidates(queries, probes=9) == want).all()


def test_a_shard_ranks_what_it_visits_by_exact_scores():
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(900, 24))
    vectors[:300] = [rng.permutation(vectors[0]) for _ in range(300)]  # their sums differ by rounding alone
    vectors[300:600] = vectors[300]
    ids = np.array([f"v{i // 2}" for i in range(900)], object)  # every id comes twice
    asks = np.r_[0:900:9]
    queries = vectors[asks]
    queries[::2] = 0.1
    found = neighbours.search(pd.DataFrame({"id": ids[asks], "vector": list(queries)}), pd.DataFrame({"id": ids, "vector": list(vectors)}))
    want = []
    for one, query, visited in zip(ids[asks], queries, neighbours.Index(vectors).candidates(queries), strict=True):
        rows = np.flatnonzero(visited & (ids != one))
        assert len(rows) >= 20
        scores = (vectors * query).sum(axis=1)
        want += [(one, ids[i], scores[i]) for i in sorted(rows, key=lambda i: (-scores[i], ids[i]))[:20]]
    assert list(found.itertuples(index=False, name=None)) == want
