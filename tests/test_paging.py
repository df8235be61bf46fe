"""Keyset paging: pages concatenate to the ordered collection, forwards and backwards."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shelterlens.operators import paging as P


def _docs(spark, n: int, collection: str = "dog"):
    # made-up documents with tied happen days
    rows = [(collection, 1000 + i, dt.date(2023, 5, 1) + dt.timedelta(days=i // 3)) for i in range(n)]
    return spark.createDataFrame(rows, "collection string, desertionNo long, happenDt date")


def _ordered(df):
    return [(r.desertionNo, r.happenDt) for r in df.orderBy(F.desc("happenDt"), F.desc("desertionNo")).collect()]


def _walk_forward(docs):
    pages, cursor = [], None
    while True:
        page = (P.page_after(docs, cursor) if cursor is not None else
                P.page_after(docs, F.struct(F.lit(dt.date(9999, 1, 1)).alias("happenDt"),
                                            F.lit(0).cast("long").alias("desertionNo")))).collect()
        if not page:
            return pages
        assert [r.position for r in page] == list(range(1, len(page) + 1))
        pages.append([(r.desertionNo, r.happenDt) for r in page])
        last = page[-1]
        cursor = F.struct(F.lit(last.happenDt).alias("happenDt"), F.lit(last.desertionNo).alias("desertionNo"))


def test_forward_pages_concatenate(spark):
    for n, sizes in ((23, [10, 10, 3]), (20, [10, 10]), (0, [])):
        docs = _docs(spark, n)
        pages = _walk_forward(docs)
        assert [len(p) for p in pages] == sizes
        assert [x for p in pages for x in p] == _ordered(docs)


def test_backward_page_is_the_ten_before_the_cursor(spark):
    docs = _docs(spark, 23)
    ordered = _ordered(docs)
    page = P.page_before(docs, P.nth_row_key(docs, 21, exact=False)).collect()
    assert [(r.desertionNo, r.happenDt) for r in page] == ordered[10:20]
    small = _docs(spark, 7)
    page = P.page_before(small, P.nth_row_key(small, 21, exact=False)).collect()
    assert [(r.desertionNo, r.happenDt) for r in page] == _ordered(small)[:6]


def test_second_page_after_tenth_row(spark):
    docs = _docs(spark, 23)
    page = P.page_after(docs, P.nth_row_key(docs, 10)).collect()
    assert [(r.desertionNo, r.happenDt) for r in page] == _ordered(docs)[10:20]
    assert P.page_after(_docs(spark, 10), P.nth_row_key(_docs(spark, 10), 10)).count() == 0


def test_last_pages_and_counts(spark):
    docs = _docs(spark, 23).unionByName(_docs(spark, 20, "cat")).unionByName(_docs(spark, 0, "bird"))
    last = {}
    for r in P.last_pages(docs).collect():
        last.setdefault(r.collection, []).append((r.rank, r.desertionNo))
    dog_order = _ordered(_docs(spark, 23))
    assert sorted(last["dog"]) == [(k + 1, dog_order[k][0]) for k in range(20, 23)]
    assert sorted(r for r, _ in last["cat"]) == list(range(11, 21))
    counts = {r.collection: (r.total, r.last_page) for r in P.page_counts(docs).collect()}
    assert counts == {"dog": (23, 2), "cat": (20, 1)}
    empty = {r.collection: (r.total, r.last_page) for r in P.page_counts(_docs(spark, 0)).collect()}
    assert empty == {"dog": (0, None), "cat": (0, None)}


def test_pages_concatenate_on_random_collections(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    # made-up collections: random sizes and heavily tied happen days
    @settings(max_examples=10, deadline=None)
    @given(st.lists(st.integers(min_value=0, max_value=4), max_size=35, unique_by=None))
    def check(day_offsets):
        rows = [("dog", 2000 + i, dt.date(2023, 5, 1) + dt.timedelta(days=d)) for i, d in enumerate(day_offsets)]
        docs = spark.createDataFrame(rows, "collection string, desertionNo long, happenDt date")
        pages = _walk_forward(docs)
        assert [x for p in pages for x in p] == _ordered(docs)
        assert all(len(p) == 10 for p in pages[:-1])
        counts = {r.collection: (r.total, r.last_page) for r in P.page_counts(docs).collect()}
        n = len(rows)
        assert counts["dog"] == (n, (n - 1) // 10 if n else None)

    check()
