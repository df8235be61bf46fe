"""Listing chunks, pages and daily differences, against plain Python over the same rows."""

from __future__ import annotations

import json
import math
import os
import re
from collections import defaultdict
from itertools import groupby

from pyspark.sql import functions as F

from shelterlens.operators import analytics as A
from shelterlens.operators import paging as P
from shelterlens.operators import reports as R
from shelterlens.plans import jobs, listings
from shelterlens.session import new_run_dir
from shelterlens.sources import tables as T


def _listing(spark, tables):
    raw = T.animal_info(spark, tables)
    return R.in_care_listing(A.build_analytics(raw), raw, "2023-06-01")


def test_chunks_hold_every_listing_row_in_order(spark, sf_small):
    names = {"개": "dog", "고양이": "cat"}
    rows = defaultdict(list)
    for r in _listing(spark, sf_small).collect():
        text = json.dumps(r.asDict() | {"happenDt": str(r.happenDt)}, ensure_ascii=False, separators=(",", ":"))
        rows[names[r.kindCd]].append((-r.happenDt.toordinal(), -r.desertionNo, text))
    got = listings.listing_chunk_export(spark, sf_small).collect()
    assert {c.collection for c in got} == set(rows) and len(got) > 3
    for name, own in rows.items():
        texts = [x[2] for x in sorted(own)]
        n = math.ceil(sum(len(t.encode()) for t in texts) / 20000)
        size = math.ceil(len(texts) / n)
        want = [texts[i:i + size] for i in range(0, len(texts), size)]
        chunks = sorted((c for c in got if c.collection == name), key=lambda c: c.chunk_index)
        assert [(c.chunk_index, c.chunk, c.row_count, c.body) for c in chunks] == [
            (i, f"{name}_{i}", len(part), '{"data":[' + ",".join(part) + "]}") for i, part in enumerate(want)]
    assert listings.listing_chunks(_listing(spark, sf_small).limit(0)).count() == 0


def test_any_page_can_be_read_by_its_number(spark, sf_small, monkeypatch):
    monkeypatch.setattr(listings, "PAGES_TOGETHER", 2)
    docs = P.listing_documents(_listing(spark, sf_small)).collect()
    root = new_run_dir(spark, "pages")
    listings.write_pages(P.listing_keys(jobs.analytics_versions(spark, sf_small), "2023-06-01"), root)
    index = {(r.collection, r.page): r for r in spark.read.parquet(os.path.join(root, "index")).collect()}
    assert len(index) == sum(-(-sum(d.collection == c for d in docs) // 10) for c in ("dog", "cat"))
    for name in ("dog", "cat"):
        order = sorted(((d.happenDt, d.desertionNo) for d in docs if d.collection == name), reverse=True)
        for page in range(0, -(-len(order) // 10), 3):
            want = order[10 * page:10 * page + 10]
            df = listings.read_page(spark, root, name, page)
            assert [(r.happenDt, r.desertionNo) for r in df.collect()] == want
            row = index[name, page]
            assert (row.row_count, row.first_day, row.first_id, row.last_day, row.last_id) == (len(want), *want[0], *want[-1])
        scan = df._jdf.queryExecution().executedPlan().toString()
        assert re.search(r"PartitionFilters: \[[^]]*pages#\d+ = ", scan)


def test_changes_applied_in_order_give_each_days_listing(spark, sf_small):
    raw = T.animal_info(spark, sf_small).where("desertionNo % 3 = 0")
    gap = raw.where("created_date <> '2023-05-10' or desertionNo % 2 = 0")  # notices that are missing for a day
    marked = F.when((F.col("created_date") > "2023-05-15") & (F.col("desertionNo") % 2 == 0), "made up").otherwise(F.col("specialMark"))
    gap = gap.withColumn("specialMark", marked)
    docs = listings.daily_documents(gap)
    days = gap.select(F.col("created_date").alias("load_day")).distinct()
    root = new_run_dir(spark, "changes")
    listings.apply_changes(listings.document_changes(docs, days), root, batch_size=20)
    want = defaultdict(dict)
    for d in docs.collect():
        want[d.load_day][d.collection, P.DOC_PREFIX + str(d.desertionNo)] = tuple(d.doc)
    state, kinds = {}, set()
    changes = sorted(spark.read.parquet(root).collect(), key=lambda c: c.load_day)
    by_day = {day: list(rows) for day, rows in groupby(changes, key=lambda c: c.load_day)}
    for (day,) in sorted(days.collect()):
        for c in by_day.get(day, []):
            key, doc = (c.collection, c.doc_id), tuple(c[f] for f in listings.DOCUMENT)
            kinds.add(c.change)
            assert (key in state) == (c.change != "insert") and state.get(key) != doc
            state.pop(key, None)
            if c.change != "delete":
                state[key] = doc
        assert state == want[day]
    assert kinds == {"insert", "update", "delete"}
    last = listings.read_collections(spark, root, "2023-05-10").collect()
    assert {(r.collection, r.doc_id): tuple(r[2:]) for r in last} == want[max(d for d in want if str(d) <= "2023-05-10")]
