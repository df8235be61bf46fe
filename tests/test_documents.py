"""Document packing: chunks and whole-report documents reassemble to their ordered input."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from shelterlens.plans import jobs
from shelterlens.session import new_run_dir
from shelterlens.sinks import documents as W


def _report(spark):
    # made-up report rows: repeated counts, a null authority and non-ASCII text
    rows = [("경기도 초롱시", "입양", 12), (None, "입양", 12), ("서울특별시 여울구", None, 3),
            ("제주특별자치도", "반환", 3), ("a \"quoted\" name", "기타", 1)]
    return spark.createDataFrame(rows, "orgNm string, endState string, count long")


def _order():
    return [("count", True), ("orgNm", False), ("endState", False)]


def _expected(spark):
    rows = sorted(_report(spark).collect(),
                  key=lambda r: (-r["count"], r.orgNm is not None, r.orgNm or "", r.endState is not None,
                                 r.endState or ""))
    return [r.asDict() for r in rows]


def test_chunks_reassemble_in_order(spark):
    want = _expected(spark)
    size = sum(len(json.dumps(r, ensure_ascii=False, separators=(",", ":")).encode()) for r in want)
    for target in (20000, 60, 1):
        chunks = sorted(W.chunked_documents(_report(spark), "r", _order(), target).collect(), key=lambda c: c.chunk_index)
        n = -(-size // target)
        per = -(-len(want) // n)
        assert [c.chunk for c in chunks] == [f"r_{i}" for i in range(len(chunks))]
        got = [row for c in chunks for row in json.loads(c.body)["data"]]
        assert got == want
        assert all(c.row_count == len(json.loads(c.body)["data"]) for c in chunks)
        assert all(c.row_count <= per for c in chunks) and chunks[0].row_count == per


def test_empty_report_gives_no_chunks_and_an_empty_document(spark):
    empty = _report(spark).where(F.lit(False))
    assert W.chunked_documents(empty, "r", _order()).count() == 0
    assert W.report_document(empty, "r", _order()).first().body == '{"data":[]}'


def test_report_document_keeps_nulls_and_order(spark):
    doc = W.report_document(_report(spark), "r", _order()).first()
    assert json.loads(doc.body)["data"] == _expected(spark)
    assert '"orgNm":null' in doc.body


def test_collection_batches_and_replacement(spark):
    root = os.path.join(new_run_dir(spark, "test_collections"), "collections")
    ids = spark.range(1001).select(F.lit("dog").alias("collection"), F.col("id").alias("desertionNo"))
    docs = W.keyed_documents(ids, "dog", "desertionNo", "공고번호_", ["desertionNo"]).repartition(1)
    target = W.replace_collection(docs, root, "dog", batch_size=500)
    cats = W.keyed_documents(ids.limit(3), "cat", "desertionNo", "공고번호_", ["desertionNo"])
    W.replace_collection(cats, root, "cat")
    local = target.replace("file:", "")
    sizes = sorted(sum(1 for _ in open(os.path.join(local, f))) for f in os.listdir(local) if f.endswith(".json"))
    assert sizes == [1, 500, 500]
    W.replace_collection(docs.where(F.lit(False)), root, "dog")
    left = sum(sum(1 for _ in open(os.path.join(local, f))) for f in os.listdir(local) if f.endswith(".json"))
    assert left == 0
    assert spark.read.json(os.path.join(root, "collection=cat")).count() == 3


def test_chunked_report_export_job(spark, sf_small):
    chunks = sorted(jobs.chunked_report_export(spark, sf_small).collect(), key=lambda c: c.chunk_index)
    rows = [r for c in chunks for r in json.loads(c.body)["data"]]
    report = jobs.outcome_by_org(spark, sf_small).collect()
    assert len(rows) == len(report)
    counts = [r["count"] for r in rows]
    assert counts == sorted(counts, reverse=True)


def test_chunk_properties_on_random_reports(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    names = st.one_of(st.none(), st.text(alphabet=list("가나다 ab\"\\,"), max_size=6))
    rows_strategy = st.lists(st.tuples(names, names, st.integers(min_value=0, max_value=50)), max_size=25)

    # made-up report rows, generated for the test
    @settings(max_examples=15, deadline=None)
    @given(rows_strategy, st.sampled_from([1, 40, 200, 20000]))
    def check(rows, target):
        df = spark.createDataFrame(rows, "orgNm string, endState string, count long")
        want = sorted((r.asDict() for r in df.collect()),
                      key=lambda r: (-r["count"], r["orgNm"] is not None, r["orgNm"] or "",
                                     r["endState"] is not None, r["endState"] or ""))
        chunks = sorted(W.chunked_documents(df, "r", _order(), target).collect(), key=lambda c: c.chunk_index)
        got = [row for c in chunks for row in json.loads(c.body)["data"]]
        assert [(g["count"]) for g in got] == [w["count"] for w in want]
        assert sorted(map(repr, got)) == sorted(map(repr, want))
        if not rows:
            assert chunks == []
            return
        size = sum(len(json.dumps(r, ensure_ascii=False, separators=(",", ":")).encode()) for r in want)
        per = -(-len(want) // -(-size // target))
        assert [c.row_count for c in chunks[:-1]] == [per] * (len(chunks) - 1)
        assert 0 < chunks[-1].row_count <= per

    check()
