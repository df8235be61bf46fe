"""Notices followed from a stream of API replies, and the report of their fields.

Replies and notices are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import random

from pyspark.sql import functions as F

from shelterlens.plans import api_stream, schema_repair
from shelterlens.plans.fetch_runs import api_fetch_run
from shelterlens.schemas import NOTICE_FIELDS
from shelterlens.session import new_run_dir
from shelterlens.streaming import sources as SS

from test_ingest import RUN, SCHEMA, _body, _notice

REPLIES = "run_id long, request_date string, page_no int, attempt int, http_status int, body string"


def _replies():
    """Two full pages and a last one, a date that fails, replies that no fetch asks for, and odd items."""
    def page(ids, **extra):
        return _body({"item": [_notice(i, "20230601", **extra) for i in ids]}, num_rows=2)

    rows = [(1, "20230601", 1, 1, 500, "<html/>"), (1, "20230601", 1, 2, 200, page([1, 2])),
            (1, "20230601", 1, 3, 200, page([1, 99])),  # after a good one
            (1, "20230601", 2, 1, 200, page([3, 3])), (1, "20230601", 3, 1, 200, page([5], desertionNo="x5", happenDt="20230231")),
            (1, "20230601", 4, 1, 200, page([98])),  # after the last page
            (1, "20230602", 1, 1, 200, page([6, 7])), (1, "20230603", 1, 1, 200, _body("", num_rows=2)),
            (2, "20230601", 1, 11, 200, page([97]))]  # an eleventh attempt
    rows += [(1, "20230602", 2, k, None, None) for k in range(1, 11)]
    want = [(1, "20230601", 1, 1, 1, True), (1, "20230601", 1, 2, 2, True), (1, "20230601", 2, 1, 3, True),
            (1, "20230601", 2, 2, 3, True), (1, "20230601", 3, 1, None, True), (1, "20230602", 1, 1, 6, False),
            (1, "20230602", 1, 2, 7, False)]
    return rows, want


def test_batches_restarts_and_replays_give_the_same_notices(spark):
    rows, want = _replies()
    random.Random(5).shuffle(rows)
    run = new_run_dir(spark, "test_replies")
    src, root, checkpoint = (os.path.join(run, x) for x in ("src", "replies", "checkpoint"))
    for part in (rows[::3], rows[1::3], rows[2::3]):
        like = spark.createDataFrame(part, REPLIES)
        like.coalesce(1).write.mode("append").parquet(src)
        api_stream.start_reply_stream(SS.stream_folder(spark, src, like, 1), root, checkpoint).awaitTermination()
    api_stream.take_replies(spark.createDataFrame(rows[2::3], REPLIES), 2, root)  # a replay
    got = api_stream.page_notices(api_stream.needed_pages(spark, root))
    found = [(r.run_id, r.request_date, r.page_no, r.item_no, r.desertionNo and r.desertionNo - 400202300100000, r.date_complete)
             for r in got.collect()]
    assert sorted(found, key=repr) == sorted(want, key=repr)
    assert got.where("happenDt is null").count() == 1


def test_the_stream_has_the_notices_of_the_fetched_pages(spark, sf_small):
    pages = {(r.run_id, r.request_date, r.page_no): r.item_count for r in api_fetch_run(spark, sf_small).collect() if r.item_count}
    counts = api_stream.api_notice_stream(spark, sf_small).groupBy("run_id", "request_date", "page_no").count().collect()
    assert {tuple(r[:3]): r[3] for r in counts} == pages


def test_field_report(spark):
    items = [_notice(1, "20230601", noticeComment=None), _notice(2, "20230601", weight=4.5, chip="a")]
    del items[0]["age"]
    one = json.dumps({"response": {"body": {"items": {"item": _notice(3, "20230601") | {"Age": "1"}}}}})[:-5] + ', "age": 3, "age": "x"}}}}}'
    rows = [(1, "daily", RUN, "20230601", 1, RUN, 200, 1, _body({"item": items})), (2, "daily", RUN, "20230601", 2, RUN, 200, 1, one),
            (3, "daily", RUN, "20230601", 3, RUN, 500, 1, _body({"item": items})), (4, "daily", RUN, "20230602", 1, RUN, 200, 1, _body("")),
            (5, "intraday", RUN + dt.timedelta(1), "20230602", 1, RUN, 200, 1, "{")]
    found = schema_repair.reply_items(spark.createDataFrame(rows, SCHEMA))
    got = {r.field: (r["items"], r.present, r.nulls, r.retyped, r.status) for r in schema_repair.field_report(found).collect()}
    assert set(got) == {*NOTICE_FIELDS, "chip", "Age"}
    assert got["age"] == (3, 2, 0, 0, "partial") and got["weight"] == (3, 3, 0, 1, "retyped")
    assert got["noticeComment"] == (3, 1, 1, 0, "partial") and got["chip"] == got["Age"] == (3, 1, 0, 0, "new")
    assert got["careNm"] == (3, 3, 0, 0, "ok")
    notices = schema_repair.standard_notices(found)
    assert notices.columns == ["run_kind", "run_ts", *NOTICE_FIELDS]
    assert sorted(r[0] or "" for r in notices.select("age").collect()) == ["", "age-2", "x"]
    assert notices.where(F.col("weight") == "4.5").count() == 1


def test_odd_items_and_runs_in_the_field_report(spark):
    notice = {"age": "1", "chip": {"a": 1}, "weight": None}
    bodies = [_body({"item": [notice, {}, None, "text", 3, [notice]]}), _body({"item": notice}), _body({"item": "text"}), _body({"item": None}),
              _body({"item": []}), _body({"item": notice}) + "{}", "[]", "null", "", None]
    rows = [(i, "daily", RUN, "20230601", 1, RUN, 200, 1, body) for i, body in enumerate(bodies)]
    rows += [(20, None, RUN, "20230601", 1, RUN, 200, 1, bodies[1]), (21, "daily", None, "20230601", 1, RUN, 200, 1, bodies[1])]
    found = schema_repair.reply_items(spark.createDataFrame(rows, SCHEMA))
    notices = schema_repair.standard_notices(found).select("run_kind", F.isnotnull("run_ts"), "age", "weight", "desertionNo").collect()
    whole = ("1", None, None)
    assert sorted(map(tuple, notices), key=repr) == sorted(
        [("daily", True, *whole), ("daily", True, *whole), ("daily", True, None, None, None), (None, True, *whole), ("daily", False, *whole)], key=repr)
    # A run without a kind or time has no report.
    got = sorted(map(tuple, schema_repair.field_report(found).drop("run_ts").collect()))
    fields = {"age": (2, 0, 0, "partial"), "weight": (2, 2, 0, "partial"), "chip": (2, 0, 2, "new")}
    assert got == sorted(("daily", f, 3, *fields.get(f, (0, 0, 0, "missing"))) for f in [*NOTICE_FIELDS, "chip"])


def test_every_reply_is_parsed_once(spark):
    found = schema_repair.reply_items(spark.createDataFrame([], SCHEMA).repartition(2))
    for df in (schema_repair.standard_notices(found), schema_repair.field_report(found)):
        assert df._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 1


def test_every_logged_run_reports_the_standard_fields(spark, sf_small):
    report = schema_repair.response_schema_repair(spark, sf_small)
    standard = report.where(F.col("field").isin(NOTICE_FIELDS)).groupBy("run_kind", "run_ts").count().collect()
    assert standard and {r[2] for r in standard} == {23}
