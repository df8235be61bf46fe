"""Streams equal their batch forms, across several micro-batches, restarts and late input.

Response logs and polls built here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import glob
import os
from shelterlens.plans import pipelines as PL
from shelterlens.session import new_run_dir
from shelterlens.sources import tables as T
from shelterlens.streaming import intraday as IN
from shelterlens.streaming import sources as SS
from shelterlens.streaming import status as STS

from test_ingest import SCHEMA, _body, _notice


def _land(df, folder):
    """Append ``df`` as one new file in a stream's source folder."""
    df.coalesce(1).write.mode("append").parquet(folder)


def _run_status(spark, src, like, base, root, checkpoint, landed):
    q = STS.start_status_stream(SS.stream_folder(spark, src, like, max_files_per_trigger=1), base, root,
                                checkpoint, landed=landed)
    q.awaitTermination()


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_intraday_stream_ignores_older_and_failed_polls(spark):
    run = new_run_dir(spark, "test_intraday_stream")
    src, root, ck = (os.path.join(run, x) for x in ("src", "table", "checkpoint"))
    day, t = "20230707", dt.datetime(2023, 7, 7, 5, 0, tzinfo=dt.timezone.utc)

    def poll(rid, minutes, status, body, page=1):
        at = t + dt.timedelta(minutes=minutes)
        return (rid, "intraday", at, day, page, at + dt.timedelta(seconds=20), status, 1, body)

    newer = _body({"item": [_notice(1, day), _notice(2, day)]})
    older = _body({"item": [_notice(3, day)]})
    first = [poll(1, 0, 200, older), poll(2, 15, 200, newer), poll(3, 15, 200, _body(""), page=2)]
    second = [poll(4, 5, 200, older), poll(5, 30, 500, "<html/>"), poll(6, 30, 200, None, page=2)]
    like = spark.createDataFrame(first, SCHEMA)
    _land(like, src)
    q = IN.start_intraday_stream(SS.stream_folder(spark, src, like, 1), day, root, ck)
    q.awaitTermination()
    _land(spark.createDataFrame(second, SCHEMA), src)
    q = IN.start_intraday_stream(SS.stream_folder(spark, src, like, 1), day, root, ck)
    q.awaitTermination()
    ids = sorted(r.desertionNo for r in IN.read_intraday_table(spark, root).collect())
    assert ids == [400202300100001, 400202300100002]
    batch = PL.intraday_notices(spark.createDataFrame(first + second, SCHEMA), day)
    assert sorted(r.desertionNo for r in batch.collect()) == ids
