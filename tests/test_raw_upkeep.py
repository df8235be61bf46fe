"""Compaction and backfill of the raw notice table, SQL reports and fetch runs, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from conftest import duck, rows_of, sql_rows

from shelterlens.plans import backfill, compaction, fetch_runs, refresh, sql_reports
from shelterlens.schemas import NOTICE_FIELDS, RAW_COLUMNS, RAW_SCHEMA
from shelterlens.session import new_run_dir
from shelterlens.sources import tables as T


def day(n: int) -> dt.date:
    return dt.date(2023, 4, n)


def raw_rows(spark, *rows):
    """(id, state, load day) as raw notice rows."""
    return spark.createDataFrame([{"desertionNo": i, "processState": s, "created_date": d} for i, s, d in rows], RAW_SCHEMA)


def test_stretches_break_only_at_load_days_without_the_content(spark):
    raw = raw_rows(spark, (1, "a", day(1)), (1, "a", day(1)), (1, "a", day(3)), (1, "b", day(4)), (1, "a", day(6)),
                   (2, None, day(3)), (2, None, day(4)))
    days = compaction.load_days(raw)
    compacted = compaction.compact(raw, days)
    found = {tuple(r) for r in compacted.select("desertionNo", "processState", "first_day", "last_day", "load_days").collect()}
    assert found == {(1, "a", day(1), day(3), 2), (1, "b", day(4), day(4), 1), (1, "a", day(6), day(6), 1),
                     (2, None, day(3), day(4), 2)}
    assert rows_of(compaction.restore(compacted, days)) == rows_of(raw.distinct())
    assert compaction.compact(raw.limit(0), compaction.load_days(raw.limit(0))).count() == 0


@pytest.mark.parametrize("job, sql", [(compaction.raw_table_compaction, compaction.RAW_TABLE_COMPACTION_SQL),
                                      (backfill.raw_backfill_from_archive, backfill.RAW_BACKFILL_FROM_ARCHIVE_SQL)])
def test_jobs_match_their_reference_sql(spark, sf_small, job, sql):
    assert rows_of(job(spark, sf_small)) == sql_rows(duck(sf_small), sql)


def test_backfill_loads_only_missing_days_and_only_once(spark):
    schema = "snapshot_date date, landed_at timestamp, row_index long, " + ", ".join(f"{c} string" for c in NOTICE_FIELDS)
    early, late = dt.datetime(2023, 4, 2, 1), dt.datetime(2023, 4, 2, 2)
    landed = spark.createDataFrame(
        [{"snapshot_date": d, "landed_at": at, "row_index": 0, "desertionNo": i, "happenDt": h}
         for d, at, i, h in [(day(1), late, "1", None), (day(2), early, "2", None), (day(2), late, "3", "20230401"),
                             (day(2), late, "3", "20230401"), (day(2), late, "4", ""), (day(2), late, "5 ", None)]], schema)
    base, root = raw_rows(spark, (1, "a", day(1))), new_run_dir(spark, "test-backfill")
    report = backfill.backfill(spark, landed, base, f"{root}/raw", f"{root}/one").collect()
    assert [tuple(r) for r in report] == [(day(2), 1, 2)]
    stored = spark.read.schema(RAW_SCHEMA).parquet(f"{root}/raw").select(*RAW_COLUMNS)
    assert [(r.desertionNo, r.happenDt, r.created_date) for r in stored.collect()] == [(3, day(1), day(2))]
    assert backfill.backfill(spark, landed, base, f"{root}/raw", f"{root}/two").count() == 0
    assert stored.count() == 1


def test_any_sql_text_becomes_a_report(spark, sf_small):
    catalog = {"mine": "SELECT desertionNo AS id, NULL AS nothing, '개' AS dog FROM analytics.animal_analytics"}
    found = sql_reports.sql_report_catalog(spark, sf_small, catalog).collect()
    ids = {r[0] for r in T.animal_info(spark, sf_small).select("desertionNo").distinct().collect()}
    assert sorted(r.record for r in found) == sorted(f'{{"id":{i},"nothing":null,"dog":"개"}}' for i in ids)
    assert sql_reports.sql_report_catalog(spark, sf_small, {}).count() == 0


def test_notices_count_in_their_newest_state(spark):
    raw = raw_rows(spark, (1, "종료(입양)", day(1)), (1, "보호중", day(2)), (1, None, day(2)), (2, "종료(반환)", day(1)))
    assert {(r.desertionNo, r.endState) for r in sql_reports.current_analytics(raw).collect()} == {(1, None), (2, "반환")}


def reply(items: int, size: int = 2) -> str:
    notices = [{"desertionNo": str(i)} for i in range(items)]
    return json.dumps({"response": {"body": {"items": {"item": notices} if items else "", "numOfRows": size}}})


def test_pages_are_fetched_until_one_is_not_full(spark):
    rows = [(1, "a", 1, 1, None, None), (1, "a", 1, 2, 200, reply(2)), (1, "a", 1, 3, 200, reply(1)),
            (1, "a", 2, 1, 200, reply(0)), (1, "a", 3, 1, 200, reply(2)),  # no request gets to page 3
            (2, "a", 1, 1, 200, reply(2)), (2, "b", 1, 11, 200, reply(1)), (3, "a", 1, 1, 200, reply(1))]
    replies = spark.createDataFrame(rows, "run_id long, request_date string, page_no int, attempt int, http_status int, body string")
    pages = fetch_runs.fetched_pages(replies, fetch_runs.usable_replies(replies))
    assert {tuple(r) for r in pages.collect()} == {
        (1, "a", 1, 2, 2, False, reply(2)), (1, "a", 2, 1, 0, False, reply(0)),
        (2, "a", 1, 1, 2, True, reply(2)), (2, "a", 2, 10, None, False, None), (2, "b", 1, 10, None, False, None),
        (3, "a", 1, 1, 1, False, reply(1))}
    root = new_run_dir(spark, "test-fetch")
    assert [r.run_id for r in fetch_runs.land_whole_runs(pages, f"{root}/all").collect()] == [2]
    assert {r.run_id for r in spark.read.parquet(f"{root}/all").collect()} == {1, 3}
    assert {r.run_id for r in fetch_runs.land_whole_runs(pages, f"{root}/one", max_pages=1).collect()} == {1, 2}


def test_archived_runs_feed_the_state_history_once(spark, sf_small):
    log = T.all_responses(spark, sf_small).where("run_ts < '2023-07-02'")
    tables = log, T.animal_info(spark, sf_small), T.animal_status(spark, sf_small)
    root = new_run_dir(spark, "test-refresh")
    first = refresh.load_runs(spark, *tables, root).collect()
    assert first and all(r.archived and r.appended for r in first) and sum(r.new_states for r in first) > 0
    stored = rows_of(spark.read.parquet(os.path.join(root, "animal_status")))
    again = refresh.load_runs(spark, *tables, root).collect()
    assert [(r.archived, r.appended) for r in again] == [(r.archived, 0) for r in first]
    assert rows_of(spark.read.parquet(os.path.join(root, "animal_status"))) == stored
