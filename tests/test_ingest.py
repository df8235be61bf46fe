"""Daily load and response classification on a response log the test builds.

Every response body here is made up for the test; ids, places and shelters
are invented.
"""

from __future__ import annotations

import datetime as dt
import json
import os
from shelterlens.plans import pipelines as PL
from shelterlens.schemas import NOTICE_FIELDS, RAW_SCHEMA
from shelterlens.session import new_run_dir

UTC = dt.timezone.utc
RUN = dt.datetime(2023, 7, 4, 15, 5, tzinfo=UTC)  # run day 2023-07-05 in Seoul
SCHEMA = ("response_id long, run_kind string, run_ts timestamp, request_date string, page_no int, "
          "polled_at timestamp, http_status int, attempts int, body string")


def _notice(i: int, day: str, **extra) -> dict:
    n = {f: f"{f}-{i}" for f in NOTICE_FIELDS if f != "noticeComment"}
    n.update(desertionNo=str(400202300100000 + i), happenDt=day, noticeSdt=day, noticeEdt=day,
             processState="보호중", kindCd="[개] 믹스견")
    n.update(extra)
    return n


def _body(items, num_rows: int = 5) -> str:
    return json.dumps({"response": {"header": {"resultCode": "00"},
                                    "body": {"items": items, "numOfRows": num_rows, "pageNo": 1,
                                             "totalCount": 0}}}, ensure_ascii=False)


def _log(spark, overrides=None):
    """One response per requested date of RUN; ``overrides`` maps a date to extra rows."""
    rows, rid = [], 1
    day = dt.date(2023, 6, 5)
    while day < dt.date(2023, 7, 5):
        text = day.strftime("%Y%m%d")
        i = day.toordinal()
        items = {"item": [_notice(i, text), _notice(i + 100000, text)]} if day.day % 3 else ""
        rows.append((rid, "daily", RUN, text, 1, RUN + dt.timedelta(minutes=1), 200, 1, _body(items)))
        rid += 1
        for extra in (overrides or {}).get(text, []):
            rows.append((rid,) + extra)
            rid += 1
        day += dt.timedelta(days=1)
    return spark.createDataFrame(rows, SCHEMA)


def _base(spark):
    return spark.createDataFrame([], RAW_SCHEMA)


def test_empty_good_poll_gives_empty_typed_table(spark):
    from shelterlens.schemas import NOTICE_FIELDS as FIELDS

    day = "20230707"
    at = dt.datetime(2023, 7, 7, 5, 0, tzinfo=UTC)
    log = spark.createDataFrame([(1, "intraday", at, day, 1, at, 200, 1, _body(""))], SCHEMA)
    path = os.path.join(new_run_dir(spark, "test_empty_intraday"), "animal_daily")
    assert PL.refresh_intraday(spark, log, day, path)
    table = PL.read_intraday(spark, path)
    assert table.count() == 0 and table.columns == FIELDS
    failed = spark.createDataFrame([(2, "intraday", at, day, 1, at, 500, 1, "<html/>")], SCHEMA)
    assert not PL.refresh_intraday(spark, failed, day, path)
