"""Tables stored as folders of parts, rows of one day in several batches, and unusual input.

Response logs, bodies and notices built here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from shelterlens.functions import decode as D
from shelterlens.operators import quality as Q
from shelterlens.plans import jobs
from shelterlens.plans import pipelines as PL
from shelterlens.schemas import  STATUS_SCHEMA
from shelterlens.session import new_run_dir
from shelterlens.sources import api
from shelterlens.sources import dimensions as DIM
from shelterlens.sources import tables as T

from test_ingest import RUN


@pytest.fixture(scope="module")
def parts(spark, sf_small):
    """The stored tables again, each as a folder of three part files."""
    root = new_run_dir(spark, "parts")
    for name in T.TABLES:
        T.read_table(spark, sf_small, name).repartition(3).write.parquet(T.table_path(root, name))
    return root


@pytest.mark.parametrize("job", [jobs.intraday_today_stream, jobs.status_history_stream, jobs.notice_ingest_stream,
                                 jobs.report_refresh_stream], ids=lambda job: job.__name__)
def test_streams_read_folders_of_parts(spark, sf_small, parts, job):
    assert rows_of(job(spark, parts)) == rows_of(job(spark, sf_small))


def test_a_rebuild_leaves_no_stored_row_after_its_first_day(spark):
    root = os.path.join(new_run_dir(spark, "rebuild"), "history")
    day = dt.date(2023, 6, 1)
    base = spark.createDataFrame([(1, "보호중", day), (2, "종료(입양)", day + dt.timedelta(days=9))], STATUS_SCHEMA)
    empty = spark.createDataFrame([], "snapshot_date date, landed_at timestamp, desertionNo string, processState string")
    PL.rebuild_status_history(spark, base, empty, day, root)
    assert rows_of(PL.history_table(spark, base, root)) == [(1, "보호중", day)]


def test_line_ends_in_ids_and_decoded_texts(spark):
    df = spark.createDataFrame([("123", "[개] 믹스\n견"), ("123\n", None)], "id string, kind string")
    assert [r[0] for r in df.select(Q.parse_id(F.col("id"))).collect()] == [123, None]
    assert df.select(D.kind_breed("kind")).first()[0] == "믹스\n견"


def test_csv_text_keeps_its_type(spark, tmp_path):
    (tmp_path / "t.csv").write_text("name,flag,day,n\na,TRUE,2023-01-01,1\nb,FALSE,2023-01-02,2\n")
    table = DIM.load_csv_inferred(spark, str(tmp_path / "t.csv"))
    assert table.dtypes == [("name", "string"), ("flag", "string"), ("day", "string"), ("n", "bigint")]
    assert rows_of(table)[0] == ("a", "TRUE", "2023-01-01", 1)


def test_all_pages_of_a_day_are_fetched(spark, tmp_path):
    for page, n in ((1, 2), (2, 2), (3, 1)):
        items = [{"desertionNo": f"{page}{i}"} for i in range(n)]
        body = {"response": {"body": {"items": {"item": items}, "numOfRows": 2}}}
        (tmp_path / f"20230601_{page}.json").write_text(json.dumps(body))
    url = f"file://{tmp_path}/{{date}}_{{page}}.json"
    assert api.fetch_run(spark, "daily", RUN, ["20230601"], url).count() == 3
    with pytest.raises(Exception, match="max_pages"):
        api.fetch_run(spark, "daily", RUN, ["20230601"], url, max_pages=2).collect()
