"""Frame shaping helpers on rows the test builds.

The rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import math

from shelterlens.operators import conform as CF
from shelterlens.schemas import NOTICE_SCHEMA


def test_conform_schema_orders_types_and_fills(spark):
    df = spark.createDataFrame([("20", "400202300000001", "x")], "careNm string, DESERTIONNO string, extra string")
    out = CF.conform_schema(df, NOTICE_SCHEMA)
    assert out.columns == NOTICE_SCHEMA.names
    row = out.first()
    assert row.desertionNo == 400202300000001 and row.careNm == "20" and row.noticeComment is None


def test_drop_or_rename_index(spark):
    df = spark.createDataFrame([(0, "a")], "`Unnamed: 0` long, v string")
    assert CF.drop_index_columns(df).columns == ["v"]
    assert CF.drop_index_columns(df, "int64_field_0").columns == ["int64_field_0", "v"]


def test_nan_to_null_and_dates(spark):
    df = spark.createDataFrame([(math.nan, 1.5, dt.date(2023, 6, 1), 1685577600000)],
                               "a double, b double, d date, ms long")
    row = CF.nan_to_null(df).first()
    assert row.a is None and row.b == 1.5
    row = CF.format_dates(df, epoch_ms_cols=("ms",)).first()
    assert row.d == "2023-06-01" and row.ms == "2023-06-01"
