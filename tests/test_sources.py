"""Snapshot CSV landing and reading, and dimension loading with inferred types."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from shelterlens.schemas import NOTICE_FIELDS
from shelterlens.session import new_run_dir
from shelterlens.sources import dimensions as DIM

# made-up notice texts with quotes, commas, newlines, outer spaces, emoji, empty and null values
ODD_TEXTS = ['온순함, "목줄" 착용', "line one\nline two", "  흰색 ", "", None, "🐶 emoji", "back\\slash", '"', ","]


def _notices(spark, n_rows: int, day_offset: int = 0):
    rows = []
    for i in range(n_rows):
        values = {f: f"{f}-{i}" for f in NOTICE_FIELDS}
        values["desertionNo"] = str(400202300000000 + i)
        values["happenDt"] = (dt.date(2023, 6, 1) + dt.timedelta(days=(i + day_offset) % 28)).strftime("%Y%m%d")
        values["specialMark"] = ODD_TEXTS[i % len(ODD_TEXTS)]
        values["colorCd"] = ODD_TEXTS[(i + 3) % len(ODD_TEXTS)]
        values["noticeComment"] = None
        rows.append(tuple(values[f] for f in NOTICE_FIELDS))
    return spark.createDataFrame(rows, ", ".join(f"{f} string" for f in NOTICE_FIELDS))


def _local(path: str) -> str:
    return path.replace("file:", "")


def _write_text(path: str, text: str) -> str:
    local = _local(path)
    os.makedirs(os.path.dirname(local), exist_ok=True)
    with open(local, "w", encoding="utf-8") as fh:
        fh.write(text)
    return local


def test_ndjson_types_and_rejections(spark):
    root = _local(new_run_dir(spark, "test_ndjson"))
    good = _write_text(os.path.join(root, "good.json"),
                       '{"location": "가 구", "income": 1500}\n{"location": "나 구", "income": 12.5}\n{"location": "다 구"}\n')
    df = DIM.load_ndjson_inferred(spark, good)
    assert dict(df.dtypes) == {"income": "double", "location": "string"}
    assert df.where(F.col("income").isNull()).count() == 1
    table = os.path.join(root, "table")
    DIM.replace_dimension(df, table)
    array_file = _write_text(os.path.join(root, "array.json"), '[{"location": "가 구", "income": 1}]\n')
    broken = _write_text(os.path.join(root, "broken.json"), '{"location": "가 구", "income": 1}\n{"location": \n')
    for bad in (array_file, broken):
        with pytest.raises(Exception):
            DIM.replace_dimension(DIM.load_ndjson_inferred(spark, bad), table)
    assert spark.read.parquet(table).count() == 3
