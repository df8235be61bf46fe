"""Golden cases for the free-text decoders, on rows the test builds.

The raw texts are made up for the test, in the forms the notice API uses.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shelterlens.functions import decode as D
from shelterlens.functions.ratios import fraction_3dp, percentage_2dp


def _one_col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    return [r[0] for r in df.select(fn(F.col("raw"))).collect()]


def test_kind(spark):
    raw = ["[개] 믹스견", "[고양이] 한국 고양이", "[기타축종]", "[개] ", "믹스견", None]
    assert _one_col(spark, raw, D.kind_species) == ["개", "고양이", "기타축종", "개", None, None]
    assert _one_col(spark, raw, D.kind_breed) == ["믹스견", "한국 고양이", None, "", None, None]


def test_age(spark):
    cases = [
        ("2021(년생)", "2021", 3, 0),
        ("2023(년생)", "2023", 1, 0),
        ("2023(60일미만)(년생)", "2023", 0, 1),
        ("19(년생)", "2019", 5, 0),
        ("9(년생)", "2009", 15, 0),
        ("99(년생)", "2099", -75, 0),
        ("202(년생)", "202", 1822, 0),
        ("23(60일미만)(년생)", "23(6", 0, 1),
        ("2023 60일미만(년생)", "2023", 1, 1),
        ("미상(년생)", "20미상", None, 0),
        ("(년생)", "", None, 0),
        ("2021", None, None, 0),
        (None, None, None, 0),
    ]
    df = spark.createDataFrame([(c[0], dt.date(2023, 6, 1)) for c in cases], "age string, sdt date")
    got = df.select(D.birth_year("age"), D.counting_age("age", "sdt"), D.under_60_days("age")).collect()
    assert [tuple(r) for r in got] == [c[1:] for c in cases]


def test_state(spark):
    raw = ["보호중", "종료(입양)", "종료(기타)(이관)", "종료()", "공고중", None]
    assert _one_col(spark, raw, D.state_label) == ["보호중", "종료", "종료(기타)", "종료", None, None]
    assert _one_col(spark, raw, D.end_state) == [None, "입양", "기타", "", None, None]


def test_province(spark):
    raw = ["경기도 수원시", "경상남도 창원시 의창구", "제주특별자치도", None]
    assert _one_col(spark, raw, D.province_name) == ["경기도", "경상남도", "제주특별자치도", None]
    assert _one_col(spark, raw, D.province_key) == ["경기도", "경상남도", "", None]


def test_half_up_rounding(spark):
    df = spark.createDataFrame([(23, 160), (1, 3), (2, 3), (0, 5), (5, 0), (1, 8)], "n long, d long")
    got = df.select(percentage_2dp("n", "d"), fraction_3dp("n", "d")).collect()
    assert [tuple(r) for r in got] == [(14.38, 0.144), (33.33, 0.333), (66.67, 0.667), (0.0, 0.0),
                                       (None, None), (12.5, 0.125)]


def test_age_distribution_golden(spark):
    from shelterlens.operators import reports as R

    # made-up decoded versions: ages 1 x5, 2 x3, 9 x2 and null x3
    ages = [1] * 5 + [2] * 3 + [9] * 2 + [None] * 3
    df = spark.createDataFrame([(i, a) for i, a in enumerate(ages)], "desertionNo long, age long")
    got = sorted((tuple(r) for r in R.age_distribution(df).collect()), key=repr)
    assert got == sorted([(1, 5, 0.625), (2, 3, 0.375), (None, 0, 0.0)], key=repr)


def test_versions_and_current_only(spark):
    from shelterlens.operators import analytics as A
    from shelterlens.schemas import RAW_COLUMNS, RAW_SCHEMA

    def row(day, state):
        values = dict.fromkeys(RAW_COLUMNS)
        values.update(desertionNo=1, processState=state, created_date=dt.date(2023, 6, day), age="2021(년생)")
        return tuple(values[c] for c in RAW_COLUMNS)

    # made-up loads: open on two days, closed on the third
    raw = spark.createDataFrame([row(1, "보호중"), row(2, "보호중"), row(3, "종료(입양)")], RAW_SCHEMA)
    assert A.build_analytics(raw).count() == 2
    current = A.build_analytics(raw, current_only=True).collect()
    assert [(r.processState, r.endState) for r in current] == [("종료", "입양")]
