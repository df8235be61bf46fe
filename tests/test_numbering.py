"""Positions in a global order, against a plain sort."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from shelterlens.operators.numbering import number_rows


@pytest.mark.parametrize("repeats", [1, 40])
def test_positions_follow_the_order_in_each_group(spark, repeats):
    rng = random.Random(3)
    rows = [(g, rng.randrange(60) if rng.random() > 0.1 else None, i) for g in ("a", "b", None) for i in range(200)] * repeats
    df = spark.createDataFrame(rows, "grp string, size int, id int").repartition(7)
    got = number_rows(df, [F.desc_nulls_last("size"), "id"], within=["grp"]).collect()
    assert len(got) == len(rows)
    for group in ("a", "b", None):
        own = sorted((r for r in got if r.grp == group), key=lambda r: r.position)
        assert [r.position for r in own] == list(range(1, len(own) + 1))
        want = sorted(((s, i) for g, s, i in rows if g == group), key=lambda x: (x[0] is None, -(x[0] or 0), x[1]))
        assert [(r["size"], r.id) for r in own] == want


def test_one_group_and_no_rows(spark):
    df = spark.range(1000).repartition(5)
    assert all(r.place == 1000 - r.id for r in number_rows(df, [F.desc("id")], name="place").collect())
    assert number_rows(df.limit(0), ["id"]).collect() == []
