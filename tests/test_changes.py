"""Change capture: golden scenarios, replay versus day-by-day application, idempotence.

The histories and snapshots built here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
from shelterlens.plans import pipelines as PL
from shelterlens.schemas import RAW_COLUMNS
from shelterlens.session import new_run_dir
from shelterlens.sources import tables as T

D = dt.date
OPEN, ADOPTED, RETURNED = "보호중", "종료(입양)", "종료(반환)"


def _history(spark, rows):
    return spark.createDataFrame(rows, "desertionNo long, processState string, stateUpdateDt date")


def _states(spark, rows):
    return spark.createDataFrame(rows, "desertionNo long, processState string")


def test_update_rerun_is_idempotent(spark, sf_small):
    root = os.path.join(new_run_dir(spark, "test_update"), "animal_status")
    base = T.animal_status(spark, sf_small)
    snaps = T.notice_snapshots(spark, sf_small)
    first = PL.update_status_history(spark, base, snaps, "2023-06-01", root)
    rows1 = sorted(tuple(r) for r in spark.read.parquet(root).collect())
    second = PL.update_status_history(spark, base, snaps, "2023-06-01", root)
    rows2 = sorted(tuple(r) for r in spark.read.parquet(root).collect())
    assert rows1 == rows2
    assert first.new + first.changed == len(rows1) == second.new + second.changed


def test_rebuild_twice_gives_same_table(spark, sf_small):
    root = os.path.join(new_run_dir(spark, "test_rebuild"), "animal_status")
    base = T.animal_status(spark, sf_small)
    snaps = T.notice_snapshots(spark, sf_small)
    PL.rebuild_status_history(spark, base, snaps, "2023-06-01", root)
    once = sorted(tuple(r) for r in spark.read.parquet(root).collect())
    PL.rebuild_status_history(spark, base, snaps, "2023-06-01", root)
    twice = sorted(tuple(r) for r in spark.read.parquet(root).collect())
    assert once == twice and once


def _raw_row(spark, notice_id, state, day, color="흰색"):
    values = {c: None for c in RAW_COLUMNS}
    values.update(desertionNo=notice_id, processState=state, created_date=day, colorCd=color,
                  happenDt=D(2023, 6, 1))
    return values
