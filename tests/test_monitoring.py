"""Shelter, history and outcome monitoring and the master records against reference SQL and a plain version."""

from __future__ import annotations

import pytest

from conftest import duck, rows_of, sql_rows
from shelterlens.plans.master import NOTICE_MASTER_BUILD_SQL, notice_master_build
from shelterlens.sources import tables as T


def test_master_records_equal_reference_sql(spark, sf_small):
    got = rows_of(notice_master_build(spark, sf_small))
    assert got == sql_rows(duck(sf_small), NOTICE_MASTER_BUILD_SQL)
    assert {r[23] for r in got} >= {"raw", "snapshot", "response"}
