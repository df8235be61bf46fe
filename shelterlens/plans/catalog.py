"""The catalog of published reports: name, how to compute it, and its display order.

Adding a report is adding an entry. Count-based reports derive from one
grouping-sets aggregate of the analytics table (``operators.cube``), computed
once per refresh, so publishing scans and shuffles the decoded table once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelterlens.operators import cube as CB


@dataclass(frozen=True)
class Inputs:
    """Tables a report may read: raw rows per happen day, the per-grouping counts and the dimensions."""
    days: DataFrame
    counts: DataFrame
    iso: DataFrame
    income: DataFrame
    register: DataFrame
    as_of: str


@dataclass(frozen=True)
class Report:
    """A published report: its rows and display order as (column, descending) pairs."""
    name: str
    build: Callable[[Inputs], DataFrame]
    order: list[tuple[str, bool]]


def _by_count_then(*keys: str) -> list[tuple[str, bool]]:
    """Largest count first, then the given columns ascending (nulls first)."""
    return [("count", True)] + [(k, False) for k in keys]


CATALOG: list[Report] = [
    Report("latest_day_count", lambda t: CB.latest_day_count(t.days), [("cnt", False)]),
    Report("in_care_count", lambda t: CB.in_care_count(t.days, t.as_of), [("cnt", False)]),
    Report("outcome_counts", lambda t: CB.outcome_counts(t.counts), _by_count_then("endState")),
    Report("outcome_share_by_infancy", lambda t: CB.outcome_share_by_infancy(t.counts),
           [("lt60Day", False), ("count", True), ("endState", False)]),
    Report("outcome_by_org", lambda t: CB.outcome_by_org(t.counts), _by_count_then("orgNm", "endState")),
    Report("outcome_by_species", lambda t: CB.outcome_by_species(t.counts), _by_count_then("kindCd", "endState")),
    Report("quarterly_counts", lambda t: CB.quarterly_counts(t.counts), _by_count_then("year", "quarter")),
    Report("province_counts", lambda t: CB.province_counts(t.counts), _by_count_then("name")),
    Report("region_code_counts", lambda t: CB.region_code_counts(t.counts, t.iso), _by_count_then("code")),
    Report("income_vs_cases", lambda t: CB.income_vs_cases(t.counts, t.income),
           [("income_avg", True), ("location", False)]),
    Report("age_distribution", lambda t: CB.age_distribution(t.counts), [("age", False)]),
    Report("breed_stray_vs_registered", lambda t: CB.breed_stray_vs_registered(t.counts, t.register),
           [("registerCnt", True), ("kindCd", False), ("kindSpcs", False)]),
]


def find(name: str) -> Report:
    for report in CATALOG:
        if report.name == name:
            return report
    raise KeyError(name)
