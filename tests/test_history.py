"""State-history analytics against brute-force Python, and approximate aggregates against exact ones."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

from pyspark.sql import functions as F

from shelterlens.operators import history as H
from shelterlens.operators import reports as R
from shelterlens.sources import tables as T


def _status_rows(spark, folder):
    return [tuple(r) for r in T.animal_status(spark, folder).collect()]


def _key(state):
    return (state is not None, state or "")


def test_occupancy_matches_brute_force(spark, sf_small):
    rows = _status_rows(spark, sf_small)
    got = {r.day: (r.in_care, r.closed, r.other)
           for r in H.daily_occupancy(T.animal_status(spark, sf_small), "2023-05-01", "2023-05-31").collect()}
    day = dt.date(2023, 5, 1)
    while day <= dt.date(2023, 5, 31):
        latest = {}
        for nid, state, d in rows:
            if d <= day and (nid not in latest or (d, _key(state)) > (latest[nid][0], _key(latest[nid][1]))):
                latest[nid] = (d, state)
        cats = [0, 0, 0]
        for _, state in latest.values():
            if state == "보호중":
                cats[0] += 1
            elif state is not None and state.startswith("종료("):
                cats[1] += 1
            else:
                cats[2] += 1
        assert got[day] == tuple(cats), day
        day += dt.timedelta(days=1)


def test_occupancy_from_made_up_rows(spark):
    # made-up history: a reopened notice, a null state and a state before the window
    hist = spark.createDataFrame([
        (1, "보호중", dt.date(2023, 4, 20)), (1, "종료(입양)", dt.date(2023, 5, 3)),
        (1, "보호중", dt.date(2023, 5, 5)),
        (2, None, dt.date(2023, 5, 2)), (2, "nan", dt.date(2023, 5, 2)),
        (3, "종료(반환)", dt.date(2023, 5, 31)), (3, "보호중", dt.date(2023, 5, 31)),
    ], "desertionNo long, processState string, stateUpdateDt date")
    got = {r.day: (r.in_care, r.closed, r.other) for r in H.daily_occupancy(hist, "2023-05-01", "2023-05-06").collect()}
    assert got == {
        dt.date(2023, 5, 1): (1, 0, 0), dt.date(2023, 5, 2): (1, 0, 1), dt.date(2023, 5, 3): (0, 1, 1),
        dt.date(2023, 5, 4): (0, 1, 1), dt.date(2023, 5, 5): (1, 0, 1), dt.date(2023, 5, 6): (1, 0, 1)}


def test_timeline_matches_brute_force(spark, sf_small):
    rows = _status_rows(spark, sf_small)
    events = defaultdict(set)
    for nid, state, d in rows:
        events[nid].add((d, state))
    got = {r.desertionNo: r for r in H.state_timeline(T.animal_status(spark, sf_small)).collect()}
    assert set(got) == set(events)
    for nid, evs in events.items():
        ordered = sorted(evs, key=lambda e: (e[0], e[1] is not None, e[1] or ""))
        r = got[nid]
        assert [(e.stateUpdateDt, e.processState) for e in r.events] == ordered
        assert r.changes == sum(1 for a, b in zip(ordered, ordered[1:]) if a[1] != b[1])
        assert (r.first_day, r.last_day) == (ordered[0][0], ordered[-1][0])


def test_stay_quantiles_within_rank_tolerance(spark, sf_mid):
    hist = T.animal_status(spark, sf_mid)
    stays = defaultdict(list)
    for r in H.stays(hist).collect():
        stays[r.outcome].append(r.stay)
    for r in H.approx_stay_quantiles(hist).collect():
        values = sorted(stays[r.outcome])
        n = len(values)
        assert r.notices == n
        for q, v in ((0.5, r.p50_days), (0.9, r.p90_days)):
            target = math.ceil(q * n)
            tol = max(1, math.floor(0.01 * n))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_approx_distinct_within_bounds(spark, sf_mid):
    raw = T.animal_info(spark, sf_mid)
    exact = {r.orgNm: (r.rows, r.n) for r in raw.groupBy("orgNm").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("desertionNo").alias("n")).collect()}
    got = R.approx_distinct_notices_by_org(raw).collect()
    assert len(got) == len(exact)
    for r in got:
        rows, n = exact[r.orgNm]
        assert r.rows == rows
        if n < 100:
            assert r.distinct_notices == n
        else:
            assert abs(r.distinct_notices - n) <= 0.05 * n
