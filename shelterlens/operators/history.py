"""Analytics over the per-notice state history (``animal_status``).

The history is append-only: one row per observed state change, dated by the
run that saw it. All operators here group by the notice id, so a notice's rows
meet in one task after a single shuffle. A notice has a handful of rows, and
aggregations use partial (map-side) combining, so an id with many repeated
rows does not overload its task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelterlens.functions import decode as D


def latest_state(history: DataFrame, key: str = "desertionNo", day: str = "stateUpdateDt",
                 state: str = "processState") -> DataFrame:
    """Each id's latest row: greatest day, then greatest state (nulls lowest).

    ``max(struct(day, state))`` is a hash aggregate with partial combining; it
    replaces a ``row_number`` window and its sort. Repeated rows collapse.
    """
    best = F.max(F.struct(F.col(day).alias("d"), F.col(state).alias("s"))).alias("b")
    return history.groupBy(key).agg(best).select(key, F.col("b.s").alias(state), F.col("b.d").alias(day))


def state_timeline(history: DataFrame) -> DataFrame:
    """Per notice: its distinct (day, state) events in order and the number of state changes."""
    events = F.sort_array(F.collect_set(F.struct("stateUpdateDt", "processState")))
    per_id = history.groupBy("desertionNo").agg(
        events.alias("events"), F.min("stateUpdateDt").alias("first_day"),
        F.max("stateUpdateDt").alias("last_day"))
    n = F.greatest(F.size("events") - 1, F.lit(0))
    flips = F.zip_with(F.slice("events", 1, n), F.slice("events", 2, n),
                       lambda a, b: ~a["processState"].eqNullSafe(b["processState"]))
    changes = F.size(F.filter(flips, lambda x: x))
    return per_id.select("desertionNo", "events", changes.cast("int").alias("changes"),
                         "first_day", "last_day")


def stays(history: DataFrame) -> DataFrame:
    """Per notice: first in-care day, first closing day on or after it, outcome and stay in days.

    ``o`` is the earliest day with state exactly in care; ``c`` the earliest day
    on or after ``o`` with a closed state, whose outcome is taken from the
    greatest closed state of that day. Ids without ``o`` or ``c`` drop out.
    Rows are first combined per (id, day) with partial aggregation, so repeated
    rows collapse map-side and each id's window holds at most one row per day.
    """
    per_day = history.groupBy("desertionNo", "stateUpdateDt").agg(
        F.max(F.col("processState") == D.IN_CARE).alias("opened"),
        F.max(F.when(D.is_closed_state("processState"), F.col("processState"))).alias("closed"))
    by_id = Window.partitionBy("desertionNo")
    first_open = F.min(F.when(F.col("opened"), F.col("stateUpdateDt"))).over(by_id)
    closings = (per_day.withColumn("o", first_open)
                .where(F.col("o").isNotNull() & F.col("closed").isNotNull()
                       & (F.col("stateUpdateDt") >= F.col("o"))))
    first_close = F.min(F.struct(F.col("stateUpdateDt").alias("day"), F.col("closed").alias("state"),
                                 F.col("o").alias("o")))
    per_id = closings.groupBy("desertionNo").agg(first_close.alias("b"))
    return per_id.select(
        "desertionNo",
        F.col("b.o").alias("in_care_day"),
        F.col("b.day").alias("close_day"),
        D.end_state(F.col("b.state")).alias("outcome"),
        F.datediff(F.col("b.day"), F.col("b.o")).alias("stay"),
    )


def care_duration_by_outcome(history: DataFrame) -> DataFrame:
    """Notices, average, shortest and longest stay per outcome."""
    return stays(history).groupBy("outcome").agg(
        F.count(F.lit(1)).alias("notices"), F.avg("stay").alias("avg_days"),
        F.min("stay").cast("int").alias("min_days"), F.max("stay").cast("int").alias("max_days"))


def approx_stay_quantiles(history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of stay per outcome, from a mergeable sketch.

    ``percentile_approx`` keeps a bounded summary per group (rank error about
    ``notices / accuracy``), so a dominant outcome does not need its stays
    sorted in one task.
    """
    q = F.percentile_approx("stay", [0.5, 0.9], accuracy)
    return (stays(history).groupBy("outcome")
            .agg(F.count(F.lit(1)).alias("notices"), q.alias("q"))
            .select("outcome", "notices", F.col("q")[0].cast("int").alias("p50_days"),
                    F.col("q")[1].cast("int").alias("p90_days")))


def _category(state: Column) -> Column:
    return (F.when(state == D.IN_CARE, F.lit("in_care"))
            .when(D.is_closed_state(state), F.lit("closed"))
            .otherwise(F.lit("other")))


def daily_occupancy(history: DataFrame, first_day, last_day) -> DataFrame:
    """Notices in care, closed and otherwise on each day, by each id's latest state by then.

    Each id's latest state is piecewise constant between its history days, so
    every (id, day) state contributes +1 to its category from that day and -1
    from the id's next history day. Summing these deltas per day and running a
    cumulative sum over the (few) days gives the counts without joining every
    day to every id.
    """
    first_day = dt.date.fromisoformat(str(first_day))
    last_day = dt.date.fromisoformat(str(last_day))
    # The latest state on a day is the day's greatest state (nulls lowest).
    per_day = history.groupBy("desertionNo", "stateUpdateDt").agg(F.max("processState").alias("s"))
    nxt = F.lead("stateUpdateDt").over(Window.partitionBy("desertionNo").orderBy("stateUpdateDt"))
    spans = per_day.select("stateUpdateDt", nxt.alias("until"), _category(F.col("s")).alias("cat"))
    cats = ["in_care", "closed", "other"]

    def deltas(day_col: Column, sign: int) -> list[Column]:
        return [day_col.alias("day")] + [
            F.when(F.col("cat") == c, F.lit(sign)).otherwise(F.lit(0)).alias(c) for c in cats]

    starts = spans.select(*deltas(F.col("stateUpdateDt"), 1))
    ends = spans.where(F.col("until").isNotNull()).select(*deltas(F.col("until"), -1))
    # days before the window collapse onto its first day, so the running sum starts there
    clamp = F.greatest(F.col("day"), F.lit(first_day))
    moves = (starts.unionByName(ends).where(F.col("day") <= F.lit(last_day))
             .groupBy(clamp.alias("day")).agg(*[F.sum(c).alias(c) for c in cats]))
    spine = (history.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day")))
    filled = spine.join(moves, "day", "left").na.fill(0, cats)
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.select("day", *[F.sum(c).over(running).cast("bigint").alias(c) for c in cats])


# ---------------------------------------------------------------- reference SQL (DuckDB)

STATUS_LATEST_SQL = """
SELECT desertionNo, processState, stateUpdateDt FROM (
  SELECT *, row_number() OVER (PARTITION BY desertionNo
                               ORDER BY stateUpdateDt DESC, processState DESC NULLS LAST) AS rn
  FROM animal_status
) WHERE rn = 1
"""

CARE_DURATION_BY_OUTCOME_SQL = r"""
WITH o AS (SELECT desertionNo, min(stateUpdateDt) AS o FROM animal_status
           WHERE processState = '보호중' GROUP BY 1),
c AS (SELECT s.desertionNo, s.stateUpdateDt AS d, s.processState, o.o
      FROM animal_status s JOIN o ON o.desertionNo = s.desertionNo
      WHERE starts_with(s.processState, '종료(') AND s.stateUpdateDt >= o.o),
f AS (SELECT *, row_number() OVER (PARTITION BY desertionNo ORDER BY d ASC, processState DESC) AS rn FROM c),
s AS (SELECT CASE WHEN regexp_matches(processState, '\((.*?)\)')
                  THEN regexp_extract(processState, '\((.*?)\)', 1) END AS outcome,
             CAST(d - o AS BIGINT) AS stay
      FROM f WHERE rn = 1)
SELECT outcome, count(*) AS notices, avg(stay) AS avg_days,
       CAST(min(stay) AS INTEGER) AS min_days, CAST(max(stay) AS INTEGER) AS max_days
FROM s GROUP BY outcome
"""

SHELTER_OCCUPANCY_DAILY_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS day
              FROM generate_series(DATE '2023-05-01', DATE '2023-05-31', INTERVAL 1 DAY) t(d)),
l AS (SELECT day, desertionNo, processState,
             row_number() OVER (PARTITION BY day, desertionNo
                                ORDER BY stateUpdateDt DESC, processState DESC NULLS LAST) AS rn
      FROM days JOIN animal_status ON stateUpdateDt <= day),
k AS (SELECT day, CASE WHEN processState = '보호중' THEN 'in_care'
                       WHEN starts_with(processState, '종료(') THEN 'closed' ELSE 'other' END AS cat
      FROM l WHERE rn = 1)
SELECT days.day,
       count(k.cat) FILTER (WHERE k.cat = 'in_care') AS in_care,
       count(k.cat) FILTER (WHERE k.cat = 'closed') AS closed,
       count(k.cat) FILTER (WHERE k.cat = 'other') AS other
FROM days LEFT JOIN k ON k.day = days.day GROUP BY days.day
"""
