"""The whole daily chain: load and archive each run, record state changes, refresh what is published."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterlens.operators import fetchlog as L
from shelterlens.plans import pipelines as PL
from shelterlens.session import new_run_dir
from shelterlens.sources import snapshots as SN
from shelterlens.sources import tables as T

COLUMNS = "run_day date, archived bigint, appended bigint, new_states bigint, changed_states bigint"


def load_runs(spark: SparkSession, responses: DataFrame, base_raw: DataFrame, base_history: DataFrame,
              root: str) -> DataFrame:
    """Gate, load and archive every daily run in order, then record the states of each archived day.

    Returns one row per run day with its counts. The tables lie under ``root``:
    ``animal_info``, ``snapshots`` and ``animal_status``. Repeating it adds nothing.
    """
    raw_root, archive, history = (os.path.join(root, x) for x in ("animal_info", "snapshots", "animal_status"))
    runs = [r.run_ts for r in L.daily_runs(responses).select(F.unix_micros("run_ts").alias("run_ts")).orderBy("run_ts").collect()]
    days: dict[dt.date, list[int]] = {}
    for micros in runs:
        run_ts = dt.datetime.fromtimestamp(micros / 1e6, dt.timezone.utc)
        loaded = PL.run_daily_ingest(spark, responses, base_raw, run_ts, raw_root, archive)
        counts = days.setdefault(loaded.run_day, [0, 0, 0, 0])
        if loaded.passed:
            counts[0] = loaded.input_rows
            counts[1] += loaded.appended_rows
    for day, counts in sorted(days.items()):
        if counts[0]:
            # Cut off, as the files would be parsed again for each use of the day's rows.
            landed = PL.cut_lineage(SN.read_snapshot_csv(spark, archive, with_landing=True).where(F.col("snapshot_date") == F.lit(day))
                                    .select("snapshot_date", "landed_at", "desertionNo", "processState"))
            states = PL.update_status_history(spark, base_history, landed, day, history)
            counts[2:] = [states.new, states.changed]
    return spark.createDataFrame([(day, *counts) for day, counts in sorted(days.items())], COLUMNS)


def daily_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the chain over every logged run and publish as of the last run day; returns the counts per run day."""
    root = new_run_dir(spark, "daily_refresh")
    base = T.animal_info(spark, tables_dir)
    days = load_runs(spark, T.all_responses(spark, tables_dir), base, T.animal_status(spark, tables_dir), root)
    last = days.agg(F.max("run_day")).first()[0]
    if last:
        raw = PL.raw_table(spark, base, os.path.join(root, "animal_info"))
        analytics = PL.refresh_analytics(spark, raw, os.path.join(root, "animal_analytics"))
        inputs = PL.report_inputs(spark, raw, analytics, T.iso_kr(spark, tables_dir), T.family_income_info(spark, tables_dir),
                                  T.animal_register(spark, tables_dir), str(last))
        PL.publish_report_documents(spark, inputs, os.path.join(root, "documents"))
        PL.publish_listing(spark, analytics, raw, str(last), os.path.join(root, "collections"))
    return days
