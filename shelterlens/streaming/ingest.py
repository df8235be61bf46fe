"""Streaming daily load: API responses arrive as a stream; each complete run is applied once.

Each micro-batch stages its responses under ``stage_root/batch=<id>`` (a replay
rewrites the same folder). Then every run day it touched is loaded anew: what
the day's runs appended before is taken out, and all its runs are applied in run
order against all staged responses. So a later poll replaces the rows of the one
before, and a replayed batch or a restart appends nothing twice. A day whose runs
no longer pass their gate ends up without rows and without an archive.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelterlens.operators import fetchlog as L
from shelterlens.plans import pipelines as PL
from shelterlens.schemas import NOTICE_TEXT_SCHEMA, RAW_SCHEMA
from shelterlens.sinks import files as FS


def apply_responses(batch: DataFrame, batch_id: int, base_raw: DataFrame, stage_root: str, raw_root: str,
                    archive_root: str) -> list[PL.IngestReport]:
    spark = batch.sparkSession
    batch.write.mode("overwrite").parquet(os.path.join(stage_root, f"batch={batch_id}"))
    staged = spark.read.schema(batch.schema).parquet(stage_root)
    day = L.seoul_date("run_ts")
    touched = batch.where(F.col("run_kind") == "daily").select(day.alias("day")).distinct()
    polls = staged.where(F.col("run_kind") == "daily").join(touched, day == F.col("day"), "left_semi")
    runs = sorted(r[0] for r in polls.select("run_ts").distinct().collect())
    # one job gates every run of these days; only runs that pass are applied, in run order
    blocked = {r[0] for r in L.completeness_gate(polls).select("run_ts").distinct().collect()}
    passed = [run_ts for run_ts in runs if run_ts not in blocked]
    # What earlier polls of these days had loaded goes first, also where no run passes any more.
    days = {PL.run_day(run_ts) for run_ts in runs}
    if days:
        FS.replace_partitions(spark.createDataFrame([], RAW_SCHEMA), raw_root, "created_date", sorted(days))
    reports = [PL.run_daily_ingest(spark, staged, base_raw, run_ts, raw_root, archive_root) for run_ts in passed]
    for day in sorted(days - {report.run_day for report in reports if report.passed}):
        FS.write_snapshot_day(spark.createDataFrame([], NOTICE_TEXT_SCHEMA), archive_root, day)
    return reports


def start_ingest_stream(response_stream: DataFrame, base_raw: DataFrame, stage_root: str, raw_root: str,
                        archive_root: str, checkpoint: str, available_now: bool = True,
                        processing_time: str | None = None) -> StreamingQuery:
    writer = (response_stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: apply_responses(df, bid, base_raw, stage_root, raw_root, archive_root)))
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(
        availableNow=available_now)
    return writer.start()
