"""Streaming intraday refresh: the intraday table always holds the newest good poll.

The table is stored as versions, ``root/version=<batch id>``, one row per page
with its poll key (run time, poll time, response id) and its items. Batch
``b`` merges its good polls into the newest version below ``b`` and writes
version ``b``; a replay of ``b`` rewrites the same version from the same
input, and an older poll never replaces a newer one. Readers take the newest
version. Old versions stay until an operator removes them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelterlens.operators import fetchlog as L
from shelterlens.plans import pipelines as PL
from shelterlens.schemas import NOTICE_FIELDS


def _versions(spark: SparkSession, root: str) -> list[int]:
    try:
        return sorted(r[0] for r in spark.read.parquet(root).select("version").distinct().collect())
    except Exception as exc:  # no version written yet
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return []
        raise


def _pages(polls: DataFrame) -> DataFrame:
    key = F.struct("run_ts", "polled_at", "response_id")
    return polls.select("page_no", key.alias("k"), "items")


def apply_polls(batch: DataFrame, batch_id: int, day: str, root: str) -> None:
    spark = batch.sparkSession
    incoming = _pages(PL.intraday_polls(batch, day))
    older = [v for v in _versions(spark, root) if v < batch_id]
    if older:
        held = spark.read.parquet(os.path.join(root, f"version={older[-1]}"))
        incoming = incoming.unionByName(held.select("page_no", "k", "items"))
    merged = incoming.groupBy("page_no").agg(F.max_by(F.struct("k", "items"), F.col("k")).alias("b"))
    table = merged.select("page_no", "b.k", "b.items")
    if not older and table.isEmpty():
        return
    table.write.mode("overwrite").parquet(os.path.join(root, f"version={batch_id}"))


def read_intraday_table(spark: SparkSession, root: str) -> DataFrame:
    """The newest version as today's typed notices (one row per item)."""
    versions = _versions(spark, root)
    if not versions:
        return spark.createDataFrame([], PL.NOTICE_SCHEMA)
    pages = spark.read.parquet(os.path.join(root, f"version={versions[-1]}"))
    return L.type_notices(L.flatten_items(pages), strict=False).select(*NOTICE_FIELDS)


def start_intraday_stream(response_stream: DataFrame, day: str, root: str, checkpoint: str,
                          available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the intraday stream; production runs use ``processing_time='15 minutes'``."""
    writer = (response_stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: apply_polls(df, bid, day, root)))
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(
        availableNow=available_now)
    return writer.start()
