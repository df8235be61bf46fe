"""Streaming report refresh: new raw rows republish every report from stored partial counts.

Each micro-batch goes into the store of ``streaming.upkeep``, which decodes only rows
it never saw and keeps their counts. The reports are made from the sums over all batches, so
publishing costs the same however long the history is. A replayed batch replaces its own
counts and gives the same documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelterlens.plans import catalog as K
from shelterlens.plans import pipelines as PL
from shelterlens.streaming import upkeep


def republish(batch: DataFrame, batch_id: int, store: str, iso: DataFrame, income: DataFrame, register: DataFrame,
              as_of: str, root: str) -> None:
    """Take in a batch, then replace all documents and both in-care listings under ``root``."""
    if batch.isEmpty():
        return
    spark = batch.sparkSession
    upkeep.take_in(batch, batch_id, store)
    inputs = K.Inputs(days=upkeep.day_counts(spark, store), counts=PL.cut_lineage(upkeep.report_counts(spark, store)),
                      iso=iso, income=income, register=register, as_of=as_of)
    PL.publish_report_documents(spark, inputs, os.path.join(root, "documents"))
    PL.publish_listing(spark, upkeep.versions(spark, store), upkeep.photos(spark, store), as_of,
                       os.path.join(root, "collections"))


def start_report_refresh(raw_stream: DataFrame, store: str, iso: DataFrame, income: DataFrame, register: DataFrame,
                         as_of: str, root: str, checkpoint: str, available_now: bool = True,
                         processing_time: str | None = None) -> StreamingQuery:
    """Start the refresh; ``store`` keeps what later batches need of earlier ones."""
    writer = (raw_stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: republish(df, batch_id, store, iso, income, register, as_of, root)))
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(
        availableNow=available_now)
    return writer.start()
