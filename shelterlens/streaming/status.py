"""Streaming change capture: each arriving daily snapshot appends its state changes.

The history table is the only state. A micro-batch only tells which snapshot
days changed: these days, and the later ones the history already holds, are
read again from the landed snapshots and replayed against the history before
them. So a day that arrives in several batches, a late or corrected landing, a
replayed batch and a restart all give the same partitions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelterlens.operators import changes as C
from shelterlens.plans import pipelines as PL
from shelterlens.schemas import STATUS_SCHEMA
from shelterlens.sinks import files as FS
from shelterlens.sources import snapshots as SN


def apply_snapshots(batch: DataFrame, base_history: DataFrame, history_root: str,
                    landed: Callable[[], DataFrame] | None = None) -> list[dt.date]:
    """Apply one batch of snapshot rows to the history; returns the replaced history dates."""
    spark = batch.sparkSession
    days = sorted(r[0] for r in batch.select("snapshot_date").distinct().collect())
    if not days:
        return []
    first = days[0]
    written = FS.read_partitioned(spark, history_root, STATUS_SCHEMA)
    held = sorted(r[0] for r in written.select("stateUpdateDt").distinct().collect())
    last = max([days[-1], *(d - dt.timedelta(days=1) for d in held)])
    source = landed() if landed is not None else batch
    states = SN.snapshot_states(source.where(F.col("snapshot_date").between(F.lit(first), F.lit(last))))
    history = PL.history_table(spark, base_history, history_root)
    appended = PL.cut_lineage(C.rebuild_history(history, states, first))
    replaced = {r[0] for r in appended.select("stateUpdateDt").distinct().collect()}
    replaced |= {d + dt.timedelta(days=1) for d in days}
    replaced |= {d for d in held if d > first}
    FS.replace_partitions(appended, history_root, "stateUpdateDt", sorted(replaced))
    return sorted(replaced)


def start_status_stream(snapshot_stream: DataFrame, base_history: DataFrame, history_root: str, checkpoint: str,
                        landed: Callable[[], DataFrame] | None = None, available_now: bool = True,
                        processing_time: str | None = None) -> StreamingQuery:
    """Start the change-capture stream; ``landed`` reads all snapshots landed so far."""
    writer = (snapshot_stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, _id: apply_snapshots(df, base_history, history_root, landed)))
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(
        availableNow=available_now)
    return writer.start()
