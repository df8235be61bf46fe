"""The notice API followed as a stream of logged replies.

Replies arrive in any order and in any batches, so a reply may be there before it is known
whether the fetch ever asked for its page. Each batch therefore keeps, in a folder of its own,
the first usable reply of every page it holds, and which dates it touched. Which pages were
needed is worked out when the notices are read. A replayed batch replaces its own folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelterlens.operators import fetchlog as L
from shelterlens.operators.quality import parse_id, strict_date
from shelterlens.plans.fetch_runs import ATTEMPTS, DATE, fetched_pages, usable_replies
from shelterlens.session import new_run_dir
from shelterlens.sinks.files import read_partitioned
from shelterlens.streaming.sources import stream_table

PAGES = ("run_id bigint, request_date string, page_no int, attempts int, item_count bigint, `full` boolean, "
         "body string, batch bigint")
FIELDS = ["kindCd", "processState", "specialMark", "careNm", "orgNm"]


def take_replies(batch: DataFrame, batch_id: int, root: str) -> None:
    """Keep what a batch of API replies adds: usable pages, and the dates that were asked for."""
    usable_replies(batch).write.mode("overwrite").parquet(os.path.join(root, "pages", f"batch={batch_id}"))
    batch.select(*DATE).distinct().write.mode("overwrite").parquet(os.path.join(root, "dates", f"batch={batch_id}"))


def needed_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page that a fetch asks for, with the first usable reply over all batches."""
    page = F.struct("attempts", "item_count", "full", "body")
    usable = (read_partitioned(spark, os.path.join(root, "pages"), PAGES)
              .groupBy(*DATE, "page_no").agg(F.min(page).alias("p")).select(*DATE, "page_no", "p.*"))
    dates = read_partitioned(spark, os.path.join(root, "dates"), "run_id bigint, request_date string, batch bigint")
    return fetched_pages(dates, usable)


def page_notices(pages: DataFrame) -> DataFrame:
    """One row per notice on the given pages, in the order of its list.

    ``date_complete`` is false where a page of the same run and date never gave a usable reply.
    """
    failed = (pages.where("item_count is null").select(*DATE).distinct().withColumn("failed", F.lit(True)))
    replies = pages.where("item_count > 0").select(*DATE, "page_no", "body", F.lit(200).alias("http_status"))
    items = (L.classify_responses(replies).select(*DATE, "page_no", F.posexplode("items").alias("place", "n"))
             .join(failed, DATE, "left"))
    return items.select(
        *DATE, "page_no", (F.col("place") + 1).alias("item_no"), parse_id(F.col("n.desertionNo")).alias("desertionNo"),
        strict_date(F.col("n.happenDt")).alias("happenDt"), *[F.col(f"n.{c}").alias(c) for c in FIELDS],
        F.col("failed").isNull().alias("date_complete"))


def start_reply_stream(replies: DataFrame, root: str, checkpoint: str, available_now: bool = True,
                       processing_time: str | None = None) -> StreamingQuery:
    """Start following a stream of API replies."""
    writer = (replies.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: take_replies(df, batch_id, root)))
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(
        availableNow=available_now)
    return writer.start()


def api_notice_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the logged API replies; returns the notices on all pages that the fetch runs asked for."""
    run = new_run_dir(spark, "api_notice_stream")
    root = os.path.join(run, "replies")
    start_reply_stream(stream_table(spark, tables_dir, "api_replies"), root, os.path.join(run, "checkpoint")).awaitTermination()
    return page_notices(needed_pages(spark, root))
