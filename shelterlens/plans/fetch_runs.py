"""Fetch runs judged from their logged replies: which pages were needed, and which runs are whole.

Every requested date is read page by page. A page is tried up to ten times, until a
reply is usable. A page that is not full ends its date, and so does one that never
gave a usable reply. Only runs without such a page are landed for the daily load.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelterlens.operators.fetchlog import classify_responses
from shelterlens.session import new_run_dir
from shelterlens.sources import tables as T

ATTEMPTS = 10
DATE = ["run_id", "request_date"]


def usable_replies(replies: DataFrame) -> DataFrame:
    """Per page, its first usable reply within ten attempts: attempts, item_count, full and body."""
    tried = replies.where(F.col("attempt").between(1, ATTEMPTS) & (F.col("page_no") >= 1))
    found = classify_responses(tried.withColumn("reply", F.col("body")), with_items=False).where("usable")
    first = F.min(F.struct("attempt", "item_count", "reply")).alias("r")
    asked = F.get_json_object("r.reply", "$.response.body.numOfRows").try_cast("bigint")
    return found.groupBy(*DATE, "page_no").agg(first).select(
        *DATE, "page_no", F.col("r.attempt").alias("attempts"), F.col("r.item_count").alias("item_count"),
        F.coalesce(F.col("r.item_count") >= asked, F.lit(False)).alias("full"), F.col("r.reply").alias("body"))


def requested_pages(replies: DataFrame, usable: DataFrame) -> DataFrame:
    """(run_id, request_date, page_no) of every request: the full pages from 1 on, and the page after them."""
    place = F.row_number().over(Window.partitionBy(*DATE).orderBy("page_no"))
    unbroken = (usable.where("full").select(*DATE, "page_no", place.alias("place")).where("page_no = place")
                .groupBy(*DATE).agg(F.max("page_no").alias("full_pages")))
    dates = replies.select(*DATE).distinct().join(unbroken, DATE, "left")
    return dates.select(*DATE, F.explode(F.sequence(F.lit(1), F.coalesce("full_pages", F.lit(0)) + 1)).alias("page_no"))


def fetched_pages(replies: DataFrame, usable: DataFrame) -> DataFrame:
    """One row per requested page; item_count and body are null where all attempts failed."""
    pages = requested_pages(replies, usable).join(usable, [*DATE, "page_no"], "left")
    # The page after a full one was requested too, so only the last page of a date can have failed.
    failed = pages.where("attempts is null").select(*DATE, (F.col("page_no") - 1).alias("page_no"), F.lit(True).alias("cut"))
    return pages.join(failed, [*DATE, "page_no"], "left").select(
        *DATE, "page_no", F.coalesce("attempts", F.lit(ATTEMPTS)).alias("attempts"), "item_count",
        F.coalesce("cut", F.lit(False)).alias("truncated"), "body")


def land_whole_runs(pages: DataFrame, root: str, max_pages: int | None = None) -> DataFrame:
    """Write the bodies of runs without a failed page under ``root/run_id=<id>``; returns the runs left out.

    With ``max_pages``, a run that needs a later page of any date is left out as well.
    """
    bad = F.col("item_count").isNull()
    if max_pages is not None:
        bad = bad | (F.col("page_no") > max_pages)
    left_out = pages.where(bad).select("run_id").distinct()
    pages.join(left_out, "run_id", "left_anti").write.partitionBy("run_id").parquet(root)
    return left_out


def api_fetch_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch every logged run whole and land the complete ones; returns all requested pages."""
    run = new_run_dir(spark, "api_fetch_run")
    replies = T.read_table(spark, tables_dir, "api_replies")
    usable_replies(replies).write.parquet(os.path.join(run, "usable"))
    fetched_pages(replies, spark.read.parquet(os.path.join(run, "usable"))).write.parquet(os.path.join(run, "pages"))
    pages = spark.read.parquet(os.path.join(run, "pages"))
    land_whole_runs(pages, os.path.join(run, "landed"))
    return pages
