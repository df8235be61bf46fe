"""A compact form of the raw notice table: one row per unchanged stretch of load days.

The daily load repeats every notice of the last month, so most rows differ from
an earlier one only in their load day. The compacted table keeps each content once
per unbroken stretch of load days. The list of load days is stored beside it, and
with it the distinct rows of the original can be restored.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelterlens.schemas import NOTICE_FIELDS
from shelterlens.session import new_run_dir
from shelterlens.sources import tables as T


def load_days(raw: DataFrame) -> DataFrame:
    """(day, n): the load days of the table, numbered in order. One row a day, so one task can number them."""
    days = raw.where(F.col("created_date").isNotNull()).select(F.col("created_date").alias("day")).distinct()
    return days.select("day", F.row_number().over(Window.orderBy("day")).alias("n"))


def compact(raw: DataFrame, days: DataFrame) -> DataFrame:
    """The 23 notice fields with first_day, last_day and load_days of each stretch.

    Rows of equal content meet in one group, whose day numbers combine before the
    shuffle; a group's array is no longer than the list of load days. Rows without a
    load day belong to no stretch and are left out.
    """
    numbered = raw.join(F.broadcast(days), F.col("created_date") == F.col("day"))
    content = (numbered.groupBy(*NOTICE_FIELDS)
               .agg(F.sort_array(F.collect_set(F.struct("n", "day"))).alias("loaded")))
    # A gap before a day starts a stretch, a gap after it ends one.
    starts = F.filter("loaded", lambda d, i: (i == 0) | (F.get("loaded", i - 1)["n"] < d["n"] - 1))
    ends = F.filter("loaded", lambda d, i: F.coalesce(F.get("loaded", i + 1)["n"] > d["n"] + 1, F.lit(True)))
    stretches = content.select(*NOTICE_FIELDS, F.explode(
        F.zip_with(starts, ends, lambda a, b: F.struct(a.alias("first"), b.alias("last")))).alias("s"))
    return stretches.select(*NOTICE_FIELDS, F.col("s.first.day").alias("first_day"), F.col("s.last.day").alias("last_day"),
                            (F.col("s.last.n") - F.col("s.first.n") + 1).cast("bigint").alias("load_days"))


def restore(compacted: DataFrame, days: DataFrame) -> DataFrame:
    """The distinct raw rows that ``compacted`` stands for."""
    every = compacted.select(*NOTICE_FIELDS, F.explode(F.sequence("first_day", "last_day")).alias("day"))
    return every.join(F.broadcast(days.select("day")), "day").select(*NOTICE_FIELDS, F.col("day").alias("created_date"))


def raw_table_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the compacted raw table and its load days to a new place; returns the compacted table."""
    root = new_run_dir(spark, "raw_table_compaction")
    raw = T.animal_info(spark, tables_dir)
    load_days(raw).write.parquet(os.path.join(root, "load_days"))
    days = spark.read.parquet(os.path.join(root, "load_days"))
    compact(raw, days).write.parquet(os.path.join(root, "animal_info"))
    return spark.read.parquet(os.path.join(root, "animal_info"))


RAW_TABLE_COMPACTION_SQL = f"""
WITH days AS (SELECT created_date, row_number() OVER (ORDER BY created_date) AS n
              FROM (SELECT DISTINCT created_date FROM animal_info)),
r AS (SELECT DISTINCT * FROM animal_info),
g AS (SELECT r.*, n - row_number() OVER (PARTITION BY {", ".join(NOTICE_FIELDS)} ORDER BY n) AS stretch
      FROM r JOIN days USING (created_date))
SELECT {", ".join(NOTICE_FIELDS)}, min(created_date) AS first_day, max(created_date) AS last_day, count(*) AS load_days
FROM g GROUP BY {", ".join(NOTICE_FIELDS)}, stretch
"""
