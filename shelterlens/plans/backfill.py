"""Fill gaps in the raw notice table from the archived daily snapshots."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterlens.operators import fetchlog as L
from shelterlens.operators import quality as Q
from shelterlens.plans.pipelines import raw_table
from shelterlens.schemas import NOTICE_FIELDS, RAW_COLUMNS, RAW_SCHEMA
from shelterlens.session import new_run_dir
from shelterlens.sinks import files as FS
from shelterlens.sources import snapshots as SN
from shelterlens.sources import tables as T


def backfill(spark: SparkSession, snapshots: DataFrame, base_raw: DataFrame, raw_root: str, work_root: str) -> DataFrame:
    """Append every archived day that the raw table lacks; returns (snapshot_date, appended, quarantined).

    The raw table is ``base_raw`` with what was appended under ``raw_root``. Rows
    whose id or dates don't parse are kept with their reason under
    ``work_root/checked/valid=false``, the others are typed and appended once each.
    A second run finds no gap and appends nothing.
    """
    loaded = raw_table(spark, base_raw, raw_root).select(F.col("created_date").alias("snapshot_date")).distinct()
    missing = SN.latest_landing(snapshots.join(loaded, "snapshot_date", "left_anti"))
    path = os.path.join(work_root, "checked")
    rows = Q.with_validation(missing).select("snapshot_date", "landed_at", "row_index", *NOTICE_FIELDS, "reason", "valid")
    rows.write.partitionBy("valid").parquet(path)
    checked = spark.read.schema(rows.schema).parquet(path)
    typed = L.type_notices(checked.where("valid").select(*NOTICE_FIELDS, F.col("snapshot_date").alias("created_date")))
    new = os.path.join(work_root, "new")
    typed.select(*RAW_COLUMNS).distinct().write.parquet(new)
    new_rows = spark.read.schema(RAW_SCHEMA).parquet(new)
    FS.append_partitioned(new_rows, raw_root, "created_date")
    appended = new_rows.groupBy(F.col("created_date").alias("snapshot_date")).agg(F.count("*").alias("appended"))
    bad = checked.groupBy("snapshot_date").agg(F.count_if(~F.col("valid")).alias("quarantined"))
    return bad.join(appended, "snapshot_date", "left").select(
        "snapshot_date", F.coalesce("appended", F.lit(0)).alias("appended"), "quarantined")


def raw_backfill_from_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every archived snapshot whose day the raw table lacks; returns the appended rows."""
    run = new_run_dir(spark, "raw_backfill_from_archive")
    raw_root = os.path.join(run, "animal_info")
    report = backfill(spark, T.notice_snapshots(spark, tables_dir), T.animal_info(spark, tables_dir), raw_root, run)
    report.write.parquet(os.path.join(run, "report"))
    return FS.read_partitioned(spark, raw_root, RAW_SCHEMA).select(*RAW_COLUMNS)


_DATES = ["happenDt", "noticeSdt", "noticeEdt"]
_VALID = " AND ".join(f"({d} IS NULL OR (regexp_full_match({d}, '[0-9]{{8}}') AND try_strptime({d}, '%Y%m%d') IS NOT NULL))"
                      for d in _DATES)
_TYPED = ", ".join("CAST(desertionNo AS BIGINT) AS desertionNo" if c == "desertionNo"
                   else f"CAST(strptime({c}, '%Y%m%d') AS DATE) AS {c}" if c in _DATES else c for c in NOTICE_FIELDS)

RAW_BACKFILL_FROM_ARCHIVE_SQL = f"""
WITH latest AS (SELECT * FROM notice_snapshots s
                WHERE landed_at = (SELECT max(landed_at) FROM notice_snapshots t WHERE t.snapshot_date = s.snapshot_date)
                  AND snapshot_date NOT IN (SELECT created_date FROM animal_info WHERE created_date IS NOT NULL)),
valid AS MATERIALIZED (SELECT * FROM latest WHERE regexp_full_match(desertionNo, '[0-9]+')
                       AND TRY_CAST(desertionNo AS BIGINT) IS NOT NULL AND {_VALID})
SELECT DISTINCT {_TYPED}, snapshot_date AS created_date FROM valid
"""
