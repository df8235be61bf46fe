"""Reports declared as a name and SQL text, for users who add reports without code.

The texts read two tables, ``raw_data.animal_info`` and
``analytics.animal_analytics``. The second holds each notice once, decoded from its
newest row.
"""

from __future__ import annotations

import json
import os
from collections.abc import Mapping
from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterlens.operators import analytics as A
from shelterlens.schemas import ANALYTICS_COLUMNS
from shelterlens.session import new_run_dir, small_tasks
from shelterlens.sinks.documents import JSON_KEEP_NULLS
from shelterlens.sources import tables as T

#: The catalog that is published when no other is given: a JSON object of names and SQL texts.
CATALOG = Path(__file__).with_name("sql_reports.json")


def current_analytics(raw: DataFrame) -> DataFrame:
    """One decoded row per notice, from its greatest (created_date, processState, kindCd), nulls lowest."""
    first = ["created_date", "processState", "kindCd"]
    rest = [c for c in raw.columns if c not in (*first, "desertionNo")]
    newest = raw.groupBy("desertionNo").agg(F.max(F.struct(*first, *rest)).alias("row")).select("desertionNo", "row.*")
    return A.decode_notices(newest).select(*ANALYTICS_COLUMNS)


def define_tables(spark: SparkSession, paths: Mapping[str, str], root: str) -> None:
    """Make Parquet tables known to SQL by their full names; new databases get a folder under ``root``."""
    for name, path in paths.items():
        database = name.split(".")[0]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{os.path.join(root, database)}'")
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{path}`")


def publish_sql_reports(spark: SparkSession, catalog: Mapping[str, str], root: str) -> DataFrame:
    """Run every SQL text and write its rows as JSON under ``root/report=<name>``; returns (report, record).

    All texts are written by one job. An empty catalog publishes nothing.
    """
    reports = [spark.sql(text).select(F.lit(name).alias("report"), F.to_json(F.struct("*"), JSON_KEEP_NULLS).alias("record"))
               for name, text in catalog.items()]
    schema = "record string, report string"
    rows = reduce(DataFrame.union, reports, spark.createDataFrame([], schema).select("report", "record"))
    rows.write.partitionBy("report").parquet(root)
    return spark.read.schema(schema).parquet(root).select("report", "record")


def sql_report_catalog(spark: SparkSession, tables_dir: str, catalog: Mapping[str, str] | None = None) -> DataFrame:
    """Publish the reports of a catalog (by default the stored one); returns their rows."""
    run = new_run_dir(spark, "sql_report_catalog")
    analytics = os.path.join(run, "animal_analytics")
    with small_tasks(spark):
        current_analytics(T.animal_info(spark, tables_dir)).write.parquet(analytics)
    define_tables(spark, {"raw_data.animal_info": T.table_path(tables_dir, "animal_info"),
                          "analytics.animal_analytics": analytics}, run)
    chosen = json.loads(CATALOG.read_text("utf-8")) if catalog is None else catalog
    return publish_sql_reports(spark, chosen, os.path.join(run, "reports"))
