"""Fetched notices brought into the standard fields, with a report of what the API changed.

The items are kept as variants, so a field that the API adds, drops or sends as another type
doesn't break the parsing. It shows in the report instead.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelterlens.operators import fetchlog as L
from shelterlens.schemas import NOTICE_FIELDS
from shelterlens.session import new_run_dir
from shelterlens.sources import tables as T

RUN = ["run_kind", "run_ts"]


def reply_items(responses: DataFrame, keep: list[str] = RUN) -> DataFrame:
    """(keep, item): every notice of the readable replies, a JSON object as a variant."""
    readable = (F.col("http_status") == 200) & ~F.col("body").contains(L.KEY_ERROR_TEXT)
    listed = L.item_variants(responses.where(readable), keep)
    # For a plain explode, Spark would first look for empty lists and parse every body for that too.
    return listed.select(*keep, F.explode_outer("items").alias("item")).where(L.is_object("item"))


def standard_notices(items: DataFrame, keep: list[str] = RUN) -> DataFrame:
    """The items with the 23 standard fields as text, in their order; absent ones are null."""
    text = [F.try_variant_get("item", f"$.{name}", "string").alias(name) for name in NOTICE_FIELDS]
    return items.select(*keep, *text)


def field_report(items: DataFrame) -> DataFrame:
    """Per run and field: in how many items it is present, null or not text, and whether that is new.

    Every standard field has a row for each run, and so has every other name found in its items.
    Fields are counted before they are shuffled, so the result grows with the runs alone.
    """
    fields = F.map_entries(F.try_variant_get("item", "$", "map<string,variant>"))
    kinds = F.transform(fields, lambda e: F.struct(e["key"].alias("field"), F.schema_of_variant(e["value"]).alias("kind")))
    # One more entry without a name counts the items.
    own = F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit("STRING").alias("kind")))
    null = F.col("kind").isin("VOID", "NULL")
    counted = (items.select(*RUN, F.inline(F.concat(own, kinds))).groupBy(*RUN, "field")
               .agg(F.count("*").alias("present"), F.count_if(null).alias("nulls"),
                    F.count_if(~null & (F.col("kind") != "STRING")).alias("retyped")))
    # A run's entry without a name gives its items, and a row without counts for each standard field.
    unnamed = F.col("field").isNull()
    items_of_run = F.max(F.when(unnamed, F.col("present"))).over(Window.partitionBy(*RUN))
    names = F.when(unnamed, F.array(*[F.lit(name) for name in NOTICE_FIELDS])).otherwise(F.array("field"))
    count = lambda c: F.when(unnamed, 0).otherwise(F.col(c)).alias(c)
    rows = (counted.where("run_kind is not null and run_ts is not null").withColumn("items", items_of_run)
            .select(*RUN, F.explode(names).alias("field"), "items", count("present"), count("nulls"), count("retyped"))
            .groupBy(*RUN, "field").agg(*[F.max(c).alias(c) for c in ("items", "present", "nulls", "retyped")]))
    status = (F.when(~F.col("field").isin(NOTICE_FIELDS), "new").when(F.col("present") == 0, "missing")
              .when(F.col("retyped") > 0, "retyped").when(F.col("present") < F.col("items"), "partial").otherwise("ok"))
    return rows.withColumn("status", status)


def response_schema_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all fetched notices in the standard fields; returns the report of the fields per run."""
    root = new_run_dir(spark, "response_schema_repair")
    items = reply_items(T.all_responses(spark, tables_dir))
    standard_notices(items).write.partitionBy("run_kind").parquet(os.path.join(root, "notices"))
    return field_report(items)
