"""The analytics table and its report counts kept current from newly loaded rows alone.

A store under one folder holds what earlier batches took in, each batch in a folder of its own:

- ``seen``: a fingerprint of every distinct raw row and of the version it decodes to, with the
  day it was loaded on. It is split by the month of the happen day, which is part of the row, so a
  load day is compared with the months that it covers, not with all history.
- ``versions``: the decoded versions that no batch before had.
- ``counts``, ``days``, ``photos``: what the reports need of the batch, as sums and maxima that can be merged.

Only raw rows that were never seen are decoded. A batch reads the folders of the batches
before it and replaces its own, so a replay after a restart changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelterlens.operators import analytics as A
from shelterlens.operators import cube as CB
from shelterlens.schemas import ANALYTICS_COLUMNS, RAW_SCHEMA
from shelterlens.session import new_run_dir
from shelterlens.sinks.files import read_partitioned
from shelterlens.streaming.sources import stream_table

KEY = "struct<a:bigint,b:bigint>"
SEEN = f"raw {KEY}, version {KEY}, day date, batch bigint, month string"


def fingerprint(columns: list[str]) -> Column:
    """128 bits that tell rows apart by the given columns, nulls included."""
    # A hash passes over nulls, so it also gets the places where they are.
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    return F.struct(F.xxhash64(nulls, *columns).alias("a"), F.xxhash64(F.lit("second"), nulls, *columns).alias("b"))


def _month(day: str = "happenDt") -> Column:
    return F.coalesce(F.date_format(day, "yyyy-MM"), F.lit("none"))


def _write(df: DataFrame, root: str, part: str, batch_id: int) -> DataFrame:
    """Replace one batch's folder of a part of the store, split by month where it has one; returns it read back."""
    path = os.path.join(root, part, f"batch={batch_id}")
    writer = df.write.mode("overwrite")
    (writer.partitionBy("month") if "month" in df.columns else writer).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def take_in(batch: DataFrame, batch_id: int, root: str) -> None:
    """Add a batch of raw rows to the store."""
    spark = batch.sparkSession
    rows = (batch.groupBy(*A.DECODE_INPUT)
            .agg(F.min("created_date").alias("day"), F.count("*").alias("copies"), F.max("popfile").alias("popfile"))
            .select("*", fingerprint(A.DECODE_INPUT).alias("raw"), _month().alias("month")))
    rows = _write(rows, root, "incoming", batch_id)
    months = [r[0] for r in rows.select("month").distinct().collect()]
    earlier = (F.col("batch") < batch_id) & F.col("month").isin(months)
    seen = (read_partitioned(spark, os.path.join(root, "seen"), SEEN).where(earlier)
            .groupBy("raw").agg(F.first("version").alias("version"), F.min("day").alias("known_day")))
    compared = rows.join(seen, "raw", "left")

    # Rows that are new are decoded. Of the others only an earlier load day is news.
    fresh = compared.where("version is null")
    decoded = (A.decode_notices(fresh.select(*A.DECODE_INPUT, "raw", "day"), keep=("raw", "day"))
               .select("*", fingerprint(ANALYTICS_COLUMNS).alias("version"), _month().alias("month")))
    decoded = _write(decoded, root, "decoded", batch_id)
    columns = ["raw", "version", "day", "month"]
    _write(decoded.select(columns).union(compared.where("day < known_day").select(columns)), root, "seen", batch_id)

    known = read_partitioned(spark, os.path.join(root, "seen"), SEEN).where(earlier).select("version").distinct()
    new = (decoded.dropDuplicates(["version"]).join(known, "version", "left_anti")
           .select(*ANALYTICS_COLUMNS, "version", "month"))
    new = _write(new, root, "versions", batch_id)
    _write(CB.report_counts(new), root, "counts", batch_id)
    _write(CB.day_counts(rows, F.col("copies")), root, "days", batch_id)
    _write(rows.groupBy("desertionNo").agg(F.max("popfile").alias("popfile")), root, "photos", batch_id)


def _empty_versions(spark: SparkSession) -> DataFrame:
    return A.decode_notices(spark.createDataFrame([], RAW_SCHEMA))


def versions(spark: SparkSession, root: str) -> DataFrame:
    """All decoded versions, each once, with the fingerprint that identifies it."""
    schema = _empty_versions(spark).withColumn("version", F.lit(None).cast(KEY)).schema
    return read_partitioned(spark, os.path.join(root, "versions"), schema).select(*ANALYTICS_COLUMNS, "version")


def analytics_table(spark: SparkSession, root: str) -> DataFrame:
    """All decoded versions with the first day on which each was loaded."""
    seen = read_partitioned(spark, os.path.join(root, "seen"), SEEN)
    first = seen.groupBy("version").agg(F.min("day").alias("first_day"))
    return versions(spark, root).join(first, "version").drop("version")


def report_counts(spark: SparkSession, root: str) -> DataFrame:
    """The counts of every report grouping, summed over all batches."""
    schema = CB.report_counts(_empty_versions(spark)).schema
    sums = [F.sum(c).cast("bigint").alias(c) for c in ("n", "closed", "with_age")]
    return read_partitioned(spark, os.path.join(root, "counts"), schema).groupBy(*CB.DIMS, "gid").agg(*sums)


def day_counts(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows per happen day, summed over all batches."""
    parts = read_partitioned(spark, os.path.join(root, "days"), "happenDt date, n bigint, in_care bigint")
    return parts.groupBy("happenDt").agg(*[F.sum(c).cast("bigint").alias(c) for c in ("n", "in_care")])


def photos(spark: SparkSession, root: str) -> DataFrame:
    """One photo per notice: the greatest of all its rows."""
    parts = read_partitioned(spark, os.path.join(root, "photos"), "desertionNo bigint, popfile string")
    return parts.groupBy("desertionNo").agg(F.max("popfile").alias("popfile"))


def start_upkeep(raw_stream: DataFrame, root: str, checkpoint: str, available_now: bool = True,
                 processing_time: str | None = None) -> StreamingQuery:
    """Start the stream that takes newly loaded raw rows into the store."""
    writer = (raw_stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: take_in(df, batch_id, root)))
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(
        availableNow=available_now)
    return writer.start()


def analytics_upkeep_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the raw notice table into the analytics table; returns its versions with their first load day."""
    run = new_run_dir(spark, "analytics_upkeep_stream")
    root = os.path.join(run, "store")
    start_upkeep(stream_table(spark, tables_dir, "animal_info"), root, os.path.join(run, "checkpoint")).awaitTermination()
    return analytics_table(spark, root)
