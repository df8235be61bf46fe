"""Streaming readers over a warehouse folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shelterlens.sources.tables import read_table


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` under ``root``: one file ``<name>.parquet``, or a folder of parts.

    The schema is taken from the stored table, as a file stream needs one. The path
    is a pattern that fits this one name, since a stream takes a plain path for a folder.
    """
    schema = read_table(spark, root, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(os.path.join(root, f"{name}.parque[t]"))


def stream_folder(spark: SparkSession, folder: str, like: DataFrame, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream every Parquet file of ``folder`` with the schema of ``like``."""
    reader = spark.readStream.schema(like.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
