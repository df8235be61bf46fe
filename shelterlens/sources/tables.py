"""Readers for the stored tables of a notice warehouse folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored Parquet table, ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def animal_info(spark: SparkSession, root: str) -> DataFrame:
    """Raw notice table: one row per notice per load day."""
    return read_table(spark, root, "animal_info")


def animal_status(spark: SparkSession, root: str) -> DataFrame:
    """Append-only state history: (desertionNo, processState, stateUpdateDt)."""
    return read_table(spark, root, "animal_status")


def notice_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Landed daily snapshot rows, every notice field as text."""
    return read_table(spark, root, "notice_snapshots")


def notice_responses(spark: SparkSession, root: str) -> DataFrame:
    """Log of API page responses."""
    return read_table(spark, root, "notice_responses")


def all_responses(spark: SparkSession, root: str) -> DataFrame:
    """The response log with the later polls of its pages."""
    return notice_responses(spark, root).unionByName(read_table(spark, root, "notice_repolls"))


def iso_kr(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "iso_kr")


def family_income_info(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "family_income_info")


def animal_register(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "animal_register")


TABLES = ["animal_info", "animal_status", "notice_snapshots", "notice_responses", "notice_repolls", "iso_kr",
          "family_income_info", "animal_register"]


def register_views(spark: SparkSession, root: str, names: list[str] | None = None) -> list[str]:
    """Register each stored table as a temporary view of the same name, for ``spark.sql``.

    Ad-hoc SQL over the views runs through the same optimizer as the jobs.
    Tables missing from ``root`` are skipped; returns the registered names.
    """
    registered = []
    for name in names or TABLES:
        if os.path.exists(table_path(root, name).replace("file:", "")) or "://" in root:
            read_table(spark, root, name).createOrReplaceTempView(name)
            registered.append(name)
    return registered
