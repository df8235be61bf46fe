"""From raw documents to packed training sequences.

Every stage takes (spark, docs, tables) and returns a DataFrame. Its result is
written as Parquet and read back as the next stage's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shelterlens.llm import curve_packing, host_rules, line_dedup, near_duplicates, source_mix
from shelterlens.llm.store import keep
from shelterlens.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return host_rules.keep_good(docs)


def repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take out lines that stand elsewhere too."""
    return line_dedup.drop_repeats(docs)


def near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def source_weights(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat and leave out documents until the sources have their target sizes."""
    return source_mix.repeat(docs)


def packing(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut the documents into token sequences of one length."""
    return curve_packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], curve_packing.VOCABULARY))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", repeated_lines),
    ("near-duplicates", near_copies),
    ("source mix", source_weights),
    ("packing", packing),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the stored documents; returns the packed pieces."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
