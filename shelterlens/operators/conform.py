"""Shaping loaded frames before they are stored: column order, index columns, NaN, date text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns in ``schema`` order and types; missing ones (e.g. an absent comment) become null.

    Columns not in ``schema`` are dropped. Names match case-insensitively.
    """
    have = {c.lower(): c for c in df.columns}
    cols = []
    for f in schema.fields:
        src = have.get(f.name.lower())
        col = F.col(f"`{src}`").cast(f.dataType) if src else F.lit(None).cast(f.dataType)
        cols.append(col.alias(f.name))
    return df.select(*cols)


def drop_index_columns(df: DataFrame, rename_to: str | None = None) -> DataFrame:
    """Drop (or rename) a written-out row index: a column named like ``unnamed`` or Spark's ``_c0``."""
    index = [c for c in df.columns if "unnamed" in c.lower() or c == "_c0" or c.strip("\ufeff") == ""]
    if rename_to is not None:
        for c in index[:1]:
            df = df.withColumnRenamed(c, rename_to)
        return df
    return df.drop(*index)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c), c).alias(f.name)
        cols.append(c)
    return df.select(*cols)


def format_dates(df: DataFrame, epoch_ms_cols: tuple[str, ...] = ()) -> DataFrame:
    """Render every date column, and the given epoch-millisecond columns, as ``yyyy-MM-dd`` text."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.DateType):
            c = F.date_format(c, "yyyy-MM-dd").alias(f.name)
        elif f.name in epoch_ms_cols:
            c = F.date_format(F.to_date(F.timestamp_millis(c.cast("long"))), "yyyy-MM-dd").alias(f.name)
        cols.append(c)
    return df.select(*cols)
