"""Intermediate tables and column helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelterlens.session import new_run_dir

#: A word is a run of characters other than ASCII white space.
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def keep(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` to a fresh folder in the shared work folder and read it back.

    The copy survives lost executors, is computed once however often it is read,
    and has a known size, so the optimizer broadcasts it only where it fits.
    ``options`` go to the Parquet writer.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without(df: DataFrame, names: list[str]) -> DataFrame:
    """``df`` without the columns that a result is about to add under the same names."""
    taken = {n.lower() for n in names}
    return df.select([F.col(quoted(c)) for c in df.columns if c.lower() not in taken])


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def words(text: Column) -> Column:
    """The words of a text in order; none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")
