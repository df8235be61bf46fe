"""Positions of rows in a global order, without sorting everything in one task.

Rows are sorted in ranges, one range a task. Each range's row count, summed over the
ranges before it, tells at which position the range starts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelterlens.session import new_run_dir


def number_rows(df: DataFrame, order: list[Column | str], within: list[str] | None = None,
                name: str = "position") -> DataFrame:
    """``df`` with a column that numbers its rows from 1 in the given order.

    ``within`` names columns whose groups are numbered each from 1. Rows that are equal
    in all of ``order`` get different numbers in no certain order. The sorted rows are
    written to the work folder once, so their numbers stay the same however often the
    result is read.
    """
    groups = within or []
    by = [F.col(c).asc() for c in groups] + [F.col(c) if isinstance(c, str) else c for c in order]
    path = new_run_dir(df.sparkSession, "numbering")
    # The id holds the number of the range in its upper bits and the place in it below.
    (df.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_at", F.monotonically_increasing_id())
     .write.parquet(path))
    rows = df.sparkSession.read.parquet(path).withColumn("_range", F.shiftright("_at", 33))
    before = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("_range", *groups).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
              .select(F.col("_range").alias("_r"), *[F.col(c).alias(f"_g{i}") for i, c in enumerate(groups)],
                      (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift")))
    same = F.col("_range") == F.col("_r")
    for i, c in enumerate(groups):
        same &= F.col(c).eqNullSafe(F.col(f"_g{i}"))
    return rows.join(starts, same).select(*df.columns, (F.col("_at") + F.col("_shift")).alias(name))
