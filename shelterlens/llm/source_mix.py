"""Mix sources to target weights: capped water-filling, then seeded repetition.

Sources share a number of words by weight. A source stops at ``epochs`` times its
own size and what it leaves goes to the others by weight, until nobody is above.
A source that has to supply 1.4 times its size takes every document once and as
many again, in the order of a seeded hash, as come nearest to the rest. The hash
that ends the order is found from sums over 4096 hash ranges and then inside one
of them, so no source is ever sorted whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelterlens.llm.store import WORD, keep, quoted, without
from shelterlens.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
SHARE, EPOCHS, SEED = 1.5, 2.0, 17
_RANGE_BITS = 12


def size_of(text: Column) -> Column:
    """Words of a text; none for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def _ticket(id_col: str, text_col: str, seed: int) -> Column:
    """The place of a row in its source's seeded order. Equal rows share a place."""
    return F.xxhash64(F.lit(seed), F.col(quoted(id_col)).cast("string"), F.lit("\n"), F.col(quoted(text_col)))


def _range(ticket: str) -> Column:
    return F.shiftright(F.col(ticket), 64 - _RANGE_BITS)


def fill(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
         epochs: float = EPOCHS) -> DataFrame:
    """Add ``target`` to a table (source, source_size) with one row per source.

    Weights repeat over the sources in code point order, null last. Sources fill
    up in the order of capacity per weight: the first that can hold its part of
    what the earlier ones leave sets the level for all after it.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    every = Window.partitionBy(F.lit(0))
    weight = F.get(F.array(*map(F.lit, map(float, weights))), (F.row_number().over(by_name) - 1) % len(weights))
    caps = sizes.select("*", weight.alias("weight"), (F.col("source_size") * epochs).alias("cap"),
                        (F.sum("source_size").over(every) * share).alias("words"))
    order = Window.orderBy(F.col("cap") / F.col("weight"), "source")
    before = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = caps.select("*", ((F.col("words") - before) / left).alias("level"))
    holds = F.when(F.col("level") <= F.col("cap") / F.col("weight"),
                   F.struct(F.col("cap") / F.col("weight"), "source", "level"))
    level = F.min(holds).over(every)["level"]
    return (levels.select("*", (level * F.col("weight")).alias("part"))
            .select("source", "source_size", F.least("cap", F.coalesce("part", "cap")).alias("target")))


def repetitions(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: whole repetitions of all documents, and where one more repetition ends.

    ``rows`` holds (source, size, ticket). A document gets one more repetition if
    its hash range lies before ``last_range``, or in it and its ticket is not above
    ``last_ticket``.
    """
    whole = F.floor(F.try_divide("target", "source_size"))
    plan = targets.select("*", F.coalesce(whole, F.lit(0)).cast("long").alias("whole")).select(
        "*", (F.col("target") - F.col("whole") * F.col("source_size")).alias("rest"))
    ranges = rows.groupBy("source", _range("ticket").alias("range")).agg(F.sum("size").alias("size"))
    upto = F.sum("size").over(Window.partitionBy("source").orderBy("range"))
    plan = plan.withColumnRenamed("source", "of")
    same = F.col("source").eqNullSafe(F.col("of"))
    last = (ranges.select("*", upto.alias("upto")).join(plan.select("of", "rest"), same).where("upto > rest")
            .groupBy("of", "rest").agg(F.min(F.struct("range", (F.col("upto") - F.col("size")).alias("before"))).alias("x"))
            .select("of", "rest", "x.range", "x.before"))
    last = keep(last, "source-mix")
    inside = rows.join(last, same & (_range("ticket") == F.col("range")))
    middle = (F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("ticket", "size")
                                                   .rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2)
    ends = (inside.select("of", "ticket", "rest", middle.alias("middle")).where("middle <= rest")
            .groupBy("of").agg(F.max("ticket").alias("last_ticket")))
    last = last.select(F.col("of").alias("last_of"), F.col("range").alias("last_range"))
    ends = ends.withColumnRenamed("of", "end_of")
    return (plan.join(last, F.col("of").eqNullSafe(F.col("last_of")), "left")
            .join(ends, F.col("of").eqNullSafe(F.col("end_of")), "left").drop("last_of", "end_of"))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights: Sequence[float] = WEIGHTS, share: float = SHARE, epochs: float = EPOCHS,
        seed: int = SEED) -> DataFrame:
    """Add source_size, target and copies to every document; 0 copies leave it out of the mix.

    Null is a source of its own, null texts have no words, and rows equal in id and
    text are repeated alike. An empty table gives an empty result. Input columns
    named like a result column are replaced.
    """
    source, ticket = F.col(quoted(source_col)), _ticket(id_col, text_col, seed)
    rows = keep(docs.select(source.alias("source"), size_of(F.col(quoted(text_col))).alias("size"),
                            ticket.alias("ticket")), "source-mix")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = keep(repetitions(rows, fill(sizes, weights, share, epochs)), "source-mix")
    plan = plan.select(*[F.col(c).alias(f"_{c}") for c in plan.columns])
    columns = [F.col(quoted(c)) for c in without(docs, ["source_size", "target", "copies"]).columns]
    placed = docs.select("*", ticket.alias("_ticket")).join(plan, source.eqNullSafe(F.col("_of")), "left")
    again = (_range("_ticket") < F.col("_last_range")) | (
        (_range("_ticket") == F.col("_last_range")) & (F.col("_ticket") <= F.col("_last_ticket")))
    return placed.select(*columns, F.col("_source_size").alias("source_size"), F.col("_target").alias("target"),
                         (F.col("_whole") + F.coalesce(again, F.lit(False)).cast("long")).alias("copies"))


def repeat(docs: DataFrame) -> DataFrame:
    """The mix itself: every document as often as it is taken, with its columns as they are."""
    row = docs.select(F.struct(*[F.col(quoted(c)) for c in docs.columns]).alias("row"),
                      "doc_id", "text", "source")
    return (mix(row).where("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*"))


def document_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Size, source target and words taken of every stored document."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "source")
    sized = docs.select("*", size_of(F.col("text")).alias("size"))
    return mix(sized).select("doc_id", "source", "size", "source_size", "target",
                             (F.col("size") * F.col("copies")).alias("taken"))
