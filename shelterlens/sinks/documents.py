"""Document sinks: whole-report documents, size-bounded chunks, keyed collections.

A document is a JSON text. Rows are rendered with ``to_json`` keeping null
fields, and ordered inside each document by sorting an array of
(sort key, json) pairs, since ``collect_list`` has no defined order.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

JSON_KEEP_NULLS = {"ignoreNullFields": "false"}


def row_json(df: DataFrame) -> Column:
    """Compact JSON object of every column, nulls written as null."""
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]), JSON_KEEP_NULLS)


def sort_key(keys: list[tuple[str, bool]]) -> Column:
    """A struct that sorts ascending in the order ``keys`` describe.

    ``keys`` are (column, descending) pairs; descending columns must be numeric
    and are negated. Ascending columns sort nulls first, as structs do.
    """
    return F.struct(*[(-F.col(c) if desc else F.col(c)).alias(f"k{i}") for i, (c, desc) in enumerate(keys)])


def _ordered_json(report: DataFrame, keys: list[tuple[str, bool]]) -> Column:
    """Array of the report's row JSON texts in ``keys`` order (ties by the text itself)."""
    pairs = F.collect_list(F.struct(sort_key(keys).alias("k"), row_json(report).alias("json")))
    return F.transform(F.sort_array(pairs), lambda p: p["json"])


def _wrap(rows: Column) -> Column:
    return F.concat(F.lit('{"data":['), F.array_join(rows, ","), F.lit("]}"))


def report_document(report: DataFrame, name: str, keys: list[tuple[str, bool]]) -> DataFrame:
    """The whole report as one ``{"data": [...]}`` document, rows in ``keys`` order.

    For aggregated reports only: the rows meet in one array, sorted there.
    Empty input gives ``{"data":[]}``.
    """
    packed = report.agg(_ordered_json(report, keys).alias("rows"))
    return packed.select(F.lit(name).alias("doc_id"), _wrap(F.col("rows")).alias("body"))


def chunked_documents(report: DataFrame, name: str, keys: list[tuple[str, bool]],
                      target_bytes: int = 20000) -> DataFrame:
    """Split an ordered report into ``<name>_<i>`` documents of about ``target_bytes`` each.

    size = UTF-8 bytes of all row JSON texts; n = ceil(size / target);
    r = ceil(rows / n); chunk i holds positions i*r+1 .. (i+1)*r. Empty input
    gives no chunks. One aggregate sorts the (aggregated) report's rows and
    measures them; chunks are slices of that array.
    """
    packed = report.agg(_ordered_json(report, keys).alias("rows"))
    size = F.aggregate("rows", F.lit(0).cast("bigint"), lambda acc, j: acc + F.octet_length(j))
    n_rows = F.size("rows")
    per_chunk = F.ceil(n_rows / F.ceil(size / F.lit(target_bytes)))
    measured = packed.select("rows", per_chunk.cast("int").alias("r"), n_rows.alias("n"))
    chunks = measured.where(F.col("n") > 0).select(
        "rows", "r", F.explode(F.sequence(F.lit(0), F.ceil(F.col("n") / F.col("r")).cast("int") - 1)).alias("i"))
    part = F.slice("rows", F.col("i") * F.col("r") + 1, F.col("r"))
    return chunks.select(
        F.concat(F.lit(f"{name}_"), F.col("i").cast("string")).alias("chunk"),
        F.col("i").cast("int").alias("chunk_index"),
        F.size(part).cast("bigint").alias("row_count"),
        _wrap(part).alias("body"))


def keyed_documents(df: DataFrame, collection: str, key: str, prefix: str, body_cols: list[str]) -> DataFrame:
    """One document per key: (collection, doc_id = prefix + key, JSON body of ``body_cols``).

    When several rows share a key, the greatest body wins, so the last-write
    outcome does not depend on row order.
    """
    body = F.to_json(F.struct(*[F.col(c) for c in body_cols]), JSON_KEEP_NULLS)
    return (df.select(F.col(key), body.alias("body")).groupBy(key).agg(F.max("body").alias("body"))
            .select(F.lit(collection).alias("collection"),
                    F.concat(F.lit(prefix), F.col(key).cast("string")).alias("doc_id"), "body"))


def replace_collection(docs: DataFrame, root: str, collection: str, batch_size: int = 500) -> str:
    """Replace one collection's directory with ``docs``, at most ``batch_size`` per file.

    Only ``root/collection=<name>`` is rewritten, so sibling collections stay.
    Empty input leaves the collection empty. Each output file is one write batch.
    """
    target = os.path.join(root, f"collection={collection}")
    (docs.where(F.col("collection") == collection).drop("collection")
     .write.mode("overwrite").option("maxRecordsPerFile", batch_size).json(target))
    return target
