"""The in-care listings at any size: numbered pages, JSON chunks and daily differences.

Nothing here meets in one array or one task: rows are sorted and numbered in ranges
(``operators.numbering``), and pages, chunks and batches are cut from their numbers.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelterlens.functions import decode as D
from shelterlens.operators import analytics as A
from shelterlens.operators import paging as P
from shelterlens.operators import reports as R
from shelterlens.operators.numbering import number_rows
from shelterlens.session import new_run_dir
from shelterlens.sinks.documents import row_json
from shelterlens.sources import tables as T

AS_OF = "2023-06-01"
#: Documents that one write batch holds at most.
BATCH = 500
#: Pages of a listing that are stored together, as the unit that a jump to a page reads.
PAGES_TOGETHER = 100


def collection_of(species: str = "kindCd"):
    """The listing that a species belongs to; null for species without one."""
    return F.when(F.col(species) == D.DOG, F.lit("dog")).when(F.col(species) == D.CAT, F.lit("cat"))


# ---------------------------------------------------------------- chunks

def listing_chunks(listing: DataFrame, target_bytes: int = 20000) -> DataFrame:
    """(collection, chunk_index, chunk, row_count, body): the dog and cat listings in JSON chunks.

    The newest rows come first. With n = ceil(bytes of all rows / target) every chunk of a
    collection holds ceil(rows / n) rows, and the last one what is left. A task only holds the
    chunks it writes. An empty collection has none.
    """
    rows = (listing.select(collection_of().alias("collection"), "happenDt", "desertionNo", row_json(listing).alias("json"))
            .where("collection is not null"))
    numbered = number_rows(rows, [F.desc("happenDt"), F.desc("desertionNo"), F.asc("json")], within=["collection"])
    sizes = numbered.groupBy("collection").agg(F.sum(F.octet_length("json")).alias("size"), F.count("*").alias("n"))
    per_chunk = sizes.select("collection", F.ceil(F.col("n") / F.ceil(F.col("size") / target_bytes)).alias("rows"))
    index = F.floor((F.col("position") - 1) / F.col("rows"))
    chunks = (numbered.join(F.broadcast(per_chunk), "collection").groupBy("collection", index.alias("chunk_index"))
              .agg(F.count("*").alias("row_count"), F.sort_array(F.collect_list(F.struct("position", "json"))).alias("rows")))
    return chunks.select("collection", "chunk_index", F.concat_ws("_", "collection", F.col("chunk_index").cast("string")).alias("chunk"),
                         "row_count", F.concat(F.lit('{"data":['), F.array_join(F.col("rows.json"), ","), F.lit("]}")).alias("body"))


def listing_chunk_export(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Write both in-care listings as numbered JSON chunks of about 20,000 bytes; returns the chunks."""
    root = os.path.join(new_run_dir(spark, "listing_chunk_export"), "documents")
    raw = T.animal_info(spark, tables_dir)
    listing_chunks(R.in_care_listing(A.build_analytics(raw), raw, as_of)).write.parquet(root)
    return spark.read.parquet(root)


# ---------------------------------------------------------------- pages

def write_pages(keys: DataFrame, root: str, size: int = P.PAGE_SIZE) -> None:
    """Store listings (collection, desertionNo, happenDt) in order, with an index of their pages.

    ``root/listing`` holds the rows with their page, a folder for every hundred pages;
    ``root/index`` holds one row a page.
    """
    numbered = number_rows(keys.select("collection", "desertionNo", "happenDt"),
                           [F.desc("happenDt"), F.desc("desertionNo")], within=["collection"])
    rows = numbered.withColumn("page", F.floor((F.col("position") - 1) / size))
    (rows.withColumn("pages", F.floor(F.col("page") / PAGES_TOGETHER)).repartition("collection", "pages")
     .write.partitionBy("collection", "pages").parquet(os.path.join(root, "listing")))
    place = F.struct("position", "desertionNo", "happenDt")
    ends = rows.groupBy("collection", "page").agg(F.count("*").alias("row_count"), F.min(place).alias("a"), F.max(place).alias("z"))
    (ends.select("collection", "page", "row_count", F.col("a.desertionNo").alias("first_id"), F.col("z.desertionNo").alias("last_id"),
                 F.col("a.happenDt").alias("first_day"), F.col("z.happenDt").alias("last_day"))
     .write.parquet(os.path.join(root, "index")))


def read_page(spark: SparkSession, root: str, collection: str, page: int) -> DataFrame:
    """One page of a stored listing, by its number from 0; only the folder that holds it is read."""
    rows = spark.read.parquet(os.path.join(root, "listing"))
    return (rows.where((F.col("collection") == collection) & (F.col("pages") == page // PAGES_TOGETHER) & (F.col("page") == page))
            .select("position", "desertionNo", "happenDt").orderBy("position"))


def listing_page_index(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Number the pages of both in-care listings; returns the page index."""
    root = new_run_dir(spark, "listing_page_index")
    write_pages(P.listing_keys(A.build_analytics(T.animal_info(spark, tables_dir)), as_of), root)
    return spark.read.parquet(os.path.join(root, "index"))


# ---------------------------------------------------------------- differences

DOCUMENT = ["happenDt", "popfile", "kindCd", "kindSpcs", "colorCd", "age", "weight", "sexCd", "specialMark", "careNm", "careAddr"]


def daily_documents(raw: DataFrame) -> DataFrame:
    """(load_day, collection, desertionNo, doc): the listing documents of every load day.

    A notice is listed on a load day if that day's rows show it in care and it happened at most one
    month before. Of several such rows the greatest document counts.
    """
    open_rows = raw.where((F.col("processState") == D.IN_CARE) & (F.col("happenDt") >= F.add_months("created_date", -1)))
    rows = open_rows.select(
        F.col("created_date").alias("load_day"), "desertionNo", "happenDt", "popfile", D.kind_species("kindCd").alias("kindCd"),
        D.kind_breed("kindCd").alias("kindSpcs"), "colorCd", D.age_from_birth("age", "noticeSdt", D.birth_year("age")).alias("age"),
        "weight", "sexCd", "specialMark", "careNm", "careAddr")
    return (rows.withColumn("collection", collection_of()).where("collection is not null")
            .groupBy("load_day", "collection", "desertionNo").agg(F.max(F.struct(*DOCUMENT)).alias("doc")))


def document_changes(documents: DataFrame, days: DataFrame) -> DataFrame:
    """What to insert, update and delete on each load day to get from the listings of the day before to its own.

    ``days`` holds every load day once, also those without documents. A notice's documents are
    followed from day to day on their own, so a change costs no look at the rest of the listing.
    """
    after = F.lead("load_day").over(Window.orderBy("load_day"))  # a few hundred days a year
    steps = F.broadcast(days.select("load_day", after.alias("next_day")))
    own = Window.partitionBy("collection", "desertionNo").orderBy("load_day")
    rows = documents.join(steps, "load_day").select(
        "*", (F.lag("next_day").over(own) == F.col("load_day")).alias("held"), F.lag("doc").over(own).alias("old"),
        F.coalesce(F.lead("load_day").over(own) == F.col("next_day"), F.lit(False)).alias("stays"))
    written = F.when(F.coalesce("held", F.lit(False)), F.when(~F.col("doc").eqNullSafe(F.col("old")), F.lit("update"))).otherwise("insert")
    none = F.lit(None).cast(documents.schema["doc"].dataType)
    entries = F.array(F.struct(F.col("load_day"), written.alias("change"), F.col("doc")),
                      F.struct(F.when(~F.col("stays"), F.col("next_day")).alias("load_day"), F.lit("delete").alias("change"), none.alias("doc")))
    changes = rows.select("collection", "desertionNo", F.inline(entries)).where("load_day is not null and change is not null")
    return changes.select("load_day", "collection", F.concat(F.lit(P.DOC_PREFIX), F.col("desertionNo").cast("string")).alias("doc_id"),
                          "change", *[F.col(f"doc.{c}").alias(c) for c in DOCUMENT])


def apply_changes(changes: DataFrame, root: str, batch_size: int = BATCH) -> None:
    """Add changes to the published collections, in files of at most ``batch_size`` documents.

    Documents without a change are neither read nor written. Writing a load day again replaces its changes.
    """
    (changes.repartition("load_day", "collection").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", batch_size).partitionBy("load_day", "collection").parquet(root))


def read_collections(spark: SparkSession, root: str, day=None) -> DataFrame:
    """The published documents as of a load day, or of the last one: each one's latest change unless it was deleted."""
    changes = spark.read.parquet(root)
    if day is not None:
        changes = changes.where(F.col("load_day") <= F.lit(day).cast("date"))
    latest = changes.groupBy("collection", "doc_id").agg(F.max_by(F.struct("change", *DOCUMENT), "load_day").alias("d"))
    return latest.where("d.change <> 'delete'").select("collection", "doc_id", *[f"d.{c}" for c in DOCUMENT])


def listing_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the in-care listings of every load day by difference; returns all changes."""
    root = os.path.join(new_run_dir(spark, "listing_change_feed"), "collections")
    raw = T.animal_info(spark, tables_dir)
    days = raw.select(F.col("created_date").alias("load_day")).distinct()
    apply_changes(document_changes(daily_documents(raw), days), root)
    return spark.read.parquet(root).select("load_day", "collection", "doc_id", "change", *DOCUMENT)
