"""One current record per notice, from every source that the project lands.

A sighting is a notice as one source showed it at one time. The newest one wins whole.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterlens.operators.fetchlog import SEOUL_OFFSET_SECONDS, type_notices
from shelterlens.operators.quality import unreadable_field
from shelterlens.plans.schema_repair import reply_items, standard_notices
from shelterlens.schemas import DATE_FIELDS, NOTICE_FIELDS
from shelterlens.session import new_run_dir, small_tasks
from shelterlens.sources import tables as T

SIGHTING = ["source", "seen"]


def invalid_field() -> Column:
    """The first field of a notice in text form that doesn't parse; null for a valid notice. The id must be there."""
    return F.when(F.col("desertionNo").isNull(), "desertionNo").otherwise(unreadable_field())


def text_sightings(snapshots: DataFrame, responses: DataFrame) -> DataFrame:
    """Sightings whose fields are still text: landed snapshot rows and the items of API replies."""
    landed = snapshots.select(F.lit("snapshot").alias("source"), F.col("landed_at").alias("seen"), *NOTICE_FIELDS)
    items = standard_notices(reply_items(responses, ["polled_at"]), ["polled_at"])
    return landed.union(items.select(F.lit("response"), "polled_at", *NOTICE_FIELDS))


def newest_sightings(sightings: DataFrame) -> DataFrame:
    """Per notice its latest sighting, and when it was seen first and last.

    Of sightings at the same time the greatest counts, by source, state and then the other fields.
    Partial maxima make a notice with very many copies no heavier than others.
    """
    others = [c for c in NOTICE_FIELDS if c not in ("desertionNo", "processState")]
    best = sightings.groupBy("desertionNo").agg(F.max(F.struct("seen", "source", "processState", *others)).alias("n"),
                                                F.min("seen").alias("first_seen"))
    return best.select("desertionNo", *[F.col(f"n.{c}").alias(c) for c in [*NOTICE_FIELDS[1:], "source"]], "first_seen",
                       F.col("n.seen").alias("last_seen"))


def notice_master_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the master table with every notice's newest sighting; records that don't parse go to quarantine."""
    root = new_run_dir(spark, "notice_master_build")
    text = text_sightings(T.notice_snapshots(spark, tables_dir), T.all_responses(spark, tables_dir)).withColumn("reason", invalid_field())
    text.where("reason is not null").write.parquet(os.path.join(root, "quarantine"))
    midnight = F.timestamp_seconds(F.unix_date("created_date") * 86400 - SEOUL_OFFSET_SECONDS)
    raw = T.animal_info(spark, tables_dir).select(*NOTICE_FIELDS, F.lit("raw").alias("source"), midnight.alias("seen"))
    typed = type_notices(text.where("reason is null").select(*NOTICE_FIELDS, *SIGHTING), strict=False)
    with small_tasks(spark):
        newest_sightings(raw.unionByName(typed)).write.parquet(os.path.join(root, "notice_master"))
    return spark.read.parquet(os.path.join(root, "notice_master"))


# Reference SQL (DuckDB) over animal_info, notice_snapshots and all_responses.
_DATES = " AND ".join(f"({c} IS NULL OR (regexp_full_match({c}, '[0-9]{{8}}') AND try_strptime({c}, '%Y%m%d') IS NOT NULL))"
                      for c in DATE_FIELDS)
_TYPED = ", ".join(f"TRY_CAST({c} AS BIGINT) AS {c}" if c == "desertionNo" else
                   f"CAST(try_strptime({c}, '%Y%m%d') AS DATE) AS {c}" if c in DATE_FIELDS else c for c in NOTICE_FIELDS)
_REST = [c for c in NOTICE_FIELDS if c not in ("desertionNo", "processState")]
NOTICE_MASTER_BUILD_SQL = f"""
WITH j AS (SELECT polled_at, CAST(body AS JSON) -> '$.response.body.items.item' AS item FROM all_responses
           WHERE http_status = 200 AND json_valid(body) AND NOT contains(body, 'SERVICE_KEY_IS_NOT_REGISTERED_ERROR')),
i AS (SELECT polled_at, unnest(CASE json_type(item) WHEN 'ARRAY' THEN CAST(item AS JSON[]) WHEN 'OBJECT' THEN [item] END) AS n FROM j),
t AS (SELECT {', '.join(NOTICE_FIELDS)}, 'snapshot' AS source, CAST(landed_at AS TIMESTAMP) AS seen FROM notice_snapshots
      UNION ALL SELECT {', '.join(f"n ->> '$.{c}'" for c in NOTICE_FIELDS)}, 'response', CAST(polled_at AS TIMESTAMP) FROM i),
s AS (SELECT {_TYPED}, source, seen FROM t
      WHERE regexp_full_match(desertionNo, '[0-9]+') AND TRY_CAST(desertionNo AS BIGINT) IS NOT NULL AND {_DATES}
      UNION ALL SELECT {', '.join(NOTICE_FIELDS)}, 'raw', CAST(created_date AS TIMESTAMP) - INTERVAL 9 HOUR FROM animal_info),
r AS (SELECT *, row_number() OVER (PARTITION BY desertionNo ORDER BY seen DESC, source DESC, processState DESC NULLS LAST,
                                   {', '.join(f'{c} DESC NULLS LAST' for c in _REST)}) AS rn,
             min(seen) OVER (PARTITION BY desertionNo) AS first_seen FROM s)
SELECT {', '.join(NOTICE_FIELDS)}, source, first_seen, seen AS last_seen FROM r WHERE rn = 1
"""
