"""Runnable jobs: each reads a warehouse folder and returns one result DataFrame.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds the stored
tables as ``<name>.parquet``, and reads whole tables. Jobs whose result depends
on a run date take it as a keyword argument; the default is the run date of
the refresh that the published dashboards show.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterlens.operators import analytics as A
from shelterlens.operators import changes as C
from shelterlens.operators import fetchlog as L
from shelterlens.operators import history as H
from shelterlens.operators import paging as P
from shelterlens.operators import quality as Q
from shelterlens.operators import reports as R
from shelterlens.operators import reshape as S
from shelterlens.plans import pipelines as PL
from shelterlens.plans.listings import listing_chunks
from shelterlens.schemas import NOTICE_SCHEMA, RAW_COLUMNS, RAW_SCHEMA, STATUS_SCHEMA
from shelterlens.session import new_run_dir
from shelterlens.sinks import files as FS
from shelterlens.sources import snapshots as SN
from shelterlens.sources import tables as T
from shelterlens.streaming import ingest as ST_INGEST
from shelterlens.streaming import intraday as ST_INTRADAY
from shelterlens.streaming import reports as ST_REPORTS
from shelterlens.streaming import sources as ST_SOURCES
from shelterlens.streaming import status as ST_STATUS

# Run date of the published dashboard refresh (reports read the month before it).
REPORT_AS_OF = "2023-06-01"


def _versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.build_analytics(T.animal_info(spark, tables_dir))


def analytics_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct decoded notice versions of the raw table, not stored."""
    return _versions(spark, tables_dir)


# ---------------------------------------------------------------- charts 01-12

def latest_day_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart 01: raw rows on the latest happen day present."""
    return R.latest_day_count(T.animal_info(spark, tables_dir))


def in_care_count(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Chart 02: raw rows in care that happened in the month before the run date."""
    return R.in_care_count(T.animal_info(spark, tables_dir), as_of)


def outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart 03: closed versions per outcome."""
    return R.outcome_counts(_versions(spark, tables_dir))


def outcome_share_by_infancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart 04: outcome percentages within the under-60-days group and the rest."""
    return R.outcome_share_by_infancy(_versions(spark, tables_dir))


def outcome_by_org(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart 05: closed versions per authority and outcome."""
    return R.outcome_by_org(_versions(spark, tables_dir))


def outcome_by_species(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart 06: closed versions per species and outcome."""
    return R.outcome_by_species(_versions(spark, tables_dir))


def quarterly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart 07: versions per year and quarter of the happen day."""
    return R.quarterly_counts(_versions(spark, tables_dir))


def province_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart 08: versions per province name (first word of the authority)."""
    return R.province_counts(_versions(spark, tables_dir))


def region_code_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart 08 by code: versions per province code, unmatched authorities as one null group."""
    return R.region_code_counts(_versions(spark, tables_dir), T.iso_kr(spark, tables_dir))


def income_vs_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart 09: ten richest and ten poorest areas with their case counts."""
    return R.income_vs_cases(_versions(spark, tables_dir), T.family_income_info(spark, tables_dir))


def age_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart 10: count and fraction per decoded age."""
    return R.age_distribution(_versions(spark, tables_dir))


def breed_stray_vs_registered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart 11: stray versus registered counts for the 100 most registered breeds."""
    return R.breed_stray_vs_registered(_versions(spark, tables_dir), T.animal_register(spark, tables_dir))


def in_care_listing(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Chart 12: recent in-care dogs and cats with their photo."""
    return R.in_care_listing(_versions(spark, tables_dir), T.animal_info(spark, tables_dir), as_of)


# ---------------------------------------------------------------- drill-downs and extra reports

def outcome_share_by_org(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome shares within each authority."""
    return R.outcome_share_by_org(_versions(spark, tables_dir))


def outcome_share_by_infancy_species(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart 04 drilled down by species."""
    return R.outcome_share_by_infancy_species(_versions(spark, tables_dir))


def outcome_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed versions per infancy flag and per species."""
    return R.outcome_subtotals(_versions(spark, tables_dir))


def quarterly_counts_by_species(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seasonal intake per species."""
    return R.quarterly_counts_by_species(_versions(spark, tables_dir))


def monthly_intake_by_species(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct notices per happen month and species."""
    return R.monthly_intake_by_species(T.animal_info(spark, tables_dir))


def org_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten authorities with most cases per happen year."""
    return R.org_top_k(_versions(spark, tables_dir))


def region_intensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map data: every province with count, data flag and intensity."""
    return R.region_intensity(_versions(spark, tables_dir), T.iso_kr(spark, tables_dir))


def current_notice_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each notice's row from its latest load day, with its number of copies."""
    return A.current_versions(T.animal_info(spark, tables_dir))


def notice_delay_by_org(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per authority: days from found day to notice start, and notices posted late."""
    return R.notice_delay_by_org(T.animal_info(spark, tables_dir))


def approx_distinct_notices_by_org(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and approximate distinct notices per authority."""
    return R.approx_distinct_notices_by_org(T.animal_info(spark, tables_dir))


# ---------------------------------------------------------------- chart reshaping

def breed_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Species and breed totals of the breed chart."""
    return S.breed_rollup(breed_stray_vs_registered(spark, tables_dir))


def quarter_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year by quarter matrix of the quarterly chart."""
    return S.quarter_pivot(quarterly_counts(spark, tables_dir))


def outcome_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per outcome, its ordered series of (authority, count) points."""
    return S.outcome_series(outcome_by_org(spark, tables_dir))


def org_label_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authority labels in order of first appearance in the per-authority report."""
    return S.first_appearance_order(outcome_by_org(spark, tables_dir))


def value_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart colour bands for income areas and registered breeds."""
    return S.value_bands(T.family_income_info(spark, tables_dir), T.animal_register(spark, tables_dir))


# ---------------------------------------------------------------- state history

def status_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each notice's latest recorded state."""
    return H.latest_state(T.animal_status(spark, tables_dir))


def notice_state_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per notice, its ordered state events and number of state changes."""
    return H.state_timeline(T.animal_status(spark, tables_dir))


def care_duration_by_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length of stay per outcome."""
    return H.care_duration_by_outcome(T.animal_status(spark, tables_dir))


def approx_stay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile stay per outcome."""
    return H.approx_stay_quantiles(T.animal_status(spark, tables_dir))


# Occupancy report window: the last full month of the state history.
OCCUPANCY_FROM, OCCUPANCY_TO = "2023-05-01", "2023-05-31"


def shelter_occupancy_daily(spark: SparkSession, tables_dir: str, first_day: str = OCCUPANCY_FROM,
                            last_day: str = OCCUPANCY_TO) -> DataFrame:
    """Notices in care, closed and other on each day of the window."""
    return H.daily_occupancy(T.animal_status(spark, tables_dir), first_day, last_day)


# ---------------------------------------------------------------- data quality and lookups

def decode_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw texts the decoders cannot read."""
    return Q.decode_failures(T.animal_info(spark, tables_dir))


def raw_duplicate_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicate rows of the raw table and the state history."""
    return Q.raw_duplicate_audit(T.animal_info(spark, tables_dir), T.animal_status(spark, tables_dir))


# Day whose state-history entries drive the detail lookup.
LOOKUP_DAY = "2023-05-31"


def notice_lookup(spark: SparkSession, tables_dir: str, day: str = LOOKUP_DAY) -> DataFrame:
    """Raw rows of the notices whose state was recorded on ``day``."""
    status = T.animal_status(spark, tables_dir)
    keys = status.where(F.col("stateUpdateDt") == F.lit(day).cast("date")).select("desertionNo")
    return Q.lookup_notices(T.animal_info(spark, tables_dir), keys).select(
        "desertionNo", "created_date", "processState")


# ---------------------------------------------------------------- fetch log

def response_health_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of every logged API response."""
    return L.response_health(T.notice_responses(spark, tables_dir))


def completeness_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per daily run, the requested dates that block publishing."""
    return L.completeness_gate(T.notice_responses(spark, tables_dir))


def ingest_run_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per daily run, notices fetched per date with a running total."""
    return L.ingest_run_metrics(T.notice_responses(spark, tables_dir))


# ---------------------------------------------------------------- snapshots

def snapshot_change_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed snapshot: rows, ids, new and changed ids versus the previous snapshot."""
    return C.snapshot_change_metrics(T.notice_snapshots(spark, tables_dir))


# ---------------------------------------------------------------- listing

def _listing_docs(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return P.listing_keys(_versions(spark, tables_dir), as_of)


def listing_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display labels for every listing row."""
    return P.listing_labels(in_care_listing(spark, tables_dir))


def listing_page_forward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Second page of the dog listing: the ten notices after the tenth."""
    dogs = _listing_docs(spark, tables_dir).where(F.col("collection") == "dog")
    return P.page_after(dogs, P.nth_row_key(dogs, 10))


def listing_page_backward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Going back from the third page of the dog listing: the ten notices before the 21st."""
    dogs = _listing_docs(spark, tables_dir).where(F.col("collection") == "dog")
    return P.page_before(dogs, P.nth_row_key(dogs, 21, exact=False))


def listing_page_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last page of each listing collection."""
    return P.last_pages(_listing_docs(spark, tables_dir))


def listing_page_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and last page index per listing collection."""
    return P.page_counts(_listing_docs(spark, tables_dir))


# ---------------------------------------------------------------- jobs with write steps
# These run the flow in a fresh folder under the session's work folder and
# return what the flow wrote, read back.

# Daily run whose load is reproduced by ``daily_notice_ingest`` (00:05 Seoul on 2023-07-05).
INGEST_RUN_TS = dt.datetime(2023, 7, 4, 15, 5, tzinfo=dt.timezone.utc)
# Day of the intraday table.
INTRADAY_DAY = "20230707"
# Snapshot day whose changes ``status_history_update`` appends (run day 2023-06-02).
STATUS_SNAPSHOT_DAY = "2023-06-01"
# First snapshot day replayed by ``status_history_rebuild``.
REBUILD_SINCE = "2023-06-01"
# One-row-per-notice merge: the bulk load day of the target and the snapshot merged into it.
UPSERT_TARGET_DAY = "2023-03-31"
UPSERT_SNAPSHOT_DAY = "2023-06-01"


def analytics_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the analytics table with the decoded versions and return it."""
    path = os.path.join(new_run_dir(spark, "analytics_build"), "animal_analytics")
    return PL.refresh_analytics(spark, T.animal_info(spark, tables_dir), path)


def daily_notice_ingest(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = INGEST_RUN_TS) -> DataFrame:
    """Gate, archive and append one daily run; returns the rows appended to the raw table."""
    run = new_run_dir(spark, "daily_notice_ingest")
    raw_root = os.path.join(run, "animal_info")
    PL.run_daily_ingest(spark, T.all_responses(spark, tables_dir), T.animal_info(spark, tables_dir), run_ts,
                        raw_root, os.path.join(run, "snapshots"))
    return FS.read_partitioned(spark, raw_root, RAW_SCHEMA).select(*RAW_COLUMNS)


def intraday_today_refresh(spark: SparkSession, tables_dir: str, day: str = INTRADAY_DAY) -> DataFrame:
    """Replace the intraday table with the newest good poll of each page; returns the table."""
    path = os.path.join(new_run_dir(spark, "intraday_today_refresh"), "animal_daily")
    if not PL.refresh_intraday(spark, T.notice_responses(spark, tables_dir), day, path):
        return spark.createDataFrame([], NOTICE_SCHEMA)
    return PL.read_intraday(spark, path)


def status_history_update(spark: SparkSession, tables_dir: str, snapshot_day: str = STATUS_SNAPSHOT_DAY) -> DataFrame:
    """Append one snapshot day's state changes to the history; returns the appended rows."""
    root = os.path.join(new_run_dir(spark, "status_history_update"), "animal_status")
    PL.update_status_history(spark, T.animal_status(spark, tables_dir), T.notice_snapshots(spark, tables_dir),
                             snapshot_day, root)
    return FS.read_partitioned(spark, root, STATUS_SCHEMA).select("desertionNo", "processState", "stateUpdateDt")


def status_history_rebuild(spark: SparkSession, tables_dir: str, since: str = REBUILD_SINCE) -> DataFrame:
    """Rebuild the history after ``since`` from the snapshots; returns the rebuilt rows."""
    root = os.path.join(new_run_dir(spark, "status_history_rebuild"), "animal_status")
    PL.rebuild_status_history(spark, T.animal_status(spark, tables_dir), T.notice_snapshots(spark, tables_dir),
                              since, root)
    return FS.read_partitioned(spark, root, STATUS_SCHEMA).select("desertionNo", "processState", "stateUpdateDt")


def notice_state_upsert(spark: SparkSession, tables_dir: str, target_day: str = UPSERT_TARGET_DAY,
                        snapshot_day: str = UPSERT_SNAPSHOT_DAY) -> DataFrame:
    """Merge a snapshot into the one-row-per-notice table; returns the merged table."""
    run = new_run_dir(spark, "notice_state_upsert")
    raw = T.animal_info(spark, tables_dir)
    target = raw.where(F.col("created_date") == F.lit(target_day).cast("date"))
    snapshot = SN.read_dated_snapshot(T.notice_snapshots(spark, tables_dir), snapshot_day)
    merged = PL.upsert_notices(spark, target, snapshot, snapshot_day, os.path.join(run, "animal_info"),
                               os.path.join(run, "audit"))
    return merged.select("desertionNo", "processState", "colorCd", "happenDt", "orgNm", "change_type")


def snapshot_validation_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate landed snapshot rows, quarantining bad ones; returns the per-row result."""
    run = new_run_dir(spark, "snapshot_validation_quarantine")
    return PL.validate_snapshot(spark, T.notice_snapshots(spark, tables_dir), os.path.join(run, "quarantine"),
                                os.path.join(run, "typed"))


def in_care_listing_publish(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Replace the dog and cat listing collections; returns the published documents."""
    root = os.path.join(new_run_dir(spark, "in_care_listing_publish"), "collections")
    raw = T.animal_info(spark, tables_dir)
    docs = PL.publish_listing(spark, A.build_analytics(raw), raw, as_of, root)
    return docs.select("collection", "doc_id", "desertionNo", "happen_dt", "popfile", "kindSpcs", "careNm")


def chunked_report_export(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Write every report and both in-care listings as JSON chunks; returns the chunks of the per-authority outcome report."""
    root = os.path.join(new_run_dir(spark, "chunked_report_export"), "documents")
    raw = T.animal_info(spark, tables_dir)
    inputs = PL.report_inputs(spark, raw, A.build_analytics(raw), T.iso_kr(spark, tables_dir),
                              T.family_income_info(spark, tables_dir), T.animal_register(spark, tables_dir), as_of)
    PL.export_chunked_reports(spark, inputs, root)
    listing_chunks(R.in_care_listing(A.build_analytics(raw), raw, as_of)).write.parquet(os.path.join(os.path.dirname(root), "listings"))
    return spark.read.parquet(os.path.join(root, "report=outcome_by_org"))


# ---------------------------------------------------------------- streaming jobs
# Each streams a stored table with ``availableNow`` into a fresh folder and
# returns the resulting table once all input is processed.

def intraday_today_stream(spark: SparkSession, tables_dir: str, day: str = INTRADAY_DAY) -> DataFrame:
    """Stream the response log into the intraday table; returns the final table."""
    run = new_run_dir(spark, "intraday_today_stream")
    root = os.path.join(run, "animal_daily")
    query = ST_INTRADAY.start_intraday_stream(ST_SOURCES.stream_table(spark, tables_dir, "notice_responses"), day,
                                              root, os.path.join(run, "checkpoint"))
    query.awaitTermination()
    return ST_INTRADAY.read_intraday_table(spark, root).select(
        "desertionNo", "happenDt", "kindCd", "processState", "careNm", "orgNm", "noticeSdt", "noticeEdt")


def status_history_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream landed snapshots into the state history; returns the rows the stream appended."""
    run = new_run_dir(spark, "status_history_stream")
    root = os.path.join(run, "animal_status")
    query = ST_STATUS.start_status_stream(
        ST_SOURCES.stream_table(spark, tables_dir, "notice_snapshots"), T.animal_status(spark, tables_dir), root,
        os.path.join(run, "checkpoint"), landed=lambda: T.notice_snapshots(spark, tables_dir))
    query.awaitTermination()
    return FS.read_partitioned(spark, root, STATUS_SCHEMA).select("desertionNo", "processState", "stateUpdateDt")


def notice_ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the response log through the daily load; returns every row the stream appended."""
    run = new_run_dir(spark, "notice_ingest_stream")
    raw_root = os.path.join(run, "animal_info")
    log, repolls = (ST_SOURCES.stream_table(spark, tables_dir, name) for name in ("notice_responses", "notice_repolls"))
    query = ST_INGEST.start_ingest_stream(
        log.unionByName(repolls), T.animal_info(spark, tables_dir),
        os.path.join(run, "staged_responses"), raw_root, os.path.join(run, "snapshots"),
        os.path.join(run, "checkpoint"))
    query.awaitTermination()
    return FS.read_partitioned(spark, raw_root, RAW_SCHEMA).select(
        "desertionNo", "happenDt", "processState", "created_date", "orgNm", "kindCd")


# ---------------------------------------------------------------- report documents

def _report_inputs(spark: SparkSession, tables_dir: str, analytics: DataFrame, as_of: str):
    return PL.report_inputs(spark, T.animal_info(spark, tables_dir), analytics, T.iso_kr(spark, tables_dir),
                            T.family_income_info(spark, tables_dir), T.animal_register(spark, tables_dir), as_of)


def report_documents(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Publish every catalog report as one ordered JSON document; returns (doc_id, body) per report."""
    root = os.path.join(new_run_dir(spark, "report_documents"), "documents")
    raw, versions = T.animal_info(spark, tables_dir), _versions(spark, tables_dir)
    PL.publish_report_documents(spark, _report_inputs(spark, tables_dir, versions, as_of), root)
    PL.publish_listing(spark, versions, raw.groupBy("desertionNo").agg(F.max("popfile").alias("popfile")), as_of,
                       os.path.join(os.path.dirname(root), "collections"))
    return spark.read.parquet(root).select("doc_id", "body")


def report_refresh_stream(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Stream the raw table; each arrival republishes every report from stored counts. Returns the documents."""
    run = new_run_dir(spark, "report_refresh_stream")
    query = ST_REPORTS.start_report_refresh(
        ST_SOURCES.stream_table(spark, tables_dir, "animal_info"), os.path.join(run, "store"), T.iso_kr(spark, tables_dir),
        T.family_income_info(spark, tables_dir), T.animal_register(spark, tables_dir), as_of, run, os.path.join(run, "checkpoint"))
    query.awaitTermination()
    return spark.read.parquet(os.path.join(run, "documents")).select("doc_id", "body")
