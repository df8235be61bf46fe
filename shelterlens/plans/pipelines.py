"""End-to-end flows with their write steps: load, change capture, merge, publish.

Each flow gates or validates first, then writes. Where a flow writes into a
table it also reads, it cuts lineage with ``checkpoint()`` (the reliable
checkpoint in ``spark.checkpoint.dir``) before writing. The driver only sees
scalars: a gate result, a list of failed dates, row counts.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelterlens.operators import analytics as A
from shelterlens.operators import changes as C
from shelterlens.operators import cube as CB
from shelterlens.operators import fetchlog as L
from shelterlens.operators import paging as P
from shelterlens.operators import quality as Q
from shelterlens.operators import reports as R
from shelterlens.plans import catalog as K
from shelterlens.schemas import NOTICE_FIELDS, NOTICE_SCHEMA, RAW_COLUMNS, RAW_SCHEMA, STATUS_SCHEMA
from shelterlens.session import new_run_dir, work_dir
from shelterlens.sinks import documents as W
from shelterlens.sinks import files as FS
from shelterlens.sources import snapshots as SN

SEOUL = dt.timezone(dt.timedelta(hours=9))


def _utc(ts: dt.datetime) -> dt.datetime:
    return ts.replace(tzinfo=dt.timezone.utc) if ts.tzinfo is None else ts


def run_day(run_ts: dt.datetime) -> dt.date:
    """Seoul calendar day of a run instant."""
    return _utc(run_ts).astimezone(SEOUL).date()


def ts_literal(ts: dt.datetime):
    """A timestamp literal for an instant, independent of the session time zone."""
    return F.timestamp_seconds(F.lit(_utc(ts).timestamp()))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the checkpoint folder and drop its lineage."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` and read it back (lineage cut).

    Preferred over ``checkpoint()`` for wide tables that many later queries
    read: the copy is columnar and compressed, and each reader scans only the
    columns it uses.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# ---------------------------------------------------------------- analytics table

def refresh_analytics(spark: SparkSession, raw: DataFrame, table_path: str) -> DataFrame:
    """Replace the analytics table with the distinct decoded versions of ``raw``; returns the table."""
    return materialize(A.build_analytics(raw), table_path)


# ---------------------------------------------------------------- daily load

def daily_run_pages(responses: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """The run's latest-polled page per requested date, classified."""
    run = responses.where((F.col("run_kind") == "daily") & (F.col("run_ts") == ts_literal(run_ts)))
    requested = L.requested_dates(F.lit(run_day(run_ts)))
    run = run.where(F.array_contains(requested, F.col("request_date")))
    keys = ["run_ts", "request_date"]
    return L.latest_per_page(L.classify_responses(L.by_request(run, keys)), keys, ["polled_at"])


def daily_gate(responses: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Requested dates of one daily run that lack a usable response."""
    run = responses.where((F.col("run_kind") == "daily") & (F.col("run_ts") == ts_literal(run_ts)))
    return L.completeness_gate(run)


def daily_batch(responses: DataFrame, run_ts: dt.datetime, strict: bool = True) -> DataFrame:
    """Every listed notice of the run, typed, with ``created_date`` = the run day."""
    pages = daily_run_pages(responses, run_ts)
    text = L.flatten_items(pages.where(F.col("usable")))
    return L.type_notices(text, strict=strict).withColumn("created_date", F.lit(run_day(run_ts)))


def daily_ingest_rows(responses: DataFrame, raw: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Rows the daily load appends: none when the gate fails, else the new distinct rows.

    The gate enters as a scalar subquery, so this stays one lazy plan.
    """
    passed = daily_gate(responses, run_ts).select(F.count(F.lit(1)) == 0).scalar()
    batch = daily_batch(responses, run_ts).where(passed)
    return C.append_except(batch.select(*RAW_COLUMNS), raw.select(*RAW_COLUMNS), [run_day(run_ts)])


@dataclass
class IngestReport:
    run_ts: dt.datetime
    run_day: dt.date
    passed: bool
    failed_dates: list[str] = field(default_factory=list)
    input_rows: int = 0
    new_rows: int = 0
    appended_rows: int = 0
    truncated_pages: int = 0
    unreadable_rows: int = 0


def raw_table(spark: SparkSession, base: DataFrame, raw_root: str) -> DataFrame:
    """The raw notice table: the stored base plus rows appended under ``raw_root``."""
    appended = FS.read_partitioned(spark, raw_root, RAW_SCHEMA).select(*RAW_COLUMNS)
    return base.select(*RAW_COLUMNS).unionByName(appended)


def run_daily_ingest(spark: SparkSession, responses: DataFrame, base_raw: DataFrame, run_ts: dt.datetime,
                     raw_root: str, archive_root: str) -> IngestReport:
    """Gate, type, archive and append one daily run.

    Nothing is written when a requested date lacks a usable response, or when an id
    or a date does not parse: the run counts as failed, and later runs go on. The archive replaces
    the run day's snapshot only; the append adds rows not already present.
    """
    day = run_day(run_ts)
    report = IngestReport(run_ts=run_ts, run_day=day, passed=False)
    # Stored, so that the gate and the load parse the replies only once.
    pages = materialize(daily_run_pages(responses, run_ts), new_run_dir(spark, "daily_pages"))
    runs = L.daily_runs(responses.where(F.col("run_ts") == ts_literal(run_ts)))
    failed = L.lacking_dates(runs, L.answered_dates(pages)).select("request_date").orderBy("request_date").collect()
    if failed:
        report.failed_dates = [r.request_date for r in failed]
        return report
    report.passed = True
    pages = pages.where(F.col("usable"))
    report.truncated_pages = pages.where(F.col("truncated")).count()
    text = L.flatten_items(pages)
    report.unreadable_rows = text.where(Q.unreadable_field().isNotNull()).count()
    if report.unreadable_rows:
        report.passed = False
        return report
    typed = cut_lineage(L.type_notices(text, strict=True).withColumn("created_date", F.lit(day)))
    report.input_rows = typed.count()
    FS.write_snapshot_day(text, archive_root, day)
    new = cut_lineage(C.append_except(typed.select(*RAW_COLUMNS), raw_table(spark, base_raw, raw_root), [day]))
    report.new_rows = report.appended_rows = new.count()
    FS.append_partitioned(new, raw_root, "created_date")
    return report


# ---------------------------------------------------------------- intraday refresh

def intraday_polls(responses: DataFrame, day: str) -> DataFrame:
    """Per page, the good intraday poll for ``day`` with the latest run (then poll time, id)."""
    polls = responses.where((F.col("run_kind") == "intraday") & (F.col("request_date") == day))
    classified = L.classify_responses(L.by_request(polls, ["page_no"]))
    return L.latest_per_page(classified, ["request_date"], ["run_ts", "polled_at"], only="good_intraday")


def intraday_notices(responses: DataFrame, day: str) -> DataFrame:
    """Today's notices from the newest good poll of each page, typed (bad values become null)."""
    return L.type_notices(L.flatten_items(intraday_polls(responses, day)), strict=False).select(*NOTICE_FIELDS)


def refresh_intraday(spark: SparkSession, responses: DataFrame, day: str, table_path: str) -> bool:
    """Replace the intraday table; keep it when no good poll exists. Returns whether it was replaced."""
    if intraday_polls(responses, day).isEmpty():
        return False
    FS.write_table(cut_lineage(intraday_notices(responses, day)), table_path)
    return True


def read_intraday(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(NOTICE_SCHEMA).parquet(table_path)


# ---------------------------------------------------------------- state history

REBUILT = "_rebuilt_since"  # ending of the folder beside the table that holds the days rebuilds started from


def history_table(spark: SparkSession, base: DataFrame, history_root: str) -> DataFrame:
    """The state history: the stored base plus rows written under ``history_root``.

    After a rebuild the base counts only up to the day that the rebuild started from.
    """
    written = FS.read_partitioned(spark, history_root, STATUS_SCHEMA)
    since = FS.read_partitioned(spark, history_root + REBUILT, "since date").agg(F.min("since")).first()[0]
    if since:
        base = base.where(F.col("stateUpdateDt") <= F.lit(since))
    return base.select("desertionNo", "processState", "stateUpdateDt").unionByName(
        written.select("desertionNo", "processState", "stateUpdateDt"))


@dataclass
class StatusReport:
    as_of: dt.date
    total: int
    new: int
    changed: int


def update_status_history(spark: SparkSession, base_history: DataFrame, snapshots: DataFrame, snapshot_day,
                          history_root: str) -> StatusReport:
    """Append the changes of one snapshot day, dated the day after; a re-run replaces that date."""
    day = dt.date.fromisoformat(str(snapshot_day))
    as_of = day + dt.timedelta(days=1)
    states = SN.snapshot_states(snapshots.where(F.col("snapshot_date") == F.lit(day))).select(
        "desertionNo", "processState")
    history = history_table(spark, base_history, history_root)
    states = cut_lineage(states)
    counts = C.change_counts(history, states, as_of).first()
    changes = cut_lineage(C.status_changes(history, states, as_of))
    FS.replace_partitions(changes, history_root, "stateUpdateDt", [as_of])
    return StatusReport(as_of, counts["total"], counts["new"], counts["changed"])


def rebuild_status_history(spark: SparkSession, base_history: DataFrame, snapshots: DataFrame, since,
                           history_root: str) -> list[dt.date]:
    """Replace the history after ``since`` by replaying every snapshot from ``since`` in order.

    Returns the replaced dates. The replay is one plan (see ``changes``).
    """
    since = dt.date.fromisoformat(str(since))
    history = history_table(spark, base_history, history_root)
    appended = cut_lineage(C.rebuild_history(history, SN.snapshot_states(snapshots), since))
    days = {r[0] for r in appended.select("stateUpdateDt").distinct().collect()}
    written = FS.read_partitioned(spark, history_root, STATUS_SCHEMA)
    days |= {r[0] for r in written.where(F.col("stateUpdateDt") > F.lit(since))
             .select("stateUpdateDt").distinct().collect()}
    FS.replace_partitions(appended, history_root, "stateUpdateDt", sorted(days))
    spark.createDataFrame([(since,)], "since date").write.mode("append").parquet(history_root + REBUILT)
    return sorted(days)


# ---------------------------------------------------------------- one-row-per-notice merge

def upsert_notices(spark: SparkSession, target: DataFrame, snapshot_text: DataFrame, snapshot_day,
                   out_path: str, audit_root: str) -> DataFrame:
    """Merge a snapshot into the one-row-per-notice table, written to a new location.

    New and changed rows are also written as two dated CSV extracts under
    ``audit_root/snapshot_date=<day>/change_type=<new|changed>``.
    """
    merged = C.upsert_state(target, snapshot_text)
    FS.write_table(merged, out_path)
    result = spark.read.parquet(out_path)
    day = dt.date.fromisoformat(str(snapshot_day))
    audit = result.where(F.col("change_type").isin("new", "changed"))
    (audit.write.mode("overwrite").partitionBy("change_type").options(**FS.CSV_WRITE_OPTIONS)
     .csv(os.path.join(audit_root, f"snapshot_date={day.isoformat()}")))
    return result


# ---------------------------------------------------------------- snapshot validation

def validate_snapshot(spark: SparkSession, snapshots: DataFrame, quarantine_path: str, typed_path: str) -> DataFrame:
    """Quarantine snapshot rows whose id or dates do not parse; type and store the rest.

    Returns the per-row validation result. Quarantined rows keep every text
    field and their reason.
    """
    keys = ["snapshot_date", "landed_at", "row_index"]
    full = Q.with_validation(snapshots)
    (full.where(~F.col("valid")).select(*keys, "reason", *NOTICE_FIELDS)
     .write.mode("overwrite").parquet(quarantine_path))
    valid = full.where(F.col("valid")).select(*keys, *NOTICE_FIELDS)
    L.type_notices(valid, strict=True).write.mode("overwrite").parquet(typed_path)
    return full.select(*keys, "valid", "reason", "desertion_no", "happen_dt")


# ---------------------------------------------------------------- publishing

LISTING_BODY = ["doc_id", "desertionNo", "happen_dt", "popfile", "kindSpcs", "careNm", *P.CARD_FIELDS]

LISTING_DOC_SCHEMA = T.StructType([
    T.StructField("doc_id", T.StringType()), T.StructField("desertionNo", T.LongType()),
    T.StructField("happen_dt", T.StringType()), T.StructField("popfile", T.StringType()),
    T.StructField("kindSpcs", T.StringType()), T.StructField("careNm", T.StringType()),
    *[T.StructField(c, T.LongType() if c == "age" else T.StringType()) for c in P.CARD_FIELDS],
    T.StructField("collection", T.StringType()),
])


def publish_listing(spark: SparkSession, analytics: DataFrame, raw: DataFrame, as_of, root: str,
                    batch_size: int = 500) -> DataFrame:
    """Replace the dog and cat listing collections with one document per recent in-care notice.

    Each collection directory is replaced whole (also when empty), other
    collections under ``root`` are untouched, and every file holds at most
    ``batch_size`` documents.
    """
    docs = cut_lineage(P.listing_documents(R.in_care_listing(analytics, raw, as_of)))
    for name in P.COLLECTIONS.values():
        one = docs.where(F.col("collection") == name).select("collection", *LISTING_BODY)
        W.replace_collection(one, root, name, batch_size)
    published = spark.read.schema(LISTING_DOC_SCHEMA).json(root)
    return published.where(F.col("collection").isin(list(P.COLLECTIONS.values())))


def report_inputs(spark: SparkSession, raw: DataFrame, analytics: DataFrame, iso: DataFrame, income: DataFrame,
                  register: DataFrame, as_of: str) -> K.Inputs:
    """Report inputs with the per-grouping counts computed once (one pass over ``analytics``)."""
    counts = cut_lineage(CB.report_counts(analytics))
    return K.Inputs(days=cut_lineage(CB.day_counts(raw)), counts=counts, iso=iso, income=income, register=register, as_of=as_of)


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def export_chunked_reports(spark: SparkSession, inputs: K.Inputs, root: str, target_bytes: int = 20000) -> None:
    """Replace ``root`` with every catalog report as numbered JSON chunks, under ``report=<name>``.

    All reports are planned as one union over the shared inputs and written
    by one job.
    """
    chunks = [W.chunked_documents(r.build(inputs), r.name, r.order, target_bytes)
              .withColumn("report", F.lit(r.name)) for r in K.CATALOG]
    _union_all(chunks).write.mode("overwrite").partitionBy("report").parquet(root)


def publish_report_documents(spark: SparkSession, inputs: K.Inputs, root: str) -> None:
    """Replace ``root`` with every catalog report as one ``{"data": [...]}`` document (one job)."""
    docs = [W.report_document(r.build(inputs), r.name, r.order).withColumn("report", F.lit(r.name))
            for r in K.CATALOG]
    _union_all(docs).write.mode("overwrite").partitionBy("report").parquet(root)


# ---------------------------------------------------------------- dimension reload

# Dimension tables: landed format, key column and numeric column (None when it has none).
DIMENSIONS = {
    "iso_kr": ("csv", "name", None),
    "animal_register": ("csv", "kindCd", "registerCnt"),
    "family_income_info": ("json", "location", "income"),
}


def reload_dimensions(spark: SparkSession, landed: dict[str, str], tables_root: str) -> DataFrame:
    """Replace each dimension table from its landed file; returns (table, key_text, value) per row.

    ``landed`` maps a table name to its file. Every file is parsed and checked
    before its table is replaced, so a malformed file leaves the old table.
    """
    from shelterlens.sources import dimensions as DIM

    frames = []
    for name, path in landed.items():
        fmt, key, value = DIMENSIONS[name]
        df = DIM.load_csv_inferred(spark, path) if fmt == "csv" else DIM.load_ndjson_inferred(spark, path)
        target = os.path.join(tables_root, name)
        DIM.replace_dimension(df, target)
        table = spark.read.parquet(target)
        val = F.col(value).cast("double") if value else F.lit(None).cast("double")
        frames.append(table.select(F.lit(name).alias("table"), F.col(key).cast("string").alias("key_text"),
                                   val.alias("value")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
