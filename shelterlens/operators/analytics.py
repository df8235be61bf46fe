"""The central transform: raw notice rows -> distinct decoded notice versions.

The raw table holds one row per notice per load day, because the daily load
re-inserts every notice of the last month. Dropping the load-day columns and
taking distinct decoded rows leaves one row per *version* of a notice (a notice
seen open and later closed has two). Every report counts these versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelterlens.functions import decode as D
from shelterlens.schemas import ANALYTICS_COLUMNS, NOTICE_FIELDS


# Raw columns the decoded table is computed from (the photo URLs, the shelter
# phone and the load day are not part of a version).
DECODE_INPUT = [c for c in NOTICE_FIELDS if c not in ("filename", "popfile", "careTel")]


def decode_notices(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project raw notice rows onto the 24 decoded analytics columns, and the columns to ``keep`` after them.

    Every decoder reads the raw column, even where the output reuses its name
    (``kindCd``, ``age``, ``processState``). The birth year is decoded once in
    its own projection and reused by ``birth`` and ``age``.
    """
    staged = raw.select(*DECODE_INPUT, D.birth_year("age").alias("__birth"), *keep)
    return staged.select(
        "desertionNo", "happenDt", "happenPlace",
        D.kind_species("kindCd").alias("kindCd"),
        D.kind_breed("kindCd").alias("kindSpcs"),
        "colorCd",
        F.col("__birth").alias("birth"),
        D.age_from_birth("age", "noticeSdt", "__birth").alias("age"),
        D.under_60_days("age").alias("lt60Day"),
        "weight", "noticeNo", "noticeSdt", "noticeEdt",
        D.state_label("processState").alias("processState"),
        D.end_state("processState").alias("endState"),
        "sexCd", "neuterYn", "specialMark", "careNm", "careAddr", "orgNm", "chargeNm",
        F.col("officetel").alias("officeTel"),
        "noticeComment", *keep,
    )


def build_analytics(raw: DataFrame, current_only: bool = False) -> DataFrame:
    """Distinct decoded notice versions (nulls compare equal).

    The repeated load-day copies are made distinct first (partial aggregation
    map-side, then a shuffle by all raw columns), so only distinct raw rows are
    decoded: the daily reload repeats each notice about 30 times. The decoded
    rows are made distinct again, a second, small shuffle (two raw texts can
    decode alike, e.g. ``21(년생)`` and ``2021(년생)``). Hashing on every
    column spreads even a notice or authority holding a large share of the
    rows over all tasks; only exact copies meet, and those combine map-side.

    ``current_only`` first keeps each notice's rows of its latest load day, so a
    notice seen open and later closed yields only its current version.
    """
    if current_only:
        latest = raw.groupBy("desertionNo").agg(F.max("created_date").alias("created_date"))
        raw = raw.join(latest, ["desertionNo", "created_date"], "left_semi")
    distinct_raw = raw.select(*DECODE_INPUT).distinct()
    return decode_notices(distinct_raw).distinct().select(*ANALYTICS_COLUMNS)


def closed_versions(analytics: DataFrame, species: str | None = None) -> DataFrame:
    """Versions with an outcome, optionally of one species."""
    out = analytics.where(F.col("endState").isNotNull())
    if species is not None:
        out = out.where(F.col("kindCd") == species)
    return out


def open_recent(df: DataFrame, as_of, species: list[str] | str | None = None) -> DataFrame:
    """Rows still in care that happened on or after ``as_of`` minus one calendar month.

    There is no upper bound on the happen day. ``as_of`` is a date or ISO text.
    """
    since = F.add_months(F.lit(as_of).cast("date"), -1)
    out = df.where((F.col("processState") == D.IN_CARE) & (F.col("happenDt") >= since))
    if species is not None:
        species = [species] if isinstance(species, str) else species
        out = out.where(F.col("kindCd").isin(species))
    return out


def current_versions(raw: DataFrame) -> DataFrame:
    """Each notice's row from its latest load day, with its number of raw copies.

    Among rows of the latest day the greatest ``processState`` wins, then the
    greatest ``specialMark`` (nulls lowest). One hash aggregate per notice id
    with ``max(struct(...))`` replaces a sort-based window, so partial
    aggregation also absorbs a notice with very many copies.
    """
    best = F.max(F.struct("created_date", "processState", "specialMark", "happenDt", "orgNm"))
    return (raw.groupBy("desertionNo")
            .agg(best.alias("b"), F.count(F.lit(1)).alias("copies"))
            .select("desertionNo", "b.created_date", "b.processState", "b.specialMark",
                    "b.happenDt", "b.orgNm", "copies"))


# Reference SQL (DuckDB dialect) for the decoded notice versions, over a view
# named animal_info. Reports that count versions start from this statement.
DECODED_VERSIONS_SQL = r"""
SELECT DISTINCT
  desertionNo, happenDt, happenPlace,
  CASE WHEN regexp_matches(kindCd, '\[(.*?)\]') THEN regexp_extract(kindCd, '\[(.*?)\]', 1) END AS kindCd,
  CASE WHEN regexp_matches(kindCd, '\] (.*)') THEN regexp_extract(kindCd, '\] (.*)', 1) END AS kindSpcs,
  colorCd,
  birth,
  CAST(CASE WHEN contains(raw_age, '(60일미만)') THEN 0
            ELSE year(noticeSdt) - TRY_CAST(birth AS BIGINT) + 1 END AS BIGINT) AS age,
  CAST(CASE WHEN contains(raw_age, '60일미만') THEN 1 ELSE 0 END AS BIGINT) AS lt60Day,
  weight, noticeNo, noticeSdt, noticeEdt,
  CASE WHEN raw_state = '보호중' THEN raw_state
       WHEN regexp_matches(raw_state, '(.*)\(') THEN regexp_extract(raw_state, '(.*)\(', 1) END AS processState,
  CASE WHEN regexp_matches(raw_state, '\((.*?)\)') THEN regexp_extract(raw_state, '\((.*?)\)', 1) END AS endState,
  sexCd, neuterYn, specialMark, careNm, careAddr, orgNm, chargeNm, officetel AS officeTel, noticeComment
FROM (
  SELECT *, substr(CASE length(p) WHEN 1 THEN '200' || p WHEN 2 THEN '20' || p ELSE p END, 1, 4) AS birth
  FROM (
    SELECT *, age AS raw_age, processState AS raw_state,
           CASE WHEN regexp_matches(age, '(.*)\(') THEN regexp_extract(age, '(.*)\(', 1) END AS p
    FROM animal_info
  )
)
"""

CURRENT_NOTICE_VERSIONS_SQL = """
SELECT desertionNo, created_date, processState, specialMark, happenDt, orgNm, copies
FROM (
  SELECT *, row_number() OVER (PARTITION BY desertionNo ORDER BY created_date DESC,
            processState DESC NULLS LAST, specialMark DESC NULLS LAST,
            happenDt DESC NULLS LAST, orgNm DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY desertionNo) AS copies
  FROM animal_info
) WHERE rn = 1
"""
