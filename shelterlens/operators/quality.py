"""Data-quality checks: undecodable texts, duplicate rows, snapshot row validation, lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelterlens.functions import decode as D
from shelterlens.schemas import DATE_FIELDS

DIGITS_RE = r"^[0-9]+\z"  # unlike $, \z does not match before a final newline
YYYYMMDD_RE = r"^[0-9]{8}\z"


def decode_failures(raw: DataFrame) -> DataFrame:
    """Raw kind, age and state texts the decoders cannot read, with rows and distinct notices.

    kind: no ``[...]``; age: no ``(60일미만)`` and a birth year that is not an
    integer; state: not in care and without ``(``. All rows count, duplicates
    included. (field, text, id) is de-duplicated before counting ids, so no
    task collects a group's ids.
    """
    kind = F.col("kindCd")
    age = F.col("age")
    state = F.col("processState")
    failures = F.array(
        F.when(kind.isNotNull() & ~kind.rlike(D.KIND_SPECIES_RE),
               F.struct(F.lit("kindCd").alias("field"), kind.alias("raw_value"))),
        F.when(age.isNotNull() & ~age.contains(D.UNDER_60_DAYS_TAG)
               & D.birth_year(age).try_cast("bigint").isNull(),
               F.struct(F.lit("age").alias("field"), age.alias("raw_value"))),
        F.when(state.isNotNull() & (state != D.IN_CARE) & ~state.contains("("),
               F.struct(F.lit("processState").alias("field"), state.alias("raw_value"))),
    )
    found = (raw.select("desertionNo", F.explode(F.filter(failures, lambda x: x.isNotNull())).alias("f"))
             .select("f.field", "f.raw_value", "desertionNo"))
    per_id = found.groupBy("field", "raw_value", "desertionNo").agg(F.count(F.lit(1)).alias("n"))
    return per_id.groupBy("field", "raw_value").agg(
        F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("notices"))


def row_digest(columns: list[str]) -> F.Column:
    """SHA-256 over all values of a row. Each stands with its length, so only equal rows give equal input."""
    def part(name: str) -> F.Column:
        text = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.unhex(F.sha2(F.concat(*[part(c) for c in columns]), 256))


def duplicate_rows(df: DataFrame, source: str, day: str) -> DataFrame:
    """Rows that occur more than once (all columns equal, nulls equal), with their copy count.

    Rows are counted by the columns to return and a digest of the whole row, so
    one shuffle of short rows is enough, however many rows have copies.
    """
    return (df.groupBy("desertionNo", F.col(day).alias("day"), "processState", row_digest(df.columns).alias("__digest"))
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select(F.lit(source).alias("source"), "desertionNo", "day", "processState", "copies"))


def raw_duplicate_audit(raw: DataFrame, history: DataFrame) -> DataFrame:
    """Exact duplicate rows of the raw notice table and of the state history."""
    return (duplicate_rows(raw, "animal_info", "created_date")
            .unionByName(duplicate_rows(history, "animal_status", "stateUpdateDt")))


def lookup_notices(raw: DataFrame, keys: DataFrame, key: str = "desertionNo") -> DataFrame:
    """Raw rows whose id is among ``keys``; a repeated key does not multiply rows (semi join)."""
    return raw.join(keys.select(key), key, "left_semi")


def strict_date(text) -> F.Column:
    """A real calendar day written as 8-digit ``yyyyMMdd``; null otherwise."""
    return F.when(text.rlike(YYYYMMDD_RE), F.try_to_date(text, "yyyyMMdd"))


def parse_id(text) -> F.Column:
    """A notice id made only of ASCII digits that fits a bigint; null otherwise."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(DIGITS_RE), text.try_cast("bigint"))


def unreadable_field() -> F.Column:
    """The first field of a notice in text form that has a value which doesn't parse: the id or a date. Else null."""
    checks = [F.when(F.col("desertionNo").isNotNull() & parse_id("desertionNo").isNull(), "desertionNo")]
    checks += [F.when(F.col(c).isNotNull() & strict_date(F.col(c)).isNull(), c) for c in DATE_FIELDS]
    return F.coalesce(*checks)


def with_validation(snapshot: DataFrame) -> DataFrame:
    """Every snapshot column plus valid, reason, desertion_no and happen_dt (see below)."""
    return validate_snapshot_rows(snapshot, keep_all=True)


def validate_snapshot_rows(snapshot: DataFrame, keep_all: bool = False) -> DataFrame:
    """Per landed snapshot row: valid flag, first failing field, parsed id and happen day.

    Valid means an all-digit id that fits a bigint and three dates that are each
    null or a real ``yyyyMMdd`` day. Text is not trimmed; ``''`` fails.
    ``keep_all`` keeps every input column in front of the result columns.
    """
    parsed_id = parse_id("desertionNo")
    checks = [("desertionNo", parsed_id.isNotNull())]
    for name in DATE_FIELDS:
        c = F.col(name)
        checks.append((name, c.isNull() | strict_date(c).isNotNull()))
    reason = F.lit(None).cast("string")
    for name, ok in reversed(checks):
        reason = F.when(~ok, F.lit(name)).otherwise(reason)
    front = snapshot.columns if keep_all else ["snapshot_date", "landed_at", "row_index"]
    return snapshot.select(
        *front,
        reason.isNull().alias("valid"), reason.alias("reason"),
        parsed_id.alias("desertion_no"),
        strict_date(F.col("happenDt")).alias("happen_dt"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

DECODE_FAILURES_SQL = r"""
WITH b AS (
  SELECT *, substr(CASE length(p) WHEN 1 THEN '200' || p WHEN 2 THEN '20' || p ELSE p END, 1, 4) AS birth
  FROM (SELECT *, CASE WHEN regexp_matches(age, '(.*)\(') THEN regexp_extract(age, '(.*)\(', 1) END AS p
        FROM animal_info)),
f AS (
  SELECT 'kindCd' AS field, kindCd AS raw_value, desertionNo FROM animal_info
  WHERE kindCd IS NOT NULL AND NOT regexp_matches(kindCd, '\[(.*?)\]')
  UNION ALL
  SELECT 'age', age, desertionNo FROM b
  WHERE age IS NOT NULL AND NOT contains(age, '(60일미만)') AND TRY_CAST(birth AS BIGINT) IS NULL
  UNION ALL
  SELECT 'processState', processState, desertionNo FROM animal_info
  WHERE processState IS NOT NULL AND processState <> '보호중' AND NOT contains(processState, '('))
SELECT field, raw_value, count(*) AS rows, count(DISTINCT desertionNo) AS notices FROM f GROUP BY 1, 2
"""

_RAW_COLS = ("desertionNo, filename, happenDt, happenPlace, kindCd, colorCd, age, weight, noticeNo, noticeSdt, "
             "noticeEdt, popfile, processState, sexCd, neuterYn, specialMark, careNm, careTel, careAddr, orgNm, "
             "chargeNm, officetel, noticeComment, created_date")

RAW_DUPLICATE_AUDIT_SQL = f"""
SELECT 'animal_info' AS source, desertionNo, created_date AS day, processState, count(*) AS copies
FROM animal_info GROUP BY {_RAW_COLS} HAVING count(*) > 1
UNION ALL
SELECT 'animal_status', desertionNo, stateUpdateDt, processState, count(*)
FROM animal_status GROUP BY desertionNo, processState, stateUpdateDt HAVING count(*) > 1
"""

NOTICE_LOOKUP_SQL = """
SELECT desertionNo, created_date, processState FROM animal_info
WHERE desertionNo IN (SELECT desertionNo FROM animal_status WHERE stateUpdateDt = DATE '2023-05-31')
"""

_ID_OK = "coalesce(regexp_full_match(desertionNo, '[0-9]+') AND TRY_CAST(desertionNo AS BIGINT) IS NOT NULL, false)"


def _date_ok(c: str) -> str:
    return (f"({c} IS NULL OR coalesce(regexp_full_match({c}, '[0-9]{{8}}') "
            f"AND try_strptime({c}, '%Y%m%d') IS NOT NULL, false))")


SNAPSHOT_VALIDATION_QUARANTINE_SQL = f"""
SELECT snapshot_date, make_timestamp(epoch_us(landed_at)) AS landed_at, row_index, reason IS NULL AS valid, reason,
       CASE WHEN {_ID_OK} THEN TRY_CAST(desertionNo AS BIGINT) END AS desertion_no,
       CASE WHEN regexp_full_match(happenDt, '[0-9]{{8}}')
            THEN CAST(try_strptime(happenDt, '%Y%m%d') AS DATE) END AS happen_dt
FROM (
  SELECT *, CASE WHEN NOT {_ID_OK} THEN 'desertionNo'
                 WHEN NOT {_date_ok('happenDt')} THEN 'happenDt'
                 WHEN NOT {_date_ok('noticeSdt')} THEN 'noticeSdt'
                 WHEN NOT {_date_ok('noticeEdt')} THEN 'noticeEdt' END AS reason
  FROM notice_snapshots)
"""
