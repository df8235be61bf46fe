"""Column lists and Spark schemas of the notice data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The 23 fields of one notice, in the order the notice API lists them.
NOTICE_FIELDS = [
    "desertionNo", "filename", "happenDt", "happenPlace", "kindCd", "colorCd",
    "age", "weight", "noticeNo", "noticeSdt", "noticeEdt", "popfile",
    "processState", "sexCd", "neuterYn", "specialMark", "careNm", "careTel",
    "careAddr", "orgNm", "chargeNm", "officetel", "noticeComment",
]

DATE_FIELDS = ["happenDt", "noticeSdt", "noticeEdt"]

# Raw table = the 23 typed notice fields plus the load day.
RAW_COLUMNS = NOTICE_FIELDS + ["created_date"]


def _notice_type(name: str) -> T.DataType:
    if name == "desertionNo":
        return T.LongType()
    if name in DATE_FIELDS:
        return T.DateType()
    return T.StringType()


NOTICE_SCHEMA = T.StructType([T.StructField(n, _notice_type(n), True) for n in NOTICE_FIELDS])

RAW_SCHEMA = T.StructType(NOTICE_SCHEMA.fields + [T.StructField("created_date", T.DateType(), True)])

# Every notice field as text, the way the API and the snapshot files carry them.
NOTICE_TEXT_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in NOTICE_FIELDS])

STATUS_SCHEMA = T.StructType([
    T.StructField("desertionNo", T.LongType(), True),
    T.StructField("processState", T.StringType(), True),
    T.StructField("stateUpdateDt", T.DateType(), True),
])

# Columns of the decoded analytics table, in order.
ANALYTICS_COLUMNS = [
    "desertionNo", "happenDt", "happenPlace", "kindCd", "kindSpcs", "colorCd",
    "birth", "age", "lt60Day", "weight", "noticeNo", "noticeSdt", "noticeEdt",
    "processState", "endState", "sexCd", "neuterYn", "specialMark", "careNm",
    "careAddr", "orgNm", "chargeNm", "officeTel", "noticeComment",
]
