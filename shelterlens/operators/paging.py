"""The in-care listing as keyed documents, and keyset paging over it.

Pages are ordered by ``happenDt`` descending, then ``desertionNo`` descending.
A cursor is a (happenDt, desertionNo) struct; pages are found with a keyset
predicate and a distributed top-k (``TakeOrderedAndProject``), never by
numbering the whole collection. Cursors computed from the data enter as
scalar subqueries, so the driver only plans and never collects rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelterlens.functions import decode as D
from shelterlens.operators.analytics import open_recent
from shelterlens.operators.reports import IN_CARE_LISTING_SQL as _LISTING

COLLECTIONS = {D.DOG: "dog", D.CAT: "cat"}
DOC_PREFIX = "공고번호_"  # document id prefix: "notice number_" + id
PAGE_SIZE = 10
#: What a listing card shows besides the photo, breed, shelter and day.
CARD_FIELDS = ["kindCd", "colorCd", "age", "weight", "sexCd", "specialMark", "careAddr"]


def order_key() -> Column:
    return F.struct("happenDt", "desertionNo")


def _desc() -> list[Column]:
    return [F.desc("happenDt"), F.desc("desertionNo")]


def _asc() -> list[Column]:
    return [F.asc("happenDt"), F.asc("desertionNo")]


def listing_documents(listing: DataFrame) -> DataFrame:
    """One document per (collection, notice) from listing rows (dogs and cats).

    ``happenDt`` is the notice's greatest among its rows; the other fields
    come from the row holding the greatest (happenDt, popfile, kindSpcs, careNm),
    then the greatest remaining card fields.
    """
    coll = F.when(F.col("kindCd") == D.DOG, F.lit("dog")).when(F.col("kindCd") == D.CAT, F.lit("cat"))
    best = F.max(F.struct("happenDt", "popfile", "kindSpcs", "careNm", *CARD_FIELDS)).alias("b")
    docs = (listing.withColumn("collection", coll).where(F.col("collection").isNotNull())
            .groupBy("collection", "desertionNo").agg(best))
    return docs.select(
        "collection",
        F.concat(F.lit(DOC_PREFIX), F.col("desertionNo").cast("string")).alias("doc_id"),
        "desertionNo",
        F.col("b.happenDt").alias("happenDt"),
        F.date_format("b.happenDt", "yyyy-MM-dd").alias("happen_dt"),
        F.col("b.popfile").alias("popfile"), F.col("b.kindSpcs").alias("kindSpcs"),
        F.col("b.careNm").alias("careNm"), *[F.col(f"b.{c}").alias(c) for c in CARD_FIELDS],
    )


def listing_keys(analytics: DataFrame, as_of) -> DataFrame:
    """(collection, desertionNo, happenDt) of every listing document, as ``listing_documents`` orders them.

    Pages are cut by these columns alone, so the photos, which every raw copy has, aren't joined.
    """
    coll = F.when(F.col("kindCd") == D.DOG, F.lit("dog")).otherwise(F.lit("cat"))
    return (open_recent(analytics, as_of, list(COLLECTIONS)).where("desertionNo is not null")
            .groupBy(coll.alias("collection"), "desertionNo").agg(F.max("happenDt").alias("happenDt")))


def nth_row_key(docs: DataFrame, n: int, exact: bool = True) -> Column:
    """Scalar subquery: order key of the ``n``-th row (or of the last, if ``exact`` is False)."""
    top = docs.orderBy(*_desc()).limit(n).select(order_key().alias("k"))
    key = F.min("k")
    if exact:
        key = F.when(F.count(F.lit(1)) >= n, key)
    return top.select(key).scalar()


def _numbered(page: DataFrame, order: list[Column]) -> DataFrame:
    # ``page`` is already limited to one page, so this window sorts <= size rows
    pos = F.row_number().over(Window.orderBy(*order)).cast("int")
    return page.select(pos.alias("position"), "desertionNo", "happenDt")


def page_after(docs: DataFrame, cursor: Column, size: int = PAGE_SIZE) -> DataFrame:
    """The ``size`` rows strictly after ``cursor`` in listing order, positions 1..n."""
    page = docs.where(order_key() < cursor).orderBy(*_desc()).limit(size)
    return _numbered(page, _desc())


def page_before(docs: DataFrame, cursor: Column, size: int = PAGE_SIZE) -> DataFrame:
    """The ``size`` rows immediately before ``cursor``, returned in listing order."""
    page = docs.where(order_key() > cursor).orderBy(*_asc()).limit(size)
    return _numbered(page, _desc())


def last_pages(docs: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """Per collection, its last page (ranks ``size*floor((n-1)/size)+1`` .. n), newest first.

    The oldest ``size`` rows per collection come from a per-group top-k that
    Spark limits before the shuffle (``WindowGroupLimit``); only then are they
    cut to the last page's length.
    """
    asc_pos = F.row_number().over(Window.partitionBy("collection").orderBy(*_asc()))
    oldest = docs.select("collection", "desertionNo", "happenDt", asc_pos.alias("p")).where(F.col("p") <= size)
    counts = docs.groupBy("collection").agg(F.count(F.lit(1)).alias("n"))
    last_len = F.pmod(F.col("n") - 1, F.lit(size)) + 1
    return (oldest.join(counts, "collection")
            .where(F.col("p") <= last_len)
            .select("collection", (F.col("n") - F.col("p") + 1).cast("bigint").alias("rank"),
                    "desertionNo", "happenDt"))


def page_counts(docs: DataFrame, collections: list[str] | None = None, size: int = PAGE_SIZE) -> DataFrame:
    """Per collection (each listed one present): document count and 0-based last page index."""
    collections = collections or list(COLLECTIONS.values())
    totals = docs.agg(*[F.count_if(F.col("collection") == c).alias(f"c{i}") for i, c in enumerate(collections)])
    rows = F.array(*[F.struct(F.lit(c).alias("collection"), F.col(f"c{i}").cast("bigint").alias("total"))
                     for i, c in enumerate(collections)])
    out = totals.select(F.inline(rows))
    last = F.when(F.col("total") > 0, F.floor((F.col("total") - 1) / size)).cast("bigint")
    return out.select("collection", "total", last.alias("last_page"))


def listing_labels(listing: DataFrame) -> DataFrame:
    """Card labels: shelter with address, age with weight, sex and colour."""
    care = F.concat(F.col("careNm"), F.lit(" ( "), F.col("careAddr"), F.lit(" )"))
    age = F.concat(F.col("age").cast("string"), F.lit("살 / "), F.col("weight"))  # "<age> years / <weight>"
    sex = F.when(F.col("sexCd") == "F", F.lit("암컷")).otherwise(F.lit("수컷"))  # female / male
    color = F.coalesce(F.col("colorCd"), F.lit("기록없음"))  # "no record"
    return listing.select("desertionNo", care.alias("care_label"), age.alias("age_label"),
                          sex.alias("sex_label"), color.alias("color_label"))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Recent in-care dog and cat documents for run date 2023-06-01, numbered over the
# whole collection (fine for a reference, not for the job itself).
_DOCS = f"""
WITH l AS ({_LISTING}),
n AS (SELECT CASE kindCd WHEN '개' THEN 'dog' ELSE 'cat' END AS collection, *,
             row_number() OVER (PARTITION BY kindCd, desertionNo
                                ORDER BY happenDt DESC NULLS LAST, popfile DESC NULLS LAST,
                                         kindSpcs DESC NULLS LAST, careNm DESC NULLS LAST) AS rn FROM l),
docs AS (SELECT collection, '공고번호_' || CAST(desertionNo AS VARCHAR) AS doc_id, desertionNo, happenDt,
                strftime(happenDt, '%Y-%m-%d') AS happen_dt, popfile, kindSpcs, careNm
         FROM n WHERE rn = 1),
ranked AS (SELECT *, row_number() OVER (PARTITION BY collection ORDER BY happenDt DESC, desertionNo DESC) AS rk,
                  count(*) OVER (PARTITION BY collection) AS total FROM docs)
"""

IN_CARE_LISTING_PUBLISH_SQL = _DOCS + """
SELECT collection, doc_id, desertionNo, happen_dt, popfile, kindSpcs, careNm FROM docs
"""

LISTING_PAGE_FORWARD_SQL = _DOCS + """
SELECT CAST(rk - 10 AS INTEGER) AS position, desertionNo, happenDt FROM ranked
WHERE collection = 'dog' AND rk BETWEEN 11 AND 20
"""

LISTING_PAGE_BACKWARD_SQL = _DOCS + """
, c AS (SELECT least(21, max(total)) AS cur FROM ranked WHERE collection = 'dog')
SELECT CAST(rk - greatest(cur - 10, 1) + 1 AS INTEGER) AS position, desertionNo, happenDt
FROM ranked, c WHERE collection = 'dog' AND rk >= cur - 10 AND rk < cur
"""

LISTING_PAGE_LAST_SQL = _DOCS + """
SELECT collection, CAST(rk AS BIGINT) AS rank, desertionNo, happenDt FROM ranked
WHERE rk >= 10 * ((total - 1) // 10) + 1
"""

LISTING_PAGE_COUNT_SQL = _DOCS + """
, names AS (SELECT 'dog' AS collection UNION ALL SELECT 'cat')
SELECT names.collection, count(docs.doc_id) AS total,
       CASE WHEN count(docs.doc_id) > 0 THEN CAST((count(docs.doc_id) - 1) // 10 AS BIGINT) END AS last_page
FROM names LEFT JOIN docs ON docs.collection = names.collection GROUP BY names.collection
"""

LISTING_LABELS_SQL = f"""
WITH l AS ({_LISTING})
SELECT desertionNo, careNm || ' ( ' || careAddr || ' )' AS care_label,
       CAST(age AS VARCHAR) || '살 / ' || weight AS age_label,
       CASE WHEN sexCd = 'F' THEN '암컷' ELSE '수컷' END AS sex_label,
       coalesce(colorCd, '기록없음') AS color_label
FROM l
"""
