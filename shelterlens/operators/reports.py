"""The published reports: outcome, regional, seasonal, age and breed counts.

Every report aggregates first and applies windows, joins to dimensions and
orderings only to the aggregated rows, whose number is bounded by the number
of outcomes, authorities, ages or breeds, never by the number of notices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelterlens.functions import decode as D
from shelterlens.functions.ratios import fraction_3dp, percentage_2dp
from shelterlens.operators.analytics import DECODED_VERSIONS_SQL as _V
from shelterlens.operators.analytics import closed_versions, open_recent

def _count(name: str = "count"):
    return F.count(F.lit(1)).alias(name)


# ---------------------------------------------------------------- raw-table charts

def latest_day_count(raw: DataFrame) -> DataFrame:
    """Rows whose happen day is the latest happen day present; 0 on empty input.

    One scan: rows per day (partially aggregated map-side), then the count of
    the greatest day. The clock is not read.
    """
    per_day = raw.where(F.col("happenDt").isNotNull()).groupBy("happenDt").agg(_count("n"))
    return per_day.agg(F.coalesce(F.max_by("n", "happenDt"), F.lit(0)).cast("bigint").alias("cnt"))


def in_care_count(raw: DataFrame, as_of) -> DataFrame:
    """Raw rows in care that happened within the month before ``as_of`` (every copy counts)."""
    return open_recent(raw, as_of).agg(_count("cnt"))


# ---------------------------------------------------------------- outcome charts

def outcome_counts(analytics: DataFrame) -> DataFrame:
    """Closed versions per outcome."""
    return closed_versions(analytics).groupBy("endState").agg(_count())


def outcome_share_by_infancy(analytics: DataFrame) -> DataFrame:
    """Each outcome's percentage of the closed versions of its ``lt60Day`` group."""
    counts = closed_versions(analytics).groupBy("lt60Day", "endState").agg(_count())
    d = F.sum("count").over(Window.partitionBy("lt60Day"))
    return counts.select("lt60Day", "endState", "count", percentage_2dp("count", d).alias("percentage"))


def outcome_share_by_infancy_species(analytics: DataFrame) -> DataFrame:
    """Outcome percentages within (species, ``lt60Day``), for the three species."""
    counts = (closed_versions(analytics).where(F.col("kindCd").isin(D.SPECIES))
              .groupBy("kindCd", "lt60Day", "endState").agg(_count()))
    d = F.sum("count").over(Window.partitionBy("kindCd", "lt60Day"))
    return counts.select("kindCd", "lt60Day", "endState", "count",
                         percentage_2dp("count", d).alias("percentage"))


def outcome_by_org(analytics: DataFrame) -> DataFrame:
    """Closed versions per authority and outcome; null ``orgNm`` is its own group."""
    return closed_versions(analytics).groupBy("orgNm", "endState").agg(_count())


def outcome_share_by_org(analytics: DataFrame) -> DataFrame:
    """Each outcome's share of the closed versions of its authority."""
    counts = outcome_by_org(analytics)
    total = F.sum("count").over(Window.partitionBy("orgNm"))
    return (counts.withColumn("total", total)
            .select("orgNm", "endState", "count", "total",
                    percentage_2dp("count", "total").alias("percentage")))


def outcome_by_species(analytics: DataFrame) -> DataFrame:
    """Closed versions per species and outcome; null species is a group."""
    return closed_versions(analytics).groupBy("kindCd", "endState").agg(_count())


def outcome_subtotals(analytics: DataFrame) -> DataFrame:
    """Closed versions per infancy flag and per species, every listed group present.

    One pass of conditional counts, unpivoted; an empty group gives 0.
    """
    closed = closed_versions(analytics)
    groups = [("lt60Day", "0", F.col("lt60Day") == 0), ("lt60Day", "1", F.col("lt60Day") == 1)]
    groups += [("species", s, F.col("kindCd") == s) for s in D.SPECIES]
    totals = closed.agg(*[F.count_if(cond).alias(f"c{i}") for i, (_, _, cond) in enumerate(groups)])
    rows = F.array(*[F.struct(F.lit(level).alias("level"), F.lit(group).alias("group"),
                              F.coalesce(F.col(f"c{i}"), F.lit(0)).cast("bigint").alias("count"))
                     for i, (level, group, _) in enumerate(groups)])
    return totals.select(F.inline(rows))


# ---------------------------------------------------------------- seasonal charts

def _year(c: str = "happenDt"):
    return F.date_format(F.col(c), "yyyy")


def _quarter(c: str = "happenDt"):
    return F.quarter(F.col(c)).cast("string")


def quarterly_counts(analytics: DataFrame) -> DataFrame:
    """All versions per year and quarter (both strings) of the happen day."""
    return analytics.groupBy(_year().alias("year"), _quarter().alias("quarter")).agg(_count())


def quarterly_counts_by_species(analytics: DataFrame) -> DataFrame:
    """All versions per species, year and quarter."""
    return analytics.groupBy("kindCd", _year().alias("year"), _quarter().alias("quarter")).agg(_count())


def monthly_intake_by_species(raw: DataFrame) -> DataFrame:
    """Distinct notices per happen month and species, over all raw rows.

    De-duplicates (month, species, id) first, so the count is a plain count
    and no single task collects one group's ids.
    """
    keyed = raw.select(F.date_format("happenDt", "yyyy-MM").alias("month"),
                       D.kind_species("kindCd").alias("species"), "desertionNo")
    return keyed.distinct().groupBy("month", "species").agg(_count("notices"))


def org_top_k(analytics: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` authorities with most versions in each happen year (ties by name)."""
    counts = (analytics.where(F.col("happenDt").isNotNull() & F.col("orgNm").isNotNull())
              .groupBy(F.year("happenDt").alias("year"), "orgNm").agg(_count("cases")))
    rank = F.row_number().over(Window.partitionBy("year").orderBy(F.desc("cases"), F.asc("orgNm")))
    return (counts.withColumn("rank", rank).where(F.col("rank") <= k)
            .select(F.col("year").cast("int"), F.col("rank").cast("int"), "orgNm", "cases"))


def approx_distinct_notices_by_org(raw: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Rows and an approximate count of distinct notices per authority, over all raw rows.

    Each group keeps an HLL sketch (``lg_config_k`` = 14: about 0.8% standard
    error, 16 KB at most per group). The sketch stores exact coupons while a
    group is small, so small counts come out exact, and partial sketches merge
    map-side: a dominant authority costs one sketch per task, not a set of ids.
    """
    est = F.hll_sketch_estimate(F.hll_sketch_agg("desertionNo", lg_config_k))
    return raw.groupBy("orgNm").agg(_count("rows"), est.cast("bigint").alias("distinct_notices"))


def notice_delay_by_org(raw: DataFrame, late_days: int = 14) -> DataFrame:
    """Per authority: how long after the found day its notices start, over each notice's current row.

    A notice's current row is its latest load day's (greatest state, then
    greatest special mark), as in ``current_versions``; notices without both
    days are left out. ``late`` counts notices posted more than ``late_days``
    days after the animal was found.
    """
    best = F.max(F.struct("created_date", "processState", "specialMark", "happenDt", "noticeSdt", "orgNm"))
    current = raw.groupBy("desertionNo").agg(best.alias("b")).select(
        "b.orgNm", F.datediff("b.noticeSdt", "b.happenDt").alias("delay"))
    return (current.where(F.col("delay").isNotNull()).groupBy("orgNm").agg(
        _count("notices"), F.avg("delay").alias("avg_delay_days"),
        F.max("delay").cast("int").alias("max_delay_days"),
        F.count_if(F.col("delay") > late_days).alias("late_notices")))


# ---------------------------------------------------------------- regional charts

def province_counts(analytics: DataFrame) -> DataFrame:
    """All versions per province name (first word of ``orgNm``, or the whole value)."""
    return analytics.groupBy(D.province_name("orgNm").alias("name")).agg(_count())


def region_code_counts(analytics: DataFrame, iso: DataFrame) -> DataFrame:
    """All versions per province code; unmatched authorities form the null-code group.

    Counts per join key first, so only the aggregated keys meet the code table.
    """
    per_key = analytics.groupBy(D.province_key("orgNm").alias("extracted")).agg(_count("n"))
    codes = iso.select(F.col("name").alias("extracted"), "code")
    return (per_key.join(codes, "extracted", "left")
            .groupBy("code").agg(F.sum("n").cast("bigint").alias("count")))


def region_intensity(analytics: DataFrame, iso: DataFrame) -> DataFrame:
    """Every province of the code table with its count, a data flag and count / largest."""
    counts = province_counts(analytics)
    joined = iso.select("name", "code").join(counts, "name", "left")
    largest = F.max("count").over(Window.partitionBy())
    intensity = F.when(F.col("count").isNotNull() & (largest > 0), F.col("count") / largest)
    return joined.select("name", "code", "count", F.col("count").isNotNull().alias("has_data"),
                         intensity.cast("double").alias("intensity"))


def income_by_location(income: DataFrame) -> DataFrame:
    """Average of the non-null incomes per location; all-null locations drop out."""
    return (income.where(F.col("income").isNotNull()).groupBy("location")
            .agg(F.avg("income").alias("income_avg")))


def income_vs_cases(analytics: DataFrame, income: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` richest and ``n`` poorest locations with their case counts."""
    avg = income_by_location(income)
    top = avg.orderBy(F.desc("income_avg"), F.asc("location")).limit(n)
    bottom = avg.orderBy(F.asc("income_avg"), F.asc("location")).limit(n)
    chosen = top.unionByName(bottom).dropDuplicates(["location"])
    cases = analytics.groupBy(F.col("orgNm").alias("location")).agg(_count("caseNum"))
    return (chosen.join(cases, "location", "left")
            .select("location", "income_avg", F.coalesce("caseNum", F.lit(0)).cast("bigint").alias("caseNum")))


# ---------------------------------------------------------------- age and breed charts

def age_distribution(analytics: DataFrame, min_rows: int = 2) -> DataFrame:
    """Count and fraction per decoded age, for age groups of more than ``min_rows`` versions.

    The denominator sums ``ageCount`` over the kept groups; a kept null-age group
    has ``ageCount`` 0.
    """
    groups = (analytics.groupBy("age").agg(F.count("age").alias("ageCount"), _count("n"))
              .where(F.col("n") > min_rows))
    d = F.sum("ageCount").over(Window.partitionBy())
    return groups.select("age", "ageCount", fraction_3dp("ageCount", d).alias("agePercent"))


def breed_stray_vs_registered(analytics: DataFrame, register: DataFrame, n: int = 100) -> DataFrame:
    """Stray and registered counts per registered dog or cat breed, top ``n`` by registrations."""
    pets = [D.DOG, D.CAT]
    registered = (register.where(F.col("kindCd").isin(pets))
                  .groupBy("kindCd", F.trim("kindSpcs").alias("kindSpcs"))
                  .agg(F.sum("registerCnt").cast("bigint").alias("registerCnt")))
    stray = (analytics.where(F.col("kindCd").isin(pets))
             .groupBy("kindCd", F.trim("kindSpcs").alias("kindSpcs")).agg(_count("staryCnt")))
    joined = registered.join(stray, ["kindCd", "kindSpcs"], "left")
    return (joined.select("kindCd", "kindSpcs", F.coalesce("staryCnt", F.lit(0)).cast("bigint").alias("staryCnt"),
                          "registerCnt")
            .orderBy(F.desc("registerCnt"), F.asc("kindCd"), F.asc("kindSpcs")).limit(n))


# ---------------------------------------------------------------- in-care listing

LISTING_COLUMNS = ["desertionNo", "happenDt", "popfile", "kindCd", "kindSpcs", "colorCd", "age",
                   "weight", "sexCd", "specialMark", "careNm", "careAddr"]


def in_care_listing(analytics: DataFrame, raw: DataFrame, as_of, species=(D.DOG, D.CAT)) -> DataFrame:
    """Recent in-care versions of the given species, joined to every raw row for the photo.

    A notice loaded on several days appears once per raw row, as the listing
    query returns it.
    """
    candidates = open_recent(analytics, as_of, list(species))
    photos = raw.select("desertionNo", "popfile")
    return candidates.join(photos, "desertionNo", "inner").select(*LISTING_COLUMNS)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over views named after the stored tables; each states what
# the report of the same name returns. Run date 2023-06-01 where one is needed.

_PROVINCE_SQL = ("CASE WHEN strpos(orgNm, ' ') > 0 THEN substr(orgNm, 1, strpos(orgNm, ' ') - 1) "
                 "ELSE orgNm END")

LATEST_DAY_COUNT_SQL = """
SELECT count(*) AS cnt FROM animal_info WHERE happenDt = (SELECT max(happenDt) FROM animal_info)
"""

IN_CARE_COUNT_SQL = """
SELECT count(*) AS cnt FROM animal_info
WHERE processState = '보호중' AND happenDt >= DATE '2023-05-01'
"""

OUTCOME_COUNTS_SQL = f"""
WITH v AS ({_V})
SELECT endState, count(*) AS count FROM v WHERE endState IS NOT NULL GROUP BY endState
"""

OUTCOME_SHARE_BY_INFANCY_SQL = f"""
WITH v AS ({_V}),
c AS (SELECT lt60Day, endState, count(*) AS count FROM v WHERE endState IS NOT NULL GROUP BY 1, 2),
t AS (SELECT *, CAST(sum(count) OVER (PARTITION BY lt60Day) AS BIGINT) AS d FROM c)
SELECT lt60Day, endState, count, CAST((20000 * count + d) // (2 * d) AS DOUBLE) / 100 AS percentage FROM t
"""

OUTCOME_SHARE_BY_INFANCY_SPECIES_SQL = f"""
WITH v AS ({_V}),
c AS (SELECT kindCd, lt60Day, endState, count(*) AS count FROM v
      WHERE endState IS NOT NULL AND kindCd IN ('개', '고양이', '기타축종') GROUP BY 1, 2, 3),
t AS (SELECT *, CAST(sum(count) OVER (PARTITION BY kindCd, lt60Day) AS BIGINT) AS d FROM c)
SELECT kindCd, lt60Day, endState, count, CAST((20000 * count + d) // (2 * d) AS DOUBLE) / 100 AS percentage FROM t
"""

OUTCOME_BY_ORG_SQL = f"""
WITH v AS ({_V})
SELECT orgNm, endState, count(*) AS count FROM v WHERE endState IS NOT NULL GROUP BY 1, 2
"""

OUTCOME_SHARE_BY_ORG_SQL = f"""
WITH v AS ({_V}),
c AS (SELECT orgNm, endState, count(*) AS count FROM v WHERE endState IS NOT NULL GROUP BY 1, 2),
t AS (SELECT *, CAST(sum(count) OVER (PARTITION BY orgNm) AS BIGINT) AS total FROM c)
SELECT orgNm, endState, count, total, CAST((20000 * count + total) // (2 * total) AS DOUBLE) / 100 AS percentage FROM t
"""

OUTCOME_BY_SPECIES_SQL = f"""
WITH v AS ({_V})
SELECT kindCd, endState, count(*) AS count FROM v WHERE endState IS NOT NULL GROUP BY 1, 2
"""

OUTCOME_SUBTOTALS_SQL = f"""
WITH v AS ({_V}), c AS (SELECT * FROM v WHERE endState IS NOT NULL)
SELECT 'lt60Day' AS level, '0' AS "group", (SELECT count(*) FROM c WHERE lt60Day = 0) AS count
UNION ALL SELECT 'lt60Day', '1', (SELECT count(*) FROM c WHERE lt60Day = 1)
UNION ALL SELECT 'species', '개', (SELECT count(*) FROM c WHERE kindCd = '개')
UNION ALL SELECT 'species', '고양이', (SELECT count(*) FROM c WHERE kindCd = '고양이')
UNION ALL SELECT 'species', '기타축종', (SELECT count(*) FROM c WHERE kindCd = '기타축종')
"""

QUARTERLY_COUNTS_SQL = f"""
WITH v AS ({_V})
SELECT strftime(happenDt, '%Y') AS year, CAST(quarter(happenDt) AS VARCHAR) AS quarter, count(*) AS count
FROM v GROUP BY 1, 2
"""

QUARTERLY_COUNTS_BY_SPECIES_SQL = f"""
WITH v AS ({_V})
SELECT kindCd, strftime(happenDt, '%Y') AS year, CAST(quarter(happenDt) AS VARCHAR) AS quarter, count(*) AS count
FROM v GROUP BY 1, 2, 3
"""

MONTHLY_INTAKE_BY_SPECIES_SQL = r"""
SELECT strftime(happenDt, '%Y-%m') AS month,
       CASE WHEN regexp_matches(kindCd, '\[(.*?)\]') THEN regexp_extract(kindCd, '\[(.*?)\]', 1) END AS species,
       count(DISTINCT desertionNo) AS notices
FROM animal_info GROUP BY 1, 2
"""

ORG_TOP_K_SQL = f"""
WITH v AS ({_V}),
c AS (SELECT CAST(year(happenDt) AS INTEGER) AS year, orgNm, count(*) AS cases FROM v
      WHERE happenDt IS NOT NULL AND orgNm IS NOT NULL GROUP BY 1, 2)
SELECT year, CAST(rank AS INTEGER) AS rank, orgNm, cases
FROM (SELECT *, row_number() OVER (PARTITION BY year ORDER BY cases DESC, orgNm ASC) AS rank FROM c)
WHERE rank <= 10
"""

PROVINCE_COUNTS_SQL = f"""
WITH v AS ({_V})
SELECT {_PROVINCE_SQL} AS name, count(*) AS count FROM v GROUP BY 1
"""

REGION_CODE_COUNTS_SQL = f"""
WITH v AS ({_V})
SELECT i.code, count(*) AS count
FROM v LEFT JOIN iso_kr i ON i.name = trim(substr(v.orgNm, 1, strpos(v.orgNm, ' ')))
GROUP BY 1
"""

REGION_INTENSITY_SQL = f"""
WITH v AS ({_V}),
c AS (SELECT {_PROVINCE_SQL} AS name, count(*) AS count FROM v GROUP BY 1),
j AS (SELECT i.name, i.code, c.count FROM iso_kr i LEFT JOIN c ON c.name = i.name),
m AS (SELECT *, max(count) OVER () AS mx FROM j)
SELECT name, code, count, count IS NOT NULL AS has_data,
       CASE WHEN count IS NOT NULL AND mx > 0 THEN CAST(count AS DOUBLE) / mx END AS intensity
FROM m
"""

INCOME_VS_CASES_SQL = f"""
WITH v AS ({_V}),
a AS (SELECT location, avg(income) AS income_avg FROM family_income_info WHERE income IS NOT NULL GROUP BY 1),
sel AS (SELECT * FROM (SELECT * FROM a ORDER BY income_avg DESC, location ASC LIMIT 10)
        UNION SELECT * FROM (SELECT * FROM a ORDER BY income_avg ASC, location ASC LIMIT 10)),
c AS (SELECT orgNm, count(*) AS n FROM v GROUP BY 1)
SELECT sel.location, sel.income_avg, CAST(coalesce(c.n, 0) AS BIGINT) AS caseNum
FROM sel LEFT JOIN c ON c.orgNm = sel.location
"""

AGE_DISTRIBUTION_SQL = f"""
WITH v AS ({_V}),
g AS (SELECT age, count(age) AS ageCount FROM v GROUP BY age HAVING count(*) > 2),
t AS (SELECT *, CAST(sum(ageCount) OVER () AS BIGINT) AS d FROM g)
SELECT age, ageCount,
       CASE WHEN d <> 0 THEN CAST((2000 * ageCount + d) // (2 * d) AS DOUBLE) / 1000 END AS agePercent
FROM t
"""

BREED_STRAY_VS_REGISTERED_SQL = f"""
WITH v AS ({_V}),
r AS (SELECT kindCd, trim(kindSpcs) AS kindSpcs, CAST(sum(registerCnt) AS BIGINT) AS registerCnt
      FROM animal_register WHERE kindCd IN ('개', '고양이') GROUP BY 1, 2),
s AS (SELECT kindCd, trim(kindSpcs) AS kindSpcs, count(*) AS staryCnt FROM v
      WHERE kindCd IN ('개', '고양이') GROUP BY 1, 2)
SELECT r.kindCd, r.kindSpcs, CAST(coalesce(s.staryCnt, 0) AS BIGINT) AS staryCnt, r.registerCnt
FROM r LEFT JOIN s ON s.kindCd = r.kindCd AND s.kindSpcs = r.kindSpcs
ORDER BY r.registerCnt DESC, r.kindCd, r.kindSpcs LIMIT 100
"""

IN_CARE_LISTING_SQL = f"""
WITH v AS ({_V})
SELECT v.desertionNo, v.happenDt, i.popfile, v.kindCd, v.kindSpcs, v.colorCd, v.age, v.weight,
       v.sexCd, v.specialMark, v.careNm, v.careAddr
FROM v JOIN animal_info i ON i.desertionNo = v.desertionNo
WHERE v.processState = '보호중' AND v.happenDt >= DATE '2023-05-01' AND v.kindCd IN ('개', '고양이')
"""

NOTICE_DELAY_BY_ORG_SQL = """
WITH c AS (SELECT orgNm, noticeSdt - happenDt AS delay FROM (
    SELECT *, row_number() OVER (PARTITION BY desertionNo ORDER BY created_date DESC,
              processState DESC NULLS LAST, specialMark DESC NULLS LAST, happenDt DESC NULLS LAST,
              noticeSdt DESC NULLS LAST, orgNm DESC NULLS LAST) AS rn
    FROM animal_info) WHERE rn = 1)
SELECT orgNm, count(*) AS notices, avg(delay) AS avg_delay_days, CAST(max(delay) AS INTEGER) AS max_delay_days,
       count(*) FILTER (WHERE delay > 14) AS late_notices
FROM c WHERE delay IS NOT NULL GROUP BY orgNm
"""
