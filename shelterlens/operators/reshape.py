"""Reshaping of aggregated reports for charts: rollups, pivots, series, label order, bands.

Inputs are aggregated reports (a few hundred rows at most), so unpartitioned
windows and per-outcome arrays here never hold more than one report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelterlens.operators import reports as _R
from shelterlens.operators.reports import income_by_location

# Chart colour bands. Income: the first upper bound the average falls below
# gives the band (7 for < 400 down to 1 for < 6000), else 0.
INCOME_BANDS = [(400, 7), (900, 6), (1200, 5), (1500, 4), (2000, 3), (4000, 2), (6000, 1)]
INCOME_BAND_ELSE = 0
# Dog breeds by registrations: the first lower bound exceeded gives the band, else 0.
DOG_REGISTER_BANDS = [(20000, 6), (10000, 5), (5000, 4), (1000, 3), (400, 2), (200, 1)]
DOG_REGISTER_BAND_ELSE = 0
# Other species by registrations: first lower bound exceeded, else 4.
OTHER_REGISTER_BANDS = [(500, 0), (300, 1), (200, 2), (50, 3)]
OTHER_REGISTER_BAND_ELSE = 4


def breed_rollup(report: DataFrame) -> DataFrame:
    """Species -> breed totals of ``staryCnt`` and ``registerCnt``, without a grand total."""
    rolled = report.rollup("kindCd", "kindSpcs").agg(
        F.sum("staryCnt").cast("bigint").alias("staryCnt"),
        F.sum("registerCnt").cast("bigint").alias("registerCnt"),
        F.grouping_id().alias("g"))
    level = F.when(F.col("g") == 0, F.lit("breed")).otherwise(F.lit("species"))
    return (rolled.where(F.col("g") < 3)
            .select("kindCd", "kindSpcs", level.alias("level"), "staryCnt", "registerCnt"))


def quarter_pivot(quarterly: DataFrame) -> DataFrame:
    """Year x quarter matrix of counts (q1..q4), 0 where a year lacks a quarter."""
    quarters = ["1", "2", "3", "4"]
    pivoted = (quarterly.where(F.col("year").isNotNull())
               .groupBy("year").pivot("quarter", quarters).agg(F.sum("count")))
    return pivoted.select("year", *[F.coalesce(F.col(q), F.lit(0)).cast("bigint").alias(f"q{q}")
                                    for q in quarters])


def outcome_series(by_org: DataFrame) -> DataFrame:
    """One series of (orgNm, count) points per outcome, by count desc then orgNm (nulls first)."""
    pts = F.collect_list(F.struct((-F.col("count")).alias("neg"), F.col("orgNm"), F.col("count")))
    series = by_org.groupBy("endState").agg(F.sort_array(pts).alias("p"))
    points = F.transform("p", lambda x: F.struct(x["orgNm"].alias("orgNm"), x["count"].alias("count")))
    return series.select("endState", points.alias("points"), F.size("p").cast("int").alias("n_points"))


def first_appearance_order(by_org: DataFrame) -> DataFrame:
    """Authority labels in order of first appearance in the report ordered by count.

    An authority first appears at its largest count, so the order is (largest
    count desc, orgNm asc with null first) over one row per authority.
    """
    per_org = by_org.groupBy("orgNm").agg(F.max("count").alias("m"))
    pos = F.row_number().over(Window.orderBy(F.desc("m"), F.asc_nulls_first("orgNm")))
    return per_org.select("orgNm", pos.cast("int").alias("position"))


def _below(value, bands, otherwise):
    expr = None
    for bound, band in bands:
        expr = (F.when(value < bound, F.lit(band)) if expr is None else expr.when(value < bound, F.lit(band)))
    return expr.otherwise(F.lit(otherwise))


def _above(value, bands, otherwise):
    expr = None
    for bound, band in bands:
        expr = (F.when(value > bound, F.lit(band)) if expr is None else expr.when(value > bound, F.lit(band)))
    return expr.otherwise(F.lit(otherwise))


def value_bands(income: DataFrame, register: DataFrame) -> DataFrame:
    """Colour bands: per area by average income, per breed by summed registrations."""
    inc = income_by_location(income).select(
        F.lit("income").alias("kind"), F.col("location").alias("label"),
        F.col("income_avg").cast("double").alias("value"),
        _below(F.col("income_avg"), INCOME_BANDS, INCOME_BAND_ELSE).cast("int").alias("band"))
    reg = register.groupBy("kindCd", "kindSpcs").agg(F.sum("registerCnt").alias("v"))
    band = F.when(F.col("kindCd") == "개", _above(F.col("v"), DOG_REGISTER_BANDS, DOG_REGISTER_BAND_ELSE)) \
        .otherwise(_above(F.col("v"), OTHER_REGISTER_BANDS, OTHER_REGISTER_BAND_ELSE))
    regs = reg.select(F.lit("register").alias("kind"),
                      F.concat(F.col("kindCd"), F.lit(" "), F.col("kindSpcs")).alias("label"),
                      F.col("v").cast("double").alias("value"), band.cast("int").alias("band"))
    return inc.unionByName(regs)


# ---------------------------------------------------------------- reference SQL (DuckDB)

BREED_ROLLUP_SQL = f"""
WITH b AS ({_R.BREED_STRAY_VS_REGISTERED_SQL})
SELECT kindCd, kindSpcs, 'breed' AS level, staryCnt, registerCnt FROM b
UNION ALL
SELECT kindCd, NULL, 'species', CAST(sum(staryCnt) AS BIGINT), CAST(sum(registerCnt) AS BIGINT) FROM b GROUP BY kindCd
"""

QUARTER_PIVOT_SQL = f"""
WITH q AS ({_R.QUARTERLY_COUNTS_SQL})
SELECT year,
       CAST(coalesce(sum(count) FILTER (WHERE quarter = '1'), 0) AS BIGINT) AS q1,
       CAST(coalesce(sum(count) FILTER (WHERE quarter = '2'), 0) AS BIGINT) AS q2,
       CAST(coalesce(sum(count) FILTER (WHERE quarter = '3'), 0) AS BIGINT) AS q3,
       CAST(coalesce(sum(count) FILTER (WHERE quarter = '4'), 0) AS BIGINT) AS q4
FROM q WHERE year IS NOT NULL GROUP BY year
"""

ORG_LABEL_ORDER_SQL = f"""
WITH r AS ({_R.OUTCOME_BY_ORG_SQL}),
o AS (SELECT *, row_number() OVER (ORDER BY count DESC, orgNm ASC NULLS FIRST, endState ASC NULLS FIRST) AS rk FROM r)
SELECT orgNm, CAST(row_number() OVER (ORDER BY min(rk)) AS INTEGER) AS position FROM o GROUP BY orgNm
"""

VALUE_BANDS_SQL = """
SELECT 'income' AS kind, location AS label, a AS value,
       CAST(CASE WHEN a < 400 THEN 7 WHEN a < 900 THEN 6 WHEN a < 1200 THEN 5 WHEN a < 1500 THEN 4
                 WHEN a < 2000 THEN 3 WHEN a < 4000 THEN 2 WHEN a < 6000 THEN 1 ELSE 0 END AS INTEGER) AS band
FROM (SELECT location, avg(income) AS a FROM family_income_info WHERE income IS NOT NULL GROUP BY location)
UNION ALL
SELECT 'register', kindCd || ' ' || kindSpcs, CAST(v AS DOUBLE),
       CAST(CASE WHEN kindCd = '개' THEN
                 CASE WHEN v > 20000 THEN 6 WHEN v > 10000 THEN 5 WHEN v > 5000 THEN 4 WHEN v > 1000 THEN 3
                      WHEN v > 400 THEN 2 WHEN v > 200 THEN 1 ELSE 0 END
            ELSE CASE WHEN v > 500 THEN 0 WHEN v > 300 THEN 1 WHEN v > 200 THEN 2 WHEN v > 50 THEN 3 ELSE 4 END
            END AS INTEGER)
FROM (SELECT kindCd, kindSpcs, sum(registerCnt) AS v FROM animal_register GROUP BY 1, 2)
"""
