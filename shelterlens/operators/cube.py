"""All count-based reports from one pass over the analytics table.

Publishing a dozen reports one by one scans and shuffles the analytics table
once per report. Here a single ``GROUPING SETS`` aggregate counts every
grouping the reports need (partial aggregation right after the expand, one
shuffle of aggregated rows), and each report is derived from that small result.
Rows of a grouping set are picked by ``grouping_id``, so a null in the data is
never confused with a rolled-up column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelterlens.functions import decode as D
from shelterlens.functions.ratios import fraction_3dp, percentage_2dp
from shelterlens.operators.reports import income_by_location

# Dimensions of the grouping sets, in grouping_id bit order.
DIMS = ["endState", "lt60Day", "orgNm", "kindCd", "breed", "year", "quarter", "province", "extracted", "age"]

SETS = {
    "outcome": ["endState"],
    "infancy": ["lt60Day", "endState"],
    "org_outcome": ["orgNm", "endState"],
    "species_outcome": ["kindCd", "endState"],
    "quarter": ["year", "quarter"],
    "province": ["province"],
    "extracted": ["extracted"],
    "age": ["age"],
    "breed": ["kindCd", "breed"],
    "org": ["orgNm"],
}


def _gid(dims: list[str]) -> int:
    n = len(DIMS)
    return sum(1 << (n - 1 - i) for i, d in enumerate(DIMS) if d not in dims)


def report_counts(analytics: DataFrame) -> DataFrame:
    """Counts per grouping set: all versions, closed versions and versions with an age."""
    a = analytics.select(
        "endState", "lt60Day", "orgNm", "kindCd", F.trim("kindSpcs").alias("breed"),
        F.date_format("happenDt", "yyyy").alias("year"), F.quarter("happenDt").cast("string").alias("quarter"),
        D.province_name("orgNm").alias("province"), D.province_key("orgNm").alias("extracted"), "age")
    sets = [[F.col(c) for c in dims] for dims in SETS.values()]
    return a.groupingSets(sets, *DIMS).agg(
        F.grouping_id().alias("gid"), F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("endState").isNotNull()).alias("closed"), F.count("age").alias("with_age"))


def day_counts(raw: DataFrame, copies: Column | int = 1) -> DataFrame:
    """Raw rows per happen day, and those in care. ``copies`` tells how many rows one stands for."""
    n = copies if isinstance(copies, Column) else F.lit(copies)
    return raw.groupBy("happenDt").agg(F.sum(n).cast("bigint").alias("n"),
                                       F.sum(F.when(F.col("processState") == D.IN_CARE, n).otherwise(0)).cast("bigint").alias("in_care"))


def latest_day_count(days: DataFrame) -> DataFrame:
    dated = days.where(F.col("happenDt").isNotNull())
    return dated.agg(F.coalesce(F.max_by("n", "happenDt"), F.lit(0)).cast("bigint").alias("cnt"))


def in_care_count(days: DataFrame, as_of) -> DataFrame:
    recent = days.where(F.col("happenDt") >= F.add_months(F.lit(as_of).cast("date"), -1))
    return recent.agg(F.coalesce(F.sum("in_care"), F.lit(0)).cast("bigint").alias("cnt"))


def _set(cube: DataFrame, name: str) -> DataFrame:
    return cube.where(F.col("gid") == _gid(SETS[name]))


def outcome_counts(cube: DataFrame) -> DataFrame:
    return _set(cube, "outcome").where(F.col("endState").isNotNull()).select("endState", F.col("n").alias("count"))


def outcome_share_by_infancy(cube: DataFrame) -> DataFrame:
    c = _set(cube, "infancy").where(F.col("endState").isNotNull()).select("lt60Day", "endState",
                                                                           F.col("n").alias("count"))
    d = F.sum("count").over(Window.partitionBy("lt60Day"))
    return c.select("lt60Day", "endState", "count", percentage_2dp("count", d).alias("percentage"))


def outcome_by_org(cube: DataFrame) -> DataFrame:
    return (_set(cube, "org_outcome").where(F.col("endState").isNotNull())
            .select("orgNm", "endState", F.col("n").alias("count")))


def outcome_by_species(cube: DataFrame) -> DataFrame:
    return (_set(cube, "species_outcome").where(F.col("endState").isNotNull())
            .select("kindCd", "endState", F.col("n").alias("count")))


def quarterly_counts(cube: DataFrame) -> DataFrame:
    return _set(cube, "quarter").select("year", "quarter", F.col("n").alias("count"))


def province_counts(cube: DataFrame) -> DataFrame:
    return _set(cube, "province").select(F.col("province").alias("name"), F.col("n").alias("count"))


def region_code_counts(cube: DataFrame, iso: DataFrame) -> DataFrame:
    per_key = _set(cube, "extracted").select("extracted", "n")
    codes = iso.select(F.col("name").alias("extracted"), "code")
    return (per_key.join(codes, "extracted", "left")
            .groupBy("code").agg(F.sum("n").cast("bigint").alias("count")))


def income_vs_cases(cube: DataFrame, income: DataFrame, n: int = 10) -> DataFrame:
    avg = income_by_location(income)
    top = avg.orderBy(F.desc("income_avg"), F.asc("location")).limit(n)
    bottom = avg.orderBy(F.asc("income_avg"), F.asc("location")).limit(n)
    chosen = top.unionByName(bottom).dropDuplicates(["location"])
    cases = _set(cube, "org").select(F.col("orgNm").alias("location"), F.col("n").alias("caseNum"))
    return (chosen.join(cases, "location", "left")
            .select("location", "income_avg", F.coalesce("caseNum", F.lit(0)).cast("bigint").alias("caseNum")))


def age_distribution(cube: DataFrame, min_rows: int = 2) -> DataFrame:
    groups = _set(cube, "age").where(F.col("n") > min_rows).select("age", F.col("with_age").alias("ageCount"))
    d = F.sum("ageCount").over(Window.partitionBy())
    return groups.select("age", "ageCount", fraction_3dp("ageCount", d).alias("agePercent"))


def breed_stray_vs_registered(cube: DataFrame, register: DataFrame, n: int = 100) -> DataFrame:
    pets = [D.DOG, D.CAT]
    registered = (register.where(F.col("kindCd").isin(pets))
                  .groupBy("kindCd", F.trim("kindSpcs").alias("kindSpcs"))
                  .agg(F.sum("registerCnt").cast("bigint").alias("registerCnt")))
    stray = (_set(cube, "breed").where(F.col("kindCd").isin(pets))
             .select("kindCd", F.col("breed").alias("kindSpcs"), F.col("n").alias("staryCnt")))
    joined = registered.join(stray, ["kindCd", "kindSpcs"], "left")
    return (joined.select("kindCd", "kindSpcs", F.coalesce("staryCnt", F.lit(0)).cast("bigint").alias("staryCnt"),
                          "registerCnt")
            .orderBy(F.desc("registerCnt"), F.asc("kindCd"), F.asc("kindSpcs")).limit(n))
