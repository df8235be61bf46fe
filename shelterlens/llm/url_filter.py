"""URL allow and block lists, matched by hashed expressions as safe-browsing lists are.

Every URL is expanded into expressions, each a suffix of its host followed by a
prefix of its path. Expressions meet the rules in an equi-join on the first four
bytes of their digests; the full digest confirms a match, and the longest rule
wins. Each distinct URL is expanded and judged once.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterlens.llm.store import keep, quoted, without
from shelterlens.sources.tables import read_table

#: The rules applied to stored pages: (verdict, host and path). The path starts at the first slash.
PAGE_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
              ("allow", "com/fr/"), ("block", "com/de/")]
UNLISTED = "allow"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """Rules as a table (rule, verdict, host, path)."""
    table = spark.createDataFrame([(rule, verdict) for verdict, rule in rules], "rule string, verdict string")
    return table.select("rule", "verdict", F.substring_index("rule", "/", 1).alias("host"),
                        F.regexp_extract("rule", r"(?s)^[^/]*(.*)$", 1).alias("path"))


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", unlisted: str = UNLISTED) -> DataFrame:
    """Add host, path, rule and verdict to every row of ``pages``.

    A rule fits its host and all subdomains, if the path starts with the rule's.
    The longest fitting rule wins, and of two equal ones the blocking one; without
    a rule the verdict is ``unlisted``. Null and malformed URLs have an empty host
    and path. Input columns named like a result column are replaced.
    """
    # The shapes of the rules bound the expansion: only these host depths and path lengths can match.
    rules = rules.select("rule", "verdict", "host", "path", F.sha2(F.concat_ws("\n", "host", "path"), 256).alias("digest"))
    shapes = rules.agg(F.collect_set(F.size(F.split("host", r"\."))).alias("depths"),
                       F.collect_set(F.length("path")).alias("lengths")).first()
    depths, lengths = sorted(shapes["depths"]), sorted(shapes["lengths"])
    host, path = F.col("_host"), F.col("_path")
    suffixes = F.array_distinct(F.array(*[F.substring_index(host, ".", -d) for d in depths])) if depths else F.array()
    prefixes = [F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in lengths]
    urls = (pages.select(F.col(quoted(url_col)).alias("_url")).where("_url is not null").distinct()
            .select("_url", host_of(F.col("_url")).alias("_host"), path_of(F.col("_url")).alias("_path")))
    expressions = F.flatten(F.transform(suffixes, lambda h: F.transform(
        F.array_compact(F.array(*prefixes)), lambda p: F.sha2(F.concat_ws("\n", h, p), 256))))
    expanded = urls.select("_url", F.explode(expressions).alias("_digest")) if depths else None
    if expanded is None:
        found = urls.select("_url", F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("listed"))
    else:
        short = lambda c: F.substring(c, 1, 8)  # four bytes as hexadecimal digits
        matched = (expanded.join(rules, short(F.col("_digest")) == short(F.col("digest")))
                   .where("_digest = digest"))
        order = F.struct(F.length("rule").alias("n"), (F.col("verdict") == "block").alias("b"), "rule", "verdict")
        found = (matched.groupBy("_url").agg(F.max(order).alias("best"))
                 .select("_url", F.col("best.rule").alias("rule"), F.col("best.verdict").alias("listed")))
    kept = without(pages, ["host", "path", "rule", "verdict"] if url_col not in ("host", "path", "rule", "verdict") else [])
    url = F.col(quoted(url_col))
    return (kept.join(keep(found, "url-filter"), url == F.col("_url"), "left")
            .select(*[F.col(quoted(c)) for c in kept.columns], host_of(url).alias("host"), path_of(url).alias("path"),
                    "rule", F.coalesce("listed", F.lit(unlisted)).alias("verdict")))


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Host, path, winning rule and verdict of every stored page."""
    pages = read_table(spark, tables, "pages").select("page_id", "url")
    return judge_urls(pages, rule_table(spark, PAGE_RULES)).drop("url")
