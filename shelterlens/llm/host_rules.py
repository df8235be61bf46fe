"""Quality rules with host-level verdicts, in DataFrame operations alone.

Every document is measured over its whole text. Rules turn the measures into
failures, either clear or mild. Failures are summed by domain, and each domain's
rate is shrunk towards the corpus with a beta prior fitted to all domains, so a
domain with few documents is judged mostly by what is usual. The domain verdicts
go back to the documents: a clear failure rejects a document anywhere, a mild one
only where the domain fails that rule as a habit. A document that fails nothing
is kept wherever it comes from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterlens.llm.store import keep, quoted, words
from shelterlens.sources.tables import read_table

WINDOW = 8
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Rule name -> (measure, per what, mild above, clear above).
RULES = {
    "symbols": ("n_symbols", "n_words", 0.1, 0.3),
    "repeated_lines": ("n_dup_lines", "n_lines", 0.3, 0.7),
    "long_words": ("word_chars", "n_words", 12.0, 20.0),
}
#: A domain fails a rule as a habit when more than this share of its documents do.
HABIT = 0.5


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the column ``measures``: counts over the whole text (null: as empty).

    n_words and word_chars (characters in words); n_symbols of ``#*$%&|<>``;
    n_lines with a word and n_dup_lines, those equal to an earlier one; and
    n_repeat_words, words inside runs of eight words that occur twice or more.
    """
    columns = [F.col(quoted(c)) for c in docs.columns]
    text = F.coalesce(F.col(quoted(text_col)), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select(*columns, words(text).alias("_words"), lines.alias("_lines"),
                        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).alias("_symbols"))
    hashed = split.select(*columns, "_words", "_lines", "_symbols",
                          F.transform("_words", lambda w: F.xxhash64(w)).alias("_runs"))
    for span in (1, 2, 4):  # hashes of two, four and then eight words from each word on
        later = F.slice("_runs", span + 1, F.greatest(F.size("_runs"), F.lit(1)))
        hashed = hashed.select(*columns, "_words", "_lines", "_symbols",
                               F.zip_with("_runs", later, lambda a, b: F.xxhash64(a, b)).alias("_runs"))
    hashed = hashed.select(*columns, "_words", "_lines", "_symbols", F.slice(
        "_runs", 1, F.greatest(F.size("_runs") - (WINDOW - 1), F.lit(0))).alias("_runs"))
    # Only texts with a repeated run pay for sorting their runs.
    ordered = hashed.select(*columns, "_words", "_lines", "_symbols", F.when(
        F.size(F.array_distinct("_runs")) < F.size("_runs"),
        F.sort_array(F.transform("_runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).alias("_runs"))

    def twin(k: Column) -> Column:
        return F.coalesce(F.get("_runs", k)["h"] == F.get("_runs", k + 1)["h"], F.lit(False))

    repeated = F.transform(F.filter("_runs", lambda r, k: twin(k) | twin(k - 1)), lambda r: r["i"])
    found = ordered.select(*columns, "_words", "_lines", "_symbols", F.sort_array(repeated).alias("_at"))
    covered = F.aggregate(
        "_at", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, i: F.struct((a["n"] + i + WINDOW - F.greatest(i, a["end"])).alias("n"), (i + WINDOW).alias("end")),
        lambda a: a["n"])
    long = lambda c, name: c.cast("long").alias(name)
    return found.select(*columns, F.struct(
        long(F.size("_words"), "n_words"), long(F.length(F.array_join("_words", "")), "word_chars"),
        long(F.col("_symbols"), "n_symbols"), long(F.size("_lines"), "n_lines"),
        long(F.size("_lines") - F.size(F.array_distinct("_lines")), "n_dup_lines"),
        long(F.coalesce(covered, F.lit(0)), "n_repeat_words")).alias("measures"))


def base_failed() -> Column:
    """Too short, or mostly repeating itself."""
    m = F.col("measures")
    return (m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"])


def _over(rule: str, clear: bool) -> Column:
    part, whole, mild, sure = RULES[rule]
    return F.col("measures")[part] > (sure if clear else mild) * F.col("measures")[whole]


def host_verdicts(measured: DataFrame, domain_col: str = "source") -> DataFrame:
    """Per domain: documents, and for each rule the shrunk failure rate.

    The prior of a rule is the beta distribution with the mean and variance of the
    domains' rates. Null is a domain of its own.
    """
    counts = keep(measured.groupBy(F.col(quoted(domain_col)).alias("domain")).agg(
        F.count("*").alias("documents"), *[F.count_if(_over(r, False)).alias(r) for r in RULES]), "host-rules")
    rate = {r: F.col(r) / F.col("documents") for r in RULES}
    prior = counts.agg(*[F.avg(rate[r]).alias(f"{r}_mean") for r in RULES],
                       *[F.var_samp(rate[r]).alias(f"{r}_var") for r in RULES]).first()
    shrunk = []
    for r in RULES:
        mean, var = prior[f"{r}_mean"] or 0.0, prior[f"{r}_var"] or 0.0
        weight = min(max(mean * (1 - mean) / var - 1, 1.0), 1e6) if var > 0 else 1e6
        shrunk.append(((F.col(r) + mean * weight) / (F.col("documents") + weight)).alias(r))
    return counts.select("domain", "documents", *shrunk)


def judge(measured: DataFrame, domain_col: str = "source") -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured documents.

    Rows may repeat and any column may be null; an empty table gives an empty result.
    """
    hosts = host_verdicts(measured, domain_col).select(
        F.col("domain").alias("_domain"), *[(F.col(r) > HABIT).alias(f"_{r}") for r in RULES])
    joined = measured.join(hosts, F.col(quoted(domain_col)).eqNullSafe(F.col("_domain")), "left")
    rejected = base_failed()
    for r in RULES:
        rejected = rejected | _over(r, True) | (_over(r, False) & F.col(f"_{r}"))
    return joined.select(*[F.col(quoted(c)) for c in measured.columns],
                         base_failed().alias("base_failed"), (~rejected).alias("kept"))


def keep_good(docs: DataFrame, text_col: str = "text", domain_col: str = "source") -> DataFrame:
    """The documents that the rules keep, with their columns as they are."""
    row = docs.select(F.struct(*[F.col(quoted(c)) for c in docs.columns]).alias("row"),
                      F.col(quoted(text_col)).alias("text"), F.col(quoted(domain_col)).alias("source"))
    measured = keep(measure(row).drop("text"), "host-rules")
    return judge(measured).where("kept").select("row.*")


def document_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Measures and verdict of every stored document."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "source")
    measured = keep(measure(docs).drop("text"), "host-rules")
    return judge(measured).select("doc_id", *[f"measures.{m}" for m in MEASURES], "base_failed", "kept")
