"""Resampling documents towards the distribution of a target text collection.

1. Runs of one to three words are hashed into a fixed number of buckets and counted
   over the whole corpus and the whole target. The logarithm of how much more often the
   target has a bucket is that bucket's gain.
2. A document's weight is the sum of the gains of its runs. Gumbel noise that depends on
   the document's id alone turns the highest scores into a weighted sample without
   replacement, the same in every rerun.
3. A quantile sketch brackets the score at which the sample ends. Exact counts outside the
   bracket confirm it or widen it. Only the rows inside are sorted.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterlens.llm.store import keep, quoted, without
from shelterlens.operators.numbering import number_rows
from shelterlens.sources.tables import read_table

BUCKETS = 10_000
LONGEST = 3  # words in a run
#: Shorter documents are never drawn.
LEAST_WORDS = 20
PERCENT = 5
#: Words of lower-cased UTF-8: letters, digits and everything beyond ASCII.
WORDS = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Relative rank error of the quantile sketch, and the first half width of the bracket.
ERROR = 0.001


def word_runs(text: str | None) -> tuple[int, np.ndarray]:
    """The number of words in a text, and the bucket of each of its runs of words."""
    words = WORDS.findall((text or "").encode("utf-8", "replace").lower())
    spaced, found = [b" " + w for w in words], []
    hashes = list(map(crc32, words))
    for n in range(1, LONGEST + 1):  # a run's checksum goes on from that of the run without its last word
        found += hashes
        hashes = list(map(crc32, spaced[n:], hashes))
    return len(words), np.array(found, np.int64) % BUCKETS


def bucket_counts(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many runs of words fall into each bucket, over all rows."""
    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, np.int64)
        for part in parts:
            for text in part["text"]:
                total += np.bincount(word_runs(text)[1], minlength=BUCKETS)
        filled = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": filled, "n": total[filled]})

    counted = (docs.select(F.col(quoted(text_col)).alias("text")).mapInPandas(count, "bucket long, n long")
               .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())  # one row for each bucket at most
    total = np.zeros(BUCKETS, np.int64)
    total[counted["bucket"].to_numpy(np.int64)] = counted["n"]
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share of the target to its share of the corpus."""
    all_corpus, all_target = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
                     for s, t in zip(corpus.astype(float), target.astype(float), strict=True)], np.int64)


def noise(key: Column, seed: int) -> Column:
    """Gumbel noise in thousandths that follows from a row's key alone."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8),
                   16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / F.lit(4294967296.0))))


def score_documents(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    seed: int = 42) -> DataFrame:
    """Add n_words, n_features, weight and score to every row of ``docs``.

    ``target`` holds the texts to resemble in a column ``text_col``. Null and empty texts
    have no words and a weight of 0; a null id counts as an empty one. Rows that repeat an
    id get the same noise. Columns named like the results are replaced.
    """
    gains = bucket_gains(bucket_counts(docs, text_col), bucket_counts(target, text_col))

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        runs = [word_runs(text) for text in texts]
        return pd.DataFrame({"n_words": [n for n, _ in runs], "n_features": [len(x) for _, x in runs],
                             "weight": [int(gains[x].sum()) for _, x in runs]})

    added = ["n_words", "n_features", "weight", "score"]
    weighed = docs.select("*", weigh(F.col(quoted(text_col))).alias("_weighed"), noise(F.col(quoted(id_col)), seed).alias("_noise"))
    return weighed.select(*[F.col(quoted(c)) for c in without(docs, added).columns], *[f"_weighed.{c}" for c in added[:3]],
                          (F.col("_weighed.weight") + F.col("_noise")).alias("score"))


def bracket(scores: DataFrame, rows: int, wanted: int) -> tuple[int, int, int]:
    """(low, high, above): scores around that of the row at place ``wanted``, and the rows above them.

    ``scores`` has ``rows`` rows with a column ``score``. The place is certain to lie in the
    bracket: the rows above it and in it are counted.
    """
    half = ERROR
    while True:
        shares = [max(0.0, 1 - wanted / rows - half), min(1.0, 1 - wanted / rows + half)]
        found, least, most = scores.agg(F.percentile_approx("score", shares, round(1 / ERROR)), F.min("score"),
                                        F.max("score")).first()
        low, high = found[0] if shares[0] else least, found[1] if shares[1] < 1 else most
        above, inside = scores.agg(F.count_if(F.col("score") > high),
                                   F.count_if(F.col("score").between(low, high))).first()
        if above < wanted <= above + inside:
            return low, high, above
        half *= 4


def draw(scored: DataFrame, percent: int = PERCENT, id_col: str = "doc_id", least_words: int = LEAST_WORDS) -> DataFrame:
    """Add ``drawn`` to scored documents: whether a row is among the highest scores.

    Of the rows with enough words, ``percent`` in a hundred are drawn, rounded down. Ties go to the
    smaller id. ``scored`` is read several times, so it should be a stored table.
    """
    scored = without(scored, ["drawn"])
    fit = scored.where(F.col("n_words") >= least_words)
    rows = fit.count()
    wanted = rows * percent // 100
    if not wanted:
        return scored.withColumn("drawn", F.lit(False))
    low, high, above = bracket(fit, rows, wanted)
    enough, score = F.col("n_words") >= least_words, F.col("score")
    edge = enough & score.between(low, high)
    sorted_edge = number_rows(scored.where(edge), [score.desc(), F.col(quoted(id_col)).asc_nulls_last()], name="_place")
    return (scored.where(~edge).withColumn("drawn", enough & (score > high))
            .union(sorted_edge.withColumn("drawn", F.col("_place") <= wanted - above).drop("_place")))


def drawn_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Weight and score of every stored document towards the benchmark texts, and the rank of those drawn."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    scored = keep(score_documents(docs, read_table(spark, tables, "benchmark")).drop("text"), "importance")
    marked = keep(draw(scored), "importance")
    ranked = number_rows(marked.where("drawn"), [F.desc("score"), "doc_id"], name="rank")
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    return ranked.select(columns).union(marked.where("not drawn").withColumn("rank", F.lit(None).cast("long")).select(columns))
