"""Text quality by nearest-neighbour voting in a latent semantic space.

A text's terms are its hashed pairs of neighbouring bytes, and words that repeat the
word before them, whatever word it is. A bounded, balanced
sample of labelled texts gives the weights of the terms and, by singular value
decomposition, the directions of the latent space. The labelled vectors are
broadcast; every document is compared with all of them by exact cosine products in
blocks, and its nearest neighbours vote with their labels, weighted by similarity and, where one
label is rarer in the sample, by how rare it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterlens.llm.shingles import chunks, word_hashes
from shelterlens.llm.store import quoted, without
from shelterlens.sources.tables import read_table

TERMS, TOPICS = 2048, 48
#: Slots that all count repeated words, so that these weigh against a text's many pairs of bytes.
ECHOES = 24
#: Labelled texts of each class that are learned from at most: those first in a hashed order.
PER_LABEL = 1500
VOTERS = 15
LIKELY = 0.3
#: Texts that are compared with the labelled ones at a time.
BLOCK = 256


def term_counts(texts: list[str | None]) -> Iterator[np.ndarray]:
    """Counts of every text's terms, in blocks of rows."""
    for _, run in chunks(texts):
        for first in range(0, len(run), BLOCK):
            some = run[first:first + BLOCK]
            data = np.frombuffer(b"\0".join(some) + b"\0", np.uint8).astype(np.uint32)
            slot = ((data[:-1] * 256 + data[1:]) * np.uint32(2654435761)) >> np.uint32(32 - 11)
            sizes = np.array([len(x) for x in some]) + 1
            owner = np.repeat(np.arange(len(some)), sizes)[:-1]
            real = (data[:-1] != 0) & (data[1:] != 0)
            pairs = np.bincount(owner[real] * TERMS + slot[real], minlength=len(some) * TERMS).reshape(-1, TERMS)
            text, word = word_hashes(some)
            again = text[1:][(word[1:] == word[:-1]) & (text[1:] == text[:-1])]
            echoes = np.bincount(again, minlength=len(some))
            yield np.hstack([pairs, np.repeat(echoes[:, None], ECHOES, axis=1)])


@dataclass(frozen=True)
class Voters:
    """Labelled vectors in the latent space, and how texts get there."""

    weights: np.ndarray
    topics: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @staticmethod
    def project(counts: np.ndarray, weights: np.ndarray, topics: np.ndarray) -> np.ndarray:
        terms = np.log1p(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1) * 1000) * weights
        latent = terms @ topics
        return latent / np.maximum(np.sqrt((latent ** 2).sum(axis=1, keepdims=True)), 1e-12)

    @classmethod
    def fit(cls, texts: list[str | None], labels: list[int]) -> Voters:
        counts = np.concatenate([*term_counts(texts), np.zeros((0, TERMS + ECHOES))])
        weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1
        terms = np.log1p(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1) * 1000) * weights
        _, vectors = np.linalg.eigh(terms.T @ terms)
        topics = vectors[:, ::-1][:, :TOPICS]
        return cls(weights, topics, cls.project(counts, weights, topics), np.array(labels, float))

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Share of label 1 among the votes; texts without terms, or without voters, get one half."""
        ones = self.labels.mean() if len(self.labels) else 0.5
        balance = np.where(self.labels == 1, 1 - ones, ones) if 0 < ones < 1 else np.ones(len(self.labels))
        scores = [np.empty(0)]
        for counts in term_counts(texts):
            nearness = np.maximum(self.project(counts, self.weights, self.topics) @ self.vectors.T, 0)
            k = min(VOTERS, len(self.labels))
            voters = np.argpartition(-nearness, k - 1, axis=1)[:, :k] if k else np.empty((len(counts), 0), int)
            votes = np.take_along_axis(nearness, voters, axis=1) * balance[voters]
            total = votes.sum(axis=1)
            share = (votes * self.labels[voters]).sum(axis=1) / np.maximum(total, 1e-12)
            scores.append(np.where(total > 0, share, 0.5))
        return np.clip(np.concatenate(scores), 0, 1)


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", per_label: int = PER_LABEL) -> Voters:
    """Learn from at most ``per_label`` labelled documents of each class; null labels teach nothing."""
    known = labels.select(F.col(quoted(id_col)).alias("id"), F.col(quoted(label_col)).alias("label"))
    order = F.xxhash64(F.lit(5), F.col("id"))
    chosen = [known.where(F.col("label") == label).orderBy(order, "id").limit(per_label) for label in (0, 1)]
    sample = F.broadcast(chosen[0].union(chosen[1]))  # at most 2 * per_label ids
    rows = (docs.select(F.col(quoted(id_col)).alias("id"), F.col(quoted(text_col)).alias("text"))
            .join(sample, "id").orderBy("id").toPandas())
    return Voters.fit(list(rows["text"]), list(rows["label"]))


def score(docs: DataFrame, voters: Voters, text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher: label 1 likelier) and ``predicted`` to every row.

    Null texts count as empty. Input columns named like a result column are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(voters)
    vote = F.pandas_udf(lambda texts: pd.Series(shared.value.score(list(texts))), "double")
    columns = [F.col(quoted(c)) for c in without(docs, ["score", "predicted"]).columns]
    return (docs.select(*columns, vote(F.coalesce(F.col(quoted(text_col)), F.lit(""))).alias("score"))
            .select(*columns, "score", (F.col("score") >= LIKELY).cast("int").alias("predicted")))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: a fifth, by a checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every stored document, learned from labels outside the held-out fifth."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    labels = read_table(spark, tables, "labels").where(~held_out(F.col("doc_id")))
    return score(docs, learn(docs, labels)).select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                                                   "score", "predicted")
