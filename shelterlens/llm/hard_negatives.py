"""Hard negatives: rows of another label that are nearly as close to an anchor as its positives.

A threshold join over an inverted index of dimension blocks. The index of a shard leaves out
the blocks in which a vector, by the norm of what is left of it, can no longer reach the
threshold alone. An anchor adds up partial scores block by block and drops the vectors whose
score cannot reach the threshold with what is left; the rest are scored exactly. The threshold
starts high and is lowered until all positives are found, or every positive's window of
negatives is full. Shards report only that many rows, and the best of all shards are kept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelterlens.llm.store import keep, quoted

POSITIVES, NEGATIVES = 5, 10
#: Percent of a positive's score between which its negatives lie.
LOWEST, HIGHEST = 30, 90
#: Components count in steps of 1 / SCALE.
SCALE = 256
#: Thresholds as shares of the largest possible score; the last one lets every row pass.
THRESHOLDS = (0.8, 0.6, 0.45, 0.35, 0.25, 0.15, 0.05, -2.0)
#: Dimensions in a block, vectors in a shard, and anchors that meet it at a time.
WIDTH, SHARD, TOGETHER = 16, 8192, 2048
#: Anchors whose partial scores are added up together.
BLOCK = 16


def _left(vectors: np.ndarray) -> np.ndarray:
    """Norms of what is left of each vector from each block on, and 0 after the last."""
    squares = np.add.reduceat(vectors ** 2, np.arange(0, vectors.shape[1], WIDTH), axis=1)
    left = np.sqrt(np.cumsum(squares[:, ::-1], axis=1)[:, ::-1])
    return np.column_stack([left, np.zeros(len(vectors))])


class Index:
    """Finds the vectors whose product with a query reaches a share of the largest possible one."""

    def __init__(self, vectors: np.ndarray, queries: np.ndarray) -> None:
        order = np.argsort(-(vectors ** 2).sum(axis=0), kind="stable")  # heavy dimensions first
        self.vectors, self.queries = vectors[:, order], queries[:, order]
        self.left, self.queries_left = _left(self.vectors), _left(self.queries)
        self.longest = self.left[:, 0].max()
        lengths = np.maximum(self.queries_left[:, :1], 1e-300)
        self.most = (self.queries_left / lengths).max(axis=0)

    def lower(self, threshold: float) -> None:
        """List, for each block, the vectors that can still reach the threshold from there on.

        Vectors in a block's list are in those of all blocks before it too. So they are put in the
        order of their last block, and every list holds the first ones.
        """
        self.threshold = threshold
        blocks = (self.left[:, :-1] * self.most[:-1] >= threshold * self.longest).sum(axis=1)
        self.rows = np.argsort(-blocks, kind="stable")
        sizes = [np.count_nonzero(blocks > b) for b in range(self.left.shape[1] - 1)]
        self.lists = [self.vectors[self.rows[:n], b * WIDTH:(b + 1) * WIDTH] for b, n in enumerate(sizes)]

    def least(self, some: np.ndarray) -> np.ndarray:
        """The scores that every row found for these queries reaches."""
        return self.threshold * self.queries_left[some, 0] * self.longest

    def above(self, some: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each of some queries (rows, exact scores) of all vectors that reach the threshold with it."""
        queries, left, least = self.queries[some], self.queries_left[some], self.least(some)
        slack = 1e-9 * left[:, 0] * self.longest  # for rounding in the norms
        partial, alive = np.zeros((len(self.rows), len(some))), np.zeros((len(self.rows), len(some)), bool)
        for b, values in enumerate(self.lists):
            partial[:len(values)] += values @ queries[:, b * WIDTH:(b + 1) * WIDTH].T
            last = slice(len(self.lists[b + 1]) if b + 1 < len(self.lists) else 0, len(values))
            alive[last] = partial[last] + self.left[self.rows[last], b + 1, None] * left[:, b + 1] >= least - slack
        for query, found, lowest in zip(queries, alive.T, least, strict=True):
            rows = self.rows[found]
            scores = self.vectors[rows] @ query
            yield rows[scores >= lowest], scores[scores >= lowest]


def lowered(anchors: pd.DataFrame, held: pd.DataFrame, pick: Callable,
            limits: np.ndarray) -> Iterator[tuple[int, list[np.ndarray]]]:
    """(place of the anchor, columns) that ``pick`` takes from one shard, at the first threshold at which it has enough.

    ``pick`` gets the anchor, the rows found so far in order, their scores and the least score
    found, and returns None while more are needed. That is certain while the least score is over
    the anchor's limit, so such thresholds are skipped.
    """
    if not len(anchors) or not len(held):
        return
    index = Index(np.stack(held["vector"]).astype(float), np.stack(anchors["vector"]).astype(float))
    ids, labels, asking = held["id"].to_numpy(), held["label"].to_numpy(), list(anchors.itertuples(index=False))
    waiting = np.arange(len(anchors))
    for threshold in THRESHOLDS:
        index.lower(threshold)
        ready = (index.least(waiting) <= limits[waiting]) | (threshold <= 0)
        still, ready = list(waiting[~ready]), waiting[ready]
        for some in np.split(ready, range(BLOCK, len(ready), BLOCK)):
            for i, least, (rows, scores) in zip(some, index.least(some), index.above(some), strict=True):
                order = np.lexsort((ids[rows], -scores))
                rows, scores = rows[order], scores[order]
                taken = pick(asking[i], ids[rows], labels[rows], scores, least if threshold > 0 else -np.inf)
                if taken is None:
                    still.append(i)
                else:
                    yield i, taken
        waiting = np.array(still, int)
        if not still:
            return


def _positives(most: int) -> Callable:
    def pick(anchor, ids, labels, scores, least):
        own = np.flatnonzero((labels == anchor.label) & (ids != anchor.id))[:most]
        if len(own) == most or least == -np.inf:
            return [ids[own], scores[own].astype(np.int64)]
    return pick


def _negatives(most: int, lowest: int, highest: int) -> Callable:
    def pick(anchor, ids, labels, scores, least):
        other, windows = labels != anchor.label, np.unique(anchor.scores)
        found = []
        for score in windows:
            fits = np.flatnonzero(other & (100 * scores >= lowest * score) & (100 * scores <= highest * score))[:most]
            if len(fits) < most and 100 * least > lowest * score:
                return None
            found.append(fits)
        rows = np.concatenate(found)
        return [np.repeat(windows, [len(fits) for fits in found]), ids[rows], scores[rows].astype(np.int64)]
    return pick


def _joined(asking: DataFrame, rows: DataFrame, sizes, pick: Callable, schema: str) -> DataFrame:
    """What ``pick`` takes for every anchor from every shard of ``rows``; ``asking`` has the anchors' limits."""
    shards, groups = -(-sizes["n"] // SHARD) or 1, -(-sizes["asking"] // TOGETHER) or 1
    spread = F.abs(F.xxhash64("id"))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = asking.withColumn("g", (spread % groups).cast("int")).withColumn("s", each(shards))
    right = rows.select("id", "label", "vector", (spread % shards).cast("int").alias("s"), each(groups).alias("g"))

    def search(anchors: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        names = [c.split()[0] for c in schema.split(", ")]
        found = list(lowered(anchors, held, pick, anchors["limit"].to_numpy()))
        if not found:
            return pd.DataFrame(columns=names)
        places, taken = zip(*found, strict=True)
        columns = [np.concatenate(column) for column in zip(*taken, strict=True)]
        of = anchors["id"].to_numpy()[np.repeat(places, [len(columns[0]) for columns in taken])]
        return pd.DataFrame(dict(zip(names, [of, *columns], strict=True)))

    return left.groupBy("s", "g").cogroup(right.groupBy("s", "g")).applyInPandas(search, schema)


def mine(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
         label_col: str = "label", positives: int = POSITIVES, negatives: int = NEGATIVES,
         lowest: int = LOWEST, highest: int = HIGHEST, scale: int = SCALE) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for every marked row.

    Scores are inner products of components in whole steps of ``1 / scale``, exact up to 2**53. An anchor's
    positives are its closest other rows of the same label; a positive's negatives are the closest
    rows of another label that score between ``lowest`` and ``highest`` percent of its own score. Ties go
    to the smaller id. Rows with a null id, label, vector or component, with a component that is not
    finite, or with another number of components than most, take no part. Of rows that repeat an id
    only the smallest by label and vector does. Other columns are ignored.
    """
    vector = F.col(quoted(vector_col))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform(vector, lambda x: F.rint(F.floor(x.cast("double") * scale).cast("double")))
    rows = (vectors.select(F.col(quoted(id_col)).alias("id"), F.col(quoted(label_col)).alias("label"), vector.alias("vector"),
                           F.coalesce(is_anchor, F.lit(False)).alias("asks"), steps.alias("steps"), finite.alias("finite"))
            .where("id is not null and label is not null and finite and size(vector) > 0")
            .groupBy("id").agg(F.min(F.struct("label", F.col("steps").alias("vector"), "asks")).alias("row")).select("id", "row.*"))
    rows = keep(rows, "hard-negatives")
    sizes = rows.agg(F.count("*").alias("n"), F.count_if("asks").alias("asking"), F.mode(F.size("vector")).alias("d")).first()
    rows = rows.where(F.size("vector") == F.lit(sizes["d"]))
    kind, asking = rows.schema["id"].dataType.simpleString(), rows.where("asks").select("id", "label", "vector")

    found = _joined(asking.withColumn("limit", F.lit(float("inf"))), rows, sizes,
                    _positives(positives), f"anchor_id {kind}, id {kind}, score long")
    closest = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    chosen = keep(found.withColumn("place", F.row_number().over(closest)).where(F.col("place") <= positives)
                  .select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "hard-negatives")

    scores = chosen.groupBy("anchor_id").agg(F.collect_set("positive_score").alias("scores"))
    asking = keep(asking.join(scores.withColumnRenamed("anchor_id", "id"), "id"), "hard-negatives")
    # The window of the lowest positive has no rows above this.
    limit = F.array_min("scores") * (highest / 100)
    found = _joined(asking.withColumn("limit", limit), rows, sizes,
                    _negatives(negatives, lowest, highest), f"anchor_id {kind}, positive_score long, id {kind}, score long")
    closest = Window.partitionBy("anchor_id", "positive_score").orderBy(F.desc("score"), "id")
    windows = found.withColumn("rank", F.row_number().over(closest)).where(F.col("rank") <= negatives)
    return (chosen.join(windows, ["anchor_id", "positive_score"])
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
