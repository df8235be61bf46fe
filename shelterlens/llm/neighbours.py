"""Nearest neighbours by inner product with multiprobe p-stable hashing.

The index is kept in shards of a few thousand vectors. A shard hashes its vectors
into several tables of quantized Gaussian projections. A query looks into its own
bucket and then into perturbed ones, in the order of the distance to them, which is
the order of estimated success; what it finds in all tables is ranked by the exact
inner product, and the shards' best are merged. Vectors get one more component that
makes them equally long, so the nearest point is the one with the largest product.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelterlens.llm.store import keep, quoted
from shelterlens.sources.tables import read_table

NEIGHBOURS = 20
TABLES, HASHES, WIDTH, PROBES = 8, 4, 1.0, 80
#: Vectors in a shard, and queries that meet it at a time.
SHARD, TOGETHER = 8192, 2048
#: Steps from a cell to the ones around it along one projection, and what they add to its code along all.
_STEP = np.arange(-2, 3)
_STEP_CODES = np.array(list(product(_STEP, repeat=HASHES))) @ (1000 ** np.arange(HASHES))
#: Queries that are compared with a shard in one product.
BLOCK = 64


def _codes(cells: np.ndarray) -> np.ndarray:
    """One integer per bucket from its cell numbers, which stay far below 500."""
    return (cells.astype(np.int64) + 500) @ (1000 ** np.arange(HASHES))


def _distances(inside: np.ndarray) -> np.ndarray:
    """Squared distances from places inside a cell to the cells around it, in the order of ``_STEP_CODES``."""
    inside = inside[:, :, None]
    squares = np.where(_STEP > 0, _STEP - inside, np.where(_STEP < 0, inside - _STEP - 1, 0)) ** 2
    total = squares[:, 0]
    for h in range(1, HASHES):
        total = (total[:, :, None] + squares[:, h, None, :]).reshape(len(inside), -1)
    return total


class Index:
    """The hash tables of one shard."""

    def __init__(self, vectors: np.ndarray, seed: int = 11) -> None:
        random = np.random.default_rng(seed)
        self.directions = random.normal(size=(TABLES, vectors.shape[1] + 1, HASHES))
        self.shifts = random.uniform(0, WIDTH, (TABLES, HASHES))
        squares = (vectors ** 2).sum(axis=1)
        rest = np.sqrt(np.maximum(squares.max() - squares, 0))
        level = np.column_stack([vectors, rest]) / np.sqrt(squares.max())
        self.tables = [np.unique(_codes(np.floor((level @ d + s) / WIDTH)), return_inverse=True)
                       for d, s in zip(self.directions, self.shifts, strict=True)]

    def candidates(self, queries: np.ndarray, probes: int = PROBES) -> np.ndarray:
        """For each query, which vectors lie in a bucket it visits."""
        unit = queries / np.sqrt((queries ** 2).sum(axis=1, keepdims=True))
        found = np.zeros((len(self.tables[0][1]), len(queries)), bool)
        for (codes, bucket), direction, shift in zip(self.tables, self.directions, self.shifts, strict=True):
            places = (unit @ direction[:-1] + shift) / WIDTH
            cells = np.floor(places)
            near = np.argpartition(_distances(places - cells), probes - 1, axis=1)[:, :probes]
            wanted = _codes(cells)[:, None] + _STEP_CODES[near]
            at = np.minimum(np.searchsorted(codes, wanted), len(codes) - 1)
            visited = np.zeros((len(codes), len(queries)), bool)
            rows = np.broadcast_to(np.arange(len(queries))[:, None], at.shape)
            hit = codes[at] == wanted
            visited[at[hit], rows[hit]] = True
            found |= visited[bucket]
        return np.ascontiguousarray(found.T)


def search(left: pd.DataFrame, right: pd.DataFrame, k: int = NEIGHBOURS) -> pd.DataFrame:
    """The ``k`` best of one shard's vectors (``right``) for some queries (``left``), each with (id, vector)."""
    if not len(left) or not len(right):
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    queries, vectors = np.stack(left["vector"]).astype(float), np.stack(right["vector"]).astype(float)
    ids, found, scores = right["id"].to_numpy(), [], []
    # Products of whole blocks are fast but round differently, so they only pick the rows to score.
    rough = (row for i in range(0, len(queries), BLOCK) for row in queries[i:i + BLOCK] @ vectors.T)
    slack = 4 * vectors.shape[1] * np.finfo(float).eps * np.sqrt((vectors ** 2).sum(axis=1).max() * (queries ** 2).sum(axis=1))
    for one, query, mask, about, off in zip(left["id"], queries, Index(vectors).candidates(queries), rough, slack, strict=True):
        other = ids != one
        rows = np.flatnonzero(mask & other)
        if len(rows) < k:  # the visited buckets hold too few, so the whole shard is ranked
            rows = np.flatnonzero(other)
        if len(rows) > k:
            about = about[rows]
            rows = rows[~(about < np.partition(about, len(rows) - k)[len(rows) - k] - off)]
        exact = (vectors[rows] * query).sum(axis=1)
        order = np.lexsort((ids[rows], -exact))[:k]
        found.append(ids[rows[order]])
        scores.append(exact[order])
    return pd.DataFrame({"query_id": np.repeat(left["id"].to_numpy(), [len(x) for x in found]),
                         "vec_id": np.concatenate(found), "score": np.concatenate(scores)})


def usable(vector: Column) -> Column:
    """Whether a vector has finite components only, and not only zeros."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding",
            k: int = NEIGHBOURS) -> DataFrame:
    """For every row that ``is_query`` marks, its ``k`` nearest other rows: (query_id, rank, vec_id, score).

    Score is the inner product in double precision; ties go to the smaller id. Rows
    with a null id, and vectors that are null, zero, not finite or of another length
    than most, take no part. Rows that repeat an id never find each other.
    """
    rows = vectors.select(F.col(quoted(id_col)).alias("id"), F.col(quoted(vector_col)).alias("vector"),
                          is_query.alias("asks")).where(F.col("id").isNotNull() & usable(F.col("vector")))
    rows = keep(rows, "neighbours")
    sizes = rows.agg(F.count("*").alias("n"), F.count_if("asks").alias("asking"), F.mode(F.size("vector")).alias("d")).first()
    rows = rows.where(F.size("vector") == F.lit(sizes["d"]))
    shards, groups = -(-sizes["n"] // SHARD) or 1, -(-sizes["asking"] // TOGETHER) or 1
    spread = F.abs(F.xxhash64("id"))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asking = rows.where("asks").select("id", "vector", (spread % groups).cast("int").alias("g"), each(shards).alias("s"))
    held = rows.select("id", "vector", (spread % shards).cast("int").alias("s"), each(groups).alias("g"))
    kind = rows.schema["id"].dataType.simpleString()
    found = asking.groupBy("s", "g").cogroup(held.groupBy("s", "g")).applyInPandas(
        lambda a, b: search(a, b, k), f"query_id {kind}, vec_id {kind}, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.select("query_id", F.row_number().over(order).alias("rank"), "vec_id", "score")
            .where(F.col("rank") <= k))


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest stored embeddings of every twentieth one."""
    return nearest(read_table(spark, tables, "embeddings"), F.col("vec_id") % 20 == 0)
