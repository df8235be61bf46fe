"""Connected components of a large graph with DataFrame operations alone.

A distributed union-find by alternating stars: each round hooks every node's
neighbours to the smallest node it sees, first those above it, then those below,
until every node points straight at the smallest node of its component. Degrees
may be as large as the graph: minima combine before the shuffle, and the joins
that hand them out have one row per node on one side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelterlens.llm.store import keep


def _hook_above(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (both.join(least, "node").where("other > node")
            .select(F.col("other").alias("high"), F.least("node", "least").alias("low")))


def _hook_below(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    joined = edges.join(least, "high")
    return (joined.where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
            .union(least.select("high", F.col("least").alias("low"))))


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every linked node that is not its component's smallest.

    ``links`` holds pairs of comparable ids in its first two columns, in any order
    and with any repeats; pairs with a null or with equal ends link nothing.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns[:2])
    edges = keep(links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(),
                 "components")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if now == state or not now[0]:
            return edges.toDF("node", "component")
        state = now
        edges = keep(_hook_below(_hook_above(edges)).distinct(), "components")
