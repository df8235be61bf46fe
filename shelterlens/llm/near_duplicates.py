"""Near-duplicate documents: SuperMinHash signatures, banding, verification, components.

1. Every document gets its set of five-word shingles, a SuperMinHash signature of
   128 slots, and a key for each of 32 bands of four slots. Two texts that share
   three quarters of their shingles have a common band with probability 0.999995.
2. Documents with equal sets are linked to the smallest id among them, which alone
   goes on.
3. In each band bucket every member is compared with the bucket's smallest id. The
   links found join most of a large group of copies without comparing all pairs.
4. Members that are still apart from their bucket's smallest id are compared with
   all members outside their own component, in blocks.
5. Every pair is confirmed on the full shingle sets before it becomes a link, and
   components of links are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelterlens.llm.components import components
from shelterlens.llm.shingles import chunks, mix, shingle_hashes, shingle_sets
from shelterlens.llm.store import keep, quoted
from shelterlens.llm.superminhash import signatures
from shelterlens.sources.tables import read_table

SLOTS, BAND = 128, 4
SIMILARITY = 75  # percent
#: Pairs whose signatures agree in less than this share are over five standard errors below the threshold.
LEAST_AGREEMENT = 0.55
#: Members of a bucket that one task compares with as many others at a time.
BLOCK = 512


def _sign(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in parts:
        for first, run in chunks(part["text"]):
            owner, hashes = shingle_hashes(run)
            marks = signatures(owner, hashes, len(run), SLOTS)
            bounds = np.searchsorted(owner, np.arange(len(run) + 1))
            sets = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            bands = np.broadcast_to(np.arange(SLOTS // BAND, dtype=np.uint64), (len(run), SLOTS // BAND))
            for k in range(BAND):
                bands = mix(bands + marks[:, k::BAND])
            bands = bands.view(np.int64)
            yield pd.DataFrame({
                "id": part["id"].iloc[first:first + len(run)].to_numpy(),
                "n_shingles": [len(s) for s in sets],
                "sum": [int(s.sum().view(np.int64)) for s in sets],
                "mixed_sum": [int(mix(s).sum().view(np.int64)) for s in sets],
                "bands": [row if len(s) else row[:0] for row, s in zip(bands, sets, strict=True)],
                "sketch": [row.tobytes() for row in marks.astype(np.uint8)],
            })


def sign(docs: DataFrame) -> DataFrame:
    """Per (id, text): size and fingerprint of the shingle set, band keys and a one-byte-a-slot signature."""
    schema = T.StructType([
        docs.schema["id"], T.StructField("n_shingles", T.LongType()), T.StructField("sum", T.LongType()),
        T.StructField("mixed_sum", T.LongType()), T.StructField("bands", T.ArrayType(T.LongType())),
        T.StructField("sketch", T.BinaryType())])
    return docs.mapInPandas(_sign, schema)


def confirm(pairs: DataFrame, texts: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """The pairs (a, b) whose full shingle sets share ``similarity`` percent of their union."""
    def linked(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            code, distinct = pd.factorize(pd.concat([part["text_a"], part["text_b"]]))
            sets = shingle_sets(list(distinct))
            hit = []
            for i, j in zip(code[:len(part)], code[len(part):], strict=True):
                both = len(sets[i]) + len(sets[j])
                common = both - len(np.union1d(sets[i], sets[j]))
                hit.append(100 * common >= similarity * (both - common))
            yield part.loc[hit, ["a", "b"]]

    with_texts = (pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
                  .select("a", "b", "text_a", "text_b"))
    return with_texts.mapInPandas(linked, pairs.schema)


def shingle_bytes(texts: DataFrame) -> DataFrame:
    """(id, shingles): the sorted distinct shingle hashes of each text, as bytes."""
    def convert(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield pd.DataFrame({"id": part["id"], "shingles": [x.tobytes() for x in shingle_sets(list(part["text"]))]})

    return texts.mapInPandas(convert, T.StructType([texts.schema["id"], T.StructField("shingles", T.BinaryType())]))


def _link(part: pd.DataFrame, similarity: int) -> pd.DataFrame:
    """Links in one block, of outsiders with members of other components.

    Signatures rule out most pairs, the full sets confirm the rest. A pair that shares
    several buckets is looked at in the first of them only.
    """
    probes, targets = part[part["probe"]], part[~part["probe"]]
    if not len(probes) or not len(targets):
        return pd.DataFrame({"a": part["id"][:0], "b": part["id"][:0]})
    marks = np.frombuffer(b"".join(targets["sketch"]), np.uint8).reshape(-1, SLOTS)
    ids, groups = targets["id"].to_numpy(), targets["component"].to_numpy()
    sets = [np.frombuffer(x, np.uint64) for x in targets["shingles"]]
    sizes, bands, bucket, found = np.array([len(x) for x in sets]), np.stack(targets["bands"]), part["bucket"].iloc[0], []
    for one, group, keys, sketch, shingles in zip(
            *(probes[c] for c in ("id", "component", "bands", "sketch", "shingles")), strict=True):
        own = np.frombuffer(shingles, np.uint64)
        fits = 100 * np.minimum(sizes, len(own)) >= similarity * np.maximum(sizes, len(own))
        rows = np.flatnonzero(fits & (groups != group))
        rows = rows[(marks[rows] == np.frombuffer(sketch, np.uint8)).mean(axis=1) >= LEAST_AGREEMENT]
        for row in rows[keys[(bands[rows] == keys).argmax(axis=1)] == bucket]:
            common = len(np.intersect1d(sets[row], own, assume_unique=True))
            if 100 * common >= similarity * (len(own) + sizes[row] - common):
                found.append((one, ids[row]))
    return pd.DataFrame(found, columns=["a", "b"])


def links_apart(shared: DataFrame, groups: DataFrame, signed: DataFrame, similarity: int) -> DataFrame:
    """Links between members of one bucket that are in different components so far.

    ``shared`` holds (bucket, id, pivot). All members were compared with the pivot,
    so one end of a pair left to compare lies outside the pivot's component.
    """
    of = groups.withColumnRenamed("node", "id")
    homes = groups.select(F.col("node").alias("pivot"), F.col("component").alias("home"))
    rows = (shared.where("id != pivot").join(of, "id", "left").join(homes, "pivot", "left")
            .select("bucket", "id", F.coalesce("component", "id").alias("component"),
                    (F.coalesce("component", "id") != F.coalesce("home", "pivot")).alias("outside")))
    counts = (rows.groupBy("bucket").agg(F.count("*").alias("members"), F.count_if("outside").alias("outsiders"))
              .where("outsiders > 0 and members > 1")
              .select("bucket", F.ceil(F.col("members") / BLOCK).cast("int").alias("target_blocks"),
                      F.ceil(F.col("outsiders") / BLOCK).cast("int").alias("probe_blocks")))
    rows = keep(rows.join(counts, "bucket"), "near-duplicates").join(signed, "id")
    own = F.abs(F.xxhash64("id"))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = ["bucket", "id", "component", "bands", "sketch", "shingles"]
    targets = rows.select(*columns, F.lit(False).alias("probe"), (own % F.col("target_blocks")).cast("int").alias("t"),
                          every("probe_blocks").alias("p"))
    probes = rows.where("outside").select(*columns, F.lit(True).alias("probe"), every("target_blocks").alias("t"),
                                          (own % F.col("probe_blocks")).cast("int").alias("p"))
    kind = shared.schema["id"].dataType.simpleString()
    return (targets.union(probes).groupBy("bucket", "t", "p").applyInPandas(
        lambda part: _link(part, similarity), f"a {kind}, b {kind}").distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    similarity: int = SIMILARITY) -> DataFrame:
    """Group near-duplicate documents: (id, n_shingles, component_id, kept), one row per input row.

    ``component_id`` is the smallest id reachable over links, the document itself
    included, and the document with that id is the one kept. Null texts and texts
    without words have no shingles, link with nothing and are kept. Rows with a
    null id link with nothing, have a null component and are kept; rows that
    repeat an id count as one document. Other columns are ignored.
    """
    docs = docs.select(F.col(quoted(id_col)).alias("id"), F.col(quoted(text_col)).alias("text"))
    signed = keep(sign(docs), "near-duplicates")
    usable = signed.where("id is not null and n_shingles > 0")
    same_set = ["n_shingles", "sum", "mixed_sum"]
    firsts = keep(usable.groupBy(same_set).agg(F.min(F.struct("id", "bands", "sketch")).alias("first"))
                  .select(*same_set, "first.*"), "near-duplicates")
    copies = (usable.select("id", *same_set).join(firsts.select(F.col("id").alias("first"), *same_set), same_set)
              .where("id != first").select(F.col("id").alias("a"), F.col("first").alias("b")))

    members = firsts.select("id", F.explode("bands").alias("bucket"))
    pivots = members.groupBy("bucket").agg(F.min("id").alias("pivot"), F.count("*").alias("n")).where("n > 1")
    shared = keep(members.join(pivots.drop("n"), "bucket").select("bucket", "id", "pivot"), "near-duplicates")
    texts = keep(docs.join(shared.select("id").distinct(), "id", "left_semi"), "near-duplicates")
    pairs = shared.where("id != pivot").select(F.col("pivot").alias("a"), F.col("id").alias("b")).distinct()
    links = keep(confirm(pairs, texts, similarity), "near-duplicates")

    whole = firsts.select("id", "bands", "sketch").join(keep(shingle_bytes(texts), "near-duplicates"), "id")
    more = keep(links_apart(shared, components(links), whole, similarity), "near-duplicates")
    groups = components(copies.union(links).union(more))
    component = F.coalesce("component", "id")
    return (signed.join(groups.withColumnRenamed("node", "id"), "id", "left")
            .select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("id") == component, F.lit(True)).alias("kept")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the near-duplicates of a kept document; rows and columns stay as they are."""
    dropped = near_duplicates(docs, id_col, text_col).where("not kept").select(F.col(quoted(id_col)).alias("gone"))
    return docs.join(dropped.distinct(), F.col(quoted(id_col)) == F.col("gone"), "left_anti")


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate group and kept flag of every stored document."""
    return near_duplicates(read_table(spark, tables, "documents"))
