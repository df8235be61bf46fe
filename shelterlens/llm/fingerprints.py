"""SimHash fingerprints of texts, and search for those that differ in a few bits.

A text's terms are its pairs of neighbouring words. Each hashes to 256 bits, and each bit
votes with the term's weight for a one or a zero in the fingerprint. The weight grows by one
each time that the number of occurrences doubles, so a line that is repeated over and over
doesn't outvote the rest. Short texts have few pairs, so runs of five bytes vote too, with a
weight that fades to nothing in longer texts.

For the search the bits are dealt out to one more table than bits may differ, so two
fingerprints within the radius agree in all bits of at least one table. Fingerprints with an
equal key are compared in blocks. Equal ones are stored once, and results are counts, so a
large group of copies neither fills a task nor multiplies rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelterlens.llm.shingles import chunks, mix, word_hashes
from shelterlens.llm.store import keep, quoted

LONGS = 4
BITS = 64 * LONGS
#: Texts of fewer bytes also have runs of bytes as terms.
SHORT, RUN = 400, 5
RADIUS = 10
#: Fingerprints of one key that are compared with as many others at a time.
BLOCK = 1024
_LANES = np.uint64(0x0101010101010101)
#: Terms that a lane of one byte can count.
_FULL = 255


def weighted(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct terms, listed as often as their weight says."""
    # Text and term in one integer sort faster than two columns; a batch never has 2**24 texts.
    terms, n = np.unique((owner.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)), return_counts=True)
    terms = np.repeat(terms, np.frexp(n)[1])
    return (terms >> np.uint64(40)).astype(np.int64), terms & np.uint64(2 ** 40 - 1)


def ones(owner: np.ndarray, hashes: np.ndarray, n_texts: int) -> np.ndarray:
    """How many of each text's terms have a one at each of the 256 bits.

    ``owner`` is sorted. Eight bits at a time are counted in the eight bytes of an integer.
    """
    sizes = np.bincount(owner, minlength=n_texts)
    runs = -(-sizes // _FULL)
    total = np.zeros((n_texts, BITS), np.int64)
    if not len(owner):
        return total
    text = np.repeat(np.arange(n_texts), runs)
    within = np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs)
    starts = (np.cumsum(sizes) - sizes)[text] + _FULL * within
    counts = np.empty((len(text), LONGS, 8, 8), np.uint8)
    for k in range(LONGS):
        bits = mix(hashes + np.uint64(k + 1))
        for shift in range(8):
            lanes = np.add.reduceat((bits >> np.uint64(shift)) & _LANES, starts)
            counts[:, k, shift] = lanes.view(np.uint8).reshape(-1, 8)
    filled = np.flatnonzero(sizes)
    total[filled] = np.add.reduceat(counts.reshape(len(text), BITS), (np.cumsum(runs) - runs)[filled], dtype=np.int64)
    return total


def word_pairs(run: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(text index, hash) of each word with the one after it, the last with the end of the text."""
    owner, words = word_hashes(run)
    after = np.append(words[1:], np.uint64(0))[:len(words)]
    after[np.flatnonzero(np.append(owner[1:] != owner[:-1], True)[:len(owner)])] = 0
    return owner, mix(words) + after


def byte_runs(run: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(text index, hash) of every run of five bytes of the short texts."""
    short = [x if len(x) < SHORT else b"" for x in run]
    data = np.frombuffer(b"".join(short), np.uint8).astype(np.uint64)
    owner = np.repeat(np.arange(len(run)), [len(x) for x in short])
    n = max(len(data) - RUN + 1, 0)
    found = np.zeros(n, np.uint64)
    for k in range(RUN):
        found = (found << np.uint64(8)) + data[k:k + n]
    whole = owner[:n] == owner[RUN - 1:RUN - 1 + n]
    return owner[:n][whole], mix(found[whole])


def simhash(texts: list[str | None]) -> np.ndarray:
    """The fingerprints of some texts, as rows of four integers. Texts without terms have no bit set."""
    found = [np.zeros((0, LONGS), np.int64)]
    for _, run in chunks(texts):
        votes = np.zeros((len(run), BITS), np.int64)
        for (owner, hashes), weight in ((word_pairs(run), np.full(len(run), SHORT)),
                                        (byte_runs(run), np.array([max(SHORT - len(x), 0) for x in run]))):
            owner, hashes = weighted(owner, hashes)
            size = np.bincount(owner, minlength=len(run))[:, None]
            votes += weight[:, None] * (2 * ones(owner, hashes, len(run)) - size)
        found.append(np.packbits(votes > 0, axis=1).view(np.int64))
    return np.concatenate(found)


def fingerprint(text: Column) -> Column:
    """The 256-bit fingerprint of a text as four longs. Null counts as empty, and equal texts have equal ones."""
    @F.pandas_udf("array<long>")
    def convert(texts: pd.Series) -> pd.Series:
        return pd.Series(list(simhash(list(texts))), dtype=object)

    return convert(F.coalesce(text, F.lit("")))


def spelled(bits: Column) -> Column:
    """A fingerprint as 64 hexadecimal digits."""
    return F.lower(F.concat(*[F.lpad(F.hex(bits[k]), 16, "0") for k in range(LONGS)]))


def distance(one: Column, other: Column) -> Column:
    """In how many bits two fingerprints differ."""
    return sum((F.bit_count(one[k].bitwiseXOR(other[k])) for k in range(1, LONGS)), F.bit_count(one[0].bitwiseXOR(other[0])))


def likeness(one: Column, other: Column) -> Column:
    """The cosine between the texts' weighted terms that the differing bits suggest, 0 to 1."""
    return F.greatest(F.lit(0.0), F.cos(distance(one, other) * (np.pi / BITS)))


def _masks(tables: int) -> np.ndarray:
    """The bits of each table, every so many-th one, as four integers."""
    return np.stack([np.packbits(np.arange(BITS) % tables == t).view(np.int64) for t in range(tables)])


def _blocks(rows: DataFrame, name: str) -> DataFrame:
    """(table, key, <name>): the fingerprints of each key, with their counts, in blocks of bounded size."""
    sizes = rows.groupBy("table", "key").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    block = F.when(F.col("blocks") > 1, F.pmod(F.xxhash64("bits"), F.col("blocks"))).otherwise(0)
    return (rows.join(sizes, ["table", "key"]).groupBy("table", "key", block.alias("block"))
            .agg(F.collect_list(F.struct("bits", "n")).alias(name)).drop("block"))


def near_counts(prints: DataFrame, is_query: Column, bits_col: str = "fingerprint", radius: int = RADIUS) -> DataFrame:
    """(bits, n_near): for each fingerprint that ``is_query`` marks, how many other rows are within ``radius`` bits.

    All rows with an equal fingerprint count. Rows without a fingerprint take no part.
    """
    masks = _masks(radius + 1)
    distinct = keep(prints.select(F.col(quoted(bits_col)).alias("bits"), F.coalesce(is_query, F.lit(False)).alias("asks"))
                    .where("bits is not null").groupBy("bits").agg(F.count("*").alias("n"), F.max("asks").alias("asks")),
                    "fingerprints")
    keys = [F.xxhash64(F.lit(t), *[F.col("bits")[k].bitwiseAND(F.lit(int(masks[t, k]))) for k in range(LONGS)])
            for t in range(len(masks))]
    rows = distinct.select("bits", "n", "asks", F.posexplode(F.array(*keys)).alias("table", "key"))
    asked = rows.where("asks")
    held = rows.join(asked.select(F.col("table").alias("t"), F.col("key").alias("k")).distinct(),
                     (F.col("table") == F.col("t")) & (F.col("key") == F.col("k")), "left_semi")

    def compare(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for table, asking, others in zip(part["table"], part["asking"], part["held"], strict=True):
                # Without a sign, as the bits of a negative number are counted without it.
                left, right = (np.stack([x["bits"] for x in side]).view(np.uint64) for side in (asking, others))
                far = sum(np.bitwise_count(left[:, None, k] ^ right[None, :, k]).astype(int) for k in range(LONGS))
                a, b = np.nonzero(far <= radius)
                for mask in masks[:table]:  # pairs that share an earlier table count there
                    apart = ((left[a] ^ right[b]) & mask.view(np.uint64)).any(axis=1)
                    a, b = a[apart], b[apart]
                n = np.bincount(a, np.array([x["n"] for x in others])[b], len(left)).astype(np.int64)
                yield pd.DataFrame({"bits": list(left.view(np.int64)), "n": n})

    both = _blocks(asked, "asking").join(_blocks(held, "held"), ["table", "key"]).select("table", "asking", "held")
    found = both.mapInPandas(compare, "bits array<long>, n long")
    return found.groupBy("bits").agg((F.sum("n") - 1).alias("n_near"))
