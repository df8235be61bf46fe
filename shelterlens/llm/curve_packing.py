"""Pack documents into fixed-length token sequences along a space-filling curve.

A document's vector, the relative frequencies of its hashed character triples, is
projected to three dimensions, and the Hilbert curve through that space turns the
point into one sort key, so documents with like wording lie near each other. Spark
range-partitions and sorts the documents by the key; each task then tokenizes its
stretch of the curve and cuts it into sequences. Only the last sequence of a
stretch is short: it is cut into powers of two, lengths that need no padding.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelterlens.llm.memo import Memo
from shelterlens.llm.shingles import chunks
from shelterlens.llm.store import quoted
from shelterlens.llm.token_counts import DIGIT, LETTER, OTHER, load
from shelterlens.sources.tables import read_table

VOCABULARY, END_ID = "word_bpe_49k.json", 2
LENGTH = 4096
DIMENSIONS, BITS = 3, 16
#: Words whose ids a Python process remembers at most.
REMEMBERED = 500_000
#: How the vocabulary splits words of lower-case letters up to Latin Extended-B.
PIECES = re.compile(rf"'(?:s|t|re|ve|m|ll|d)|[{LETTER}]+|[{DIGIT}]|[^\s{LETTER}{DIGIT}]+")
#: Texts that are tokenized together.
TOGETHER = 3000
_DIRECTIONS = np.random.default_rng(7).normal(size=(DIMENSIONS, 1 << 16)).astype(np.float32)


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on the Hilbert curve of integer points with ``bits`` bits a coordinate, one row each.

    Goes from the largest cube to the smallest: the octant decides the next bits of
    the key, and how the curve is turned and mirrored inside it.
    """
    axes = points.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in range(len(axes)):
            upper = (axes[axis] >> bit & 1).astype(bool)
            swap = np.where(upper, 0, (axes[0] ^ axes[axis]) & below)
            axes[0] ^= np.where(upper, below, swap)
            if axis:
                axes[axis] ^= swap
    for axis in range(1, len(axes)):
        axes[axis] ^= axes[axis - 1]
    turn = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    axes ^= turn
    key = np.zeros_like(axes[0])
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << 1 | (axis >> bit & 1)
    return key


def curve_keys(texts: pd.Series) -> np.ndarray:
    """The Hilbert key of every text; texts of under three bytes share the middle of the space."""
    keys = []
    for _, run in chunks(texts):
        data = np.frombuffer(b"".join(run) + b"\0\0\0", np.uint8).astype(np.uint16)
        slots = data[:-2] * np.uint16(40503) + data[1:-1] * np.uint16(25173) + data[2:] * np.uint16(13849)
        sizes = np.array([len(x) for x in run])
        starts = np.cumsum(sizes) - sizes
        counts = np.maximum(sizes - 2, 1)
        point = [np.where(sizes > 2, np.add.reduceat(np.take(d, slots), starts) / counts, 0) for d in _DIRECTIONS]
        cells = (np.clip(np.array(point).T, -1, 1) + 1) / 2 * ((1 << BITS) - 1)
        keys.append(hilbert_keys(cells))
    return np.concatenate(keys) if keys else np.empty(0, np.int64)


def byte_letters() -> dict[int, str]:
    """How byte-level vocabularies spell bytes: printable ones as themselves, the others from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return {b: chr(b if b in shown else next(hidden)) for b in range(256)}


@lru_cache(maxsize=2)
def word_encoder(path: str) -> Memo:
    """Ids of single words as little-endian unsigned 32-bit integers.

    Plain words are split here and only merged by the tokenizer; words with other
    characters or a special string go through all of its steps.
    """
    tokenizer, letters = load(path), byte_letters()

    def ids(word: str) -> list[int]:
        if OTHER.search(word) or "<|" in word or "\u0130" in word:
            return tokenizer.encode(word, add_special_tokens=False).ids
        return [token.id for piece in PIECES.findall(word.lower())
                for token in tokenizer.model.tokenize(piece.encode().decode("latin-1").translate(letters))]

    return Memo(lambda new: [array("I", ids(word)).tobytes() for word in new], REMEMBERED)


def encode(texts: list[str], path: str) -> list[np.ndarray]:
    """The token ids of every text.

    For lower-casing tokenizers that drop white space and merge inside words only:
    every run of other characters has ids of its own, whatever stands around it, so
    each distinct word is looked up once and the ids are put together by position.
    """
    # Special strings are told apart by case, so texts that may hold one stay as they are.
    text = pa.array(texts, pa.large_string())
    text = pc.if_else(pc.match_substring(text, "<|"), text, pc.ascii_lower(text))
    split = pc.ascii_split_whitespace(text)
    words = split.flatten().dictionary_encode()
    ids = list(word_encoder(path)(words.dictionary.to_pylist()))
    table, sizes = np.frombuffer(b"".join(ids), "<u4"), np.array([len(x) // 4 for x in ids], np.int64)
    code = words.indices.to_numpy()
    ends = np.concatenate(([0], np.cumsum(sizes[code]))).astype(np.int64)
    shift = (np.cumsum(sizes) - sizes)[code] - ends[:-1]
    found = table[np.arange(ends[-1]) + np.repeat(shift, sizes[code])]
    bounds = ends[np.concatenate(([0], np.cumsum(pc.list_value_length(split).to_numpy())))]
    return [found[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


class Packer:
    """Cuts a stream of documents into sequences; the open sequence is all it holds."""

    def __init__(self, length: int, first_sequence: int) -> None:
        self.length, self.sequence, self.filled = length, first_sequence, 0
        self.open: list[tuple] = []  # (id, start, ids, doc_tokens)

    def add(self, doc_id, ids: np.ndarray) -> Iterator[tuple]:
        total, start = len(ids), 0
        while start < total:
            take = min(self.length - self.filled, total - start)
            self.open.append((doc_id, start, ids[start:start + take], total))
            self.filled, start = self.filled + take, start + take
            if self.filled == self.length:
                yield from self.close()

    def close(self) -> Iterator[tuple]:
        """Emit the open pieces, a short sequence cut into powers of two."""
        room = offset = 0
        for doc_id, start, ids, total in self.open:
            while len(ids):
                if not room:
                    room, offset = 1 << (self.filled.bit_length() - 1) if self.filled < self.length else self.length, 0
                    self.sequence += 1
                    self.filled -= room
                part, ids = ids[:room], ids[room:]
                n = len(part)
                yield doc_id, start, n, part.tobytes(), total, self.sequence - 1, offset
                room, offset, start = room - n, offset + n, start + n
        self.open, self.filled = [], 0


def pack(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH,
         end_id: int = END_ID) -> DataFrame:
    """Pieces of documents in sequences of at most ``length`` tokens.

    Per piece: the document's id, ``start`` and ``length`` in its token ids, the
    ``ids`` themselves (little-endian unsigned 32-bit), the document's ``doc_tokens``,
    and ``sequence_id`` and ``offset``, where the piece lies. Every document ends in
    ``end_id``, so null and empty texts are one token long. Rows that repeat an id are
    packed as documents of their own; other columns are ignored, and an empty table
    gives no pieces.
    """
    key = F.pandas_udf(lambda texts: pd.Series(curve_keys(texts)), "long")
    rows = docs.select(F.col(quoted(id_col)).alias("id"), F.coalesce(F.col(quoted(text_col)), F.lit("")).alias("text"))
    # The hash spreads documents that share a key, such as copies, over several ranges.
    order = ["key", "spread", "id"]
    along = (rows.select("id", "text", key("text").alias("key"), F.xxhash64("id").alias("spread"))
             .repartitionByRange(*order).sortWithinPartitions(*order, "text"))
    columns = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def cut(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer = Packer(length, TaskContext.get().partitionId() << 40)
        for part in parts:
            for first in range(0, len(part), TOGETHER):
                some = part.iloc[first:first + TOGETHER]
                yield pd.DataFrame([piece for i, ids in zip(some["id"], encode(list(some["text"]), path), strict=True)
                                    for piece in packer.add(i, np.append(ids, np.uint32(end_id)))], columns=columns)
        yield pd.DataFrame(list(packer.close()), columns=columns)

    long = T.LongType()
    schema = T.StructType([T.StructField("id", rows.schema["id"].dataType), T.StructField("start", long),
                           T.StructField("length", long), T.StructField("ids", T.BinaryType()),
                           *[T.StructField(c, long) for c in columns[4:]]])
    return along.select("id", "text").mapInPandas(cut, schema).withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All stored documents packed, with a checksum in place of the ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    pieces = pack(read_table(spark, tables, "documents"), path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
