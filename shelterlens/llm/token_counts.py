"""Exact token counts with a whole-token shortcut.

Most pre-tokens of a text are entries of the vocabulary that encode alone as one
token. Which ones do is proven once for each vocabulary, by encoding every entry.
Such pre-tokens then count as one without being merged; only the others go
through the tokenizer, and those that come back often only once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterlens.llm.memo import Memo
from shelterlens.llm.store import quoted, without
from shelterlens.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
LIMIT = 1024
#: Merged pre-tokens that a Python process remembers at most.
REMEMBERED = 1_000_000
LETTER, DIGIT = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼-¾"
#: The split pattern of byte-level BPE vocabularies, for texts up to Latin Extended-B.
PIECES = re.compile(rf"'(?:s|t|re|ve|m|ll|d)| ?[{LETTER}]+| ?[{DIGIT}]+| ?[^\s{LETTER}{DIGIT}]+|\s+(?!\S)|\s+")
#: Texts with other characters go to the tokenizer whole, so its own classes of characters decide.
OTHER = re.compile(r"[^\t\n\r\x20-\x7E\xA0-ɏ]")


@lru_cache(maxsize=4)
def load(path: str):
    """The tokenizer of a vocabulary file, one per Python process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already uses every core
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


@lru_cache(maxsize=4)
def whole_tokens(path: str) -> frozenset[str]:
    """Vocabulary strings that are one pre-token and encode alone as exactly that token."""
    tokenizer = load(path)
    ids = [i for i in range(tokenizer.get_vocab_size()) if i not in tokenizer.get_added_tokens_decoder()]
    texts = tokenizer.decode_batch([[i] for i in ids])
    encoded = tokenizer.encode_batch(texts, add_special_tokens=False)
    return frozenset(text for i, text, found in zip(ids, texts, encoded, strict=True)
                     if found.ids == [i] and PIECES.findall(text) == [text])


@lru_cache(maxsize=4)
def counter(path: str) -> Callable[[str | None], int]:
    """A function that counts the tokens of a text as the tokenizer at ``path`` encodes it."""
    tokenizer = load(path)
    special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    merged = Memo(lambda new: [len(x) for x in tokenizer.encode_batch_fast(new, add_special_tokens=False)],
                  REMEMBERED, always=dict.fromkeys(whole_tokens(path), 1))

    def count(text: str | None) -> int:
        if not text:
            return 0
        if OTHER.search(text) or any(s in text for s in special):
            return len(tokenizer.encode(text, add_special_tokens=False))
        return sum(merged(PIECES.findall(text)))

    return count


def tokens_of(text: Column, path: str) -> Column:
    """Number of tokens of a text column, without added special tokens; 0 for null."""
    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return texts.map(counter(path)).astype("int64")

    return count(F.coalesce(text, F.lit("")))


def count_tokens(docs: DataFrame, path: str, text_col: str = "text", limit: int = LIMIT) -> DataFrame:
    """Add n_bytes (UTF-8), n_tokens and over_limit to every row.

    Null texts count as empty, special strings inside a text as the tokenizer
    treats them by default. Input columns named like a result column are replaced.
    """
    text = F.coalesce(F.col(quoted(text_col)), F.lit(""))
    counted = docs.select("*", F.struct(F.octet_length(text).cast("long").alias("bytes"),
                                        tokens_of(text, path).alias("tokens")).alias("_counts"))
    columns = without(docs, ["n_bytes", "n_tokens", "over_limit"]).columns
    return counted.select(*[F.col(quoted(c)) for c in columns], F.col("_counts.bytes").alias("n_bytes"),
                          F.col("_counts.tokens").alias("n_tokens"),
                          (F.col("_counts.tokens") > limit).alias("over_limit"))


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Token count of every stored document, with the vocabulary in the folder ``TOKENIZER_DIR`` names."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)).drop("text")
