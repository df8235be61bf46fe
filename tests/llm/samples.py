"""Small made-up documents for the corpus operators."""

from __future__ import annotations

import random


def prose(seed: int, n_words: int) -> str:
    """Words drawn from a made-up vocabulary, in sentences of eight and lines of 24."""
    rng = random.Random(seed)
    words = ["".join(rng.choice(["ta", "ri", "on", "el", "mu", "sha", "ve"]) for _ in range(rng.randint(1, 4)))
             for _ in range(n_words)]
    return "".join(w + (".\n" if i % 24 == 23 else ". " if i % 8 == 7 else " ") for i, w in enumerate(words)).strip()


def odd_documents(spark):
    """Documents with nulls, empty and long texts, repeated rows and columns that results use too."""
    rows = [(i, prose(i, 60 + i), "s%d" % (i % 3), "x") for i in range(1, 9)]
    rows += [(9, prose(1, 61), "s0", "x"), (10, None, None, None), (11, "", "s1", None), (12, " \n\t", "s1", "x"),
             (13, "one two", None, "x"), (14, prose(14, 9000), "s2", "x"), (15, "a b c d e f g h " * 40, "s2", "x"),
             (16, "word### " * 3 + "né *** $$$ " * 30, "s1", "x"), (17, "<|endoftext|> ça  va\n\nŁódź 日本語 ", "s1", "x")]
    rows += [rows[2]]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, kept string")
