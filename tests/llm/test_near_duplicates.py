"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from conftest import rows_of
from shelterlens.llm.components import components
from shelterlens.llm.near_duplicates import drop_near_duplicates, near_duplicates
from shelterlens.llm.shingles import chunks, shingle_hashes
from shelterlens.llm.superminhash import signatures

from samples import odd_documents


@pytest.fixture(scope="module")
def odd_docs(spark):
    return odd_documents(spark)


def _groups(texts: dict) -> dict:
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    root = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return {i: (len(sets[i]), root[i]) for i in texts}


def _edited(text: str, rng: random.Random, n: int) -> str:
    words = text.split(" ")
    for _ in range(n):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


def test_groups_equal_those_of_all_pairs(spark, odd_docs):
    rng = random.Random(4)
    base = odd_docs.where("doc_id = 8").first().text * 2
    rows = [(100 + i, _edited(base, rng, i % 9)) for i in range(40)]
    docs = odd_docs.select("doc_id", "text").distinct().union(spark.createDataFrame(rows, "doc_id long, text string"))
    want = _groups({r.doc_id: r.text for r in docs.collect()})
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == want
    assert len({c for _, c in want.values()}) < len(want)


def test_rows_and_columns_stay(spark, odd_docs):
    kept = drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert rows_of(kept) == rows_of(odd_docs.where("doc_id != 9"))  # the only copy under another id
    assert near_duplicates(odd_docs.limit(0)).count() == 0


def test_signatures_estimate_the_similarity():
    rng = np.random.default_rng(1)
    errors = []
    for _ in range(60):
        pool = rng.integers(0, 2**63, 300).astype(np.uint64)
        a, b = pool[:200], pool[50:]
        marks = signatures(np.repeat([0, 1], [len(a), len(b)]), np.concatenate([a, b]), 2, 128)
        errors.append((marks[0] == marks[1]).mean() - 150 / 300)
    assert abs(np.mean(errors)) < 0.02
    assert np.std(errors) < (0.25 / 128) ** 0.5  # below that of independent hashes


def test_shingles_do_not_depend_on_neighbours_or_case():
    alone = [shingle_hashes([b"One two  three four five six"])[1].tolist(), shingle_hashes([b"a b"])[1].tolist()]
    ((_, run),) = chunks(["one TWO three\tfour five six", None, "A b"])
    owner, hashes = shingle_hashes(run)
    assert [hashes[owner == i].tolist() for i in range(3)] == [alone[0], [], alone[1]]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 60), (60, 50), (7, 7), (None, 3)],
                                  "a long, b long")
    assert rows_of(components(links)) == sorted([(i, 1) for i in range(2, 41)] + [(60, 50)], key=repr)
