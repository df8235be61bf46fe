"""Resampling, fingerprints and hard negatives, against plain versions of the same rules."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelterlens.llm import fingerprints, hard_negatives, importance

from samples import odd_documents, prose


def _runs(text):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    return len(words), [crc32(" ".join(words[i:i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_scores_and_draw_equal_a_plain_version(spark):
    docs = odd_documents(spark).withColumn("score", F.lit("clash"))
    more = spark.createDataFrame([(i, prose(i, 25), "s", "x", "y") for i in range(100, 160)], docs.schema)
    docs = docs.union(more)
    target = spark.createDataFrame([(prose(3, 40) + " né",), (None,), ("",)], "text string")
    scored = importance.score_documents(docs, target)
    assert scored.columns == ["doc_id", "text", "source", "kept", "n_words", "n_features", "weight", "score"]
    rows, corpus, wanted = docs.collect(), Counter(), Counter()
    for row in rows:
        corpus.update(_runs(row.text)[1])
    for row in target.collect():
        wanted.update(_runs(row.text)[1])
    all_corpus, all_wanted = corpus.total() + 10000, wanted.total() + 10000
    expected = []
    for row in rows:
        n, runs = _runs(row.text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * all_corpus / ((corpus[b] + 1) * all_wanted))) for b in runs)
        drawn = (int(hashlib.sha256(f"42:{row.doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 2 ** 32
        expected.append((row.doc_id, n, len(runs), weight, weight + math.floor(-1000 * math.log(-math.log(drawn)))))
    got = importance.draw(scored, percent=30).collect()
    assert sorted((r.doc_id, r.n_words, r.n_features, r.weight, r.score) for r in got) == sorted(expected)
    fit = sorted((x for x in expected if x[1] >= 20), key=lambda x: (-x[4], x[0]))
    assert sorted(r.doc_id for r in got if r.drawn) == sorted(x[0] for x in fit[:30 * len(fit) // 100])


def test_the_bracket_holds_the_cutoff_among_ties(spark):
    scores = [5] * 700 + [9] * 40 + list(range(-200, 0))
    scored = spark.createDataFrame([(i, 30, s) for i, s in enumerate(scores)], "doc_id long, n_words long, score long")
    for percent in (1, 5, 60, 100):
        drawn = {r.doc_id for r in importance.draw(scored, percent).where("drawn").collect()}
        assert drawn == set(sorted(range(len(scores)), key=lambda i: (-scores[i], i))[:len(scores) * percent // 100])
    assert importance.draw(scored.limit(0)).count() == 0
    assert importance.draw(scored, 0).where("drawn").count() == 0


def test_equal_texts_have_equal_fingerprints_and_edited_ones_similar(spark):
    docs = odd_documents(spark)
    rows = docs.select("doc_id", "text", fingerprints.fingerprint(F.col("text")).alias("bits")).collect()
    by_text = {}
    for row in rows:
        assert by_text.setdefault(row.text or "", row.bits) == row.bits
    texts = [prose(i, 80 + 40 * i) for i in range(30)]
    bits = fingerprints.simhash(texts + [t[:len(t) * 3 // 4] + prose(99 + i, 9) for i, t in enumerate(texts)])
    # Batches don't matter.
    assert (bits[:30] == np.concatenate([fingerprints.simhash([t]) for t in texts])).all()
    far = np.bitwise_count((bits[:30, None] ^ bits[None]).view(np.uint64)).sum(axis=2)
    edited = far[np.arange(30), np.arange(30) + 30]
    others = far[:, 30:][~np.eye(30, dtype=bool)]
    assert edited.max() < others.min()


def test_votes_equal_counting_bit_by_bit():
    rng = np.random.default_rng(1)
    owner = np.sort(np.concatenate([rng.integers(0, 5, 900), np.full(700, 7)]))
    hashes = rng.integers(0, 2 ** 63, len(owner)).astype(np.uint64)
    got = fingerprints.ones(owner, hashes, 9)
    for text in range(9):
        own = hashes[owner == text]
        for k, shift, lane in ((0, 0, 0), (1, 3, 7), (3, 7, 2)):
            want = (fingerprints.mix(own + np.uint64(k + 1)) >> np.uint64(8 * lane + shift)) & np.uint64(1)
            assert got[text, 64 * k + 8 * shift + lane] == want.sum()


def test_block_tables_find_every_fingerprint_within_the_radius(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "BLOCK", 16)  # several blocks for each key
    rng = random.Random(2)
    centre = [rng.getrandbits(63) for _ in range(4)]
    rows = []
    for i in range(300):
        bits = list(centre)
        for _ in range(rng.randrange(16)):
            bits[rng.randrange(4)] ^= 1 << rng.randrange(63)
        rows.append((i, [bits[0], bits[1] - 2 ** 63, *bits[2:]]))
    rows += rows[:20] + [(400, [rng.getrandbits(63) for _ in range(4)]), (401, None)]
    found = fingerprints.near_counts(spark.createDataFrame(rows, "id long, fingerprint array<long>"), F.col("id") % 5 == 0)
    known = [bits for _, bits in rows if bits]
    want = {tuple(b): sum(sum(((x ^ y) % 2 ** 64).bit_count() for x, y in zip(b, o, strict=True)) <= 10 for o in known) - 1
            for i, b in rows if b and i % 5 == 0}
    assert {tuple(r.bits): r.n_near for r in found.collect()} == want


def _mined(rows, anchors):
    steps = {i: [math.floor(256 * x) for x in v] for i, _, v in rows}
    labels, want = {i: label for i, label, _ in rows}, set()
    for anchor in anchors:
        scores = {i: sum(a * b for a, b in zip(steps[anchor], v, strict=True)) for i, v in steps.items() if i != anchor}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        for positive in [i for i in order if labels[i] == labels[anchor]][:5]:
            p = scores[positive]
            fits = [i for i in order if labels[i] != labels[anchor] and 30 * p <= 100 * scores[i] <= 90 * p]
            want |= {(anchor, positive, k + 1, i, p, scores[i]) for k, i in enumerate(fits[:10])}
    return want


@pytest.mark.parametrize("shard", [50, 8192])
def test_hard_negatives_equal_a_full_comparison(spark, monkeypatch, shard):
    monkeypatch.setattr(hard_negatives, "SHARD", shard)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 20))
    vectors = centres[rng.integers(0, 6, 240)] + rng.normal(size=(240, 20)) * rng.choice([0.01, 0.5, 2], 240)[:, None]
    vectors[60:70] = vectors[60]  # ties
    vectors[70] = 0
    rows = [(i, int(rng.integers(0, 3)), [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(900, None, rows[0][2]), (901, 1, None), (902, 1, rows[0][2][:-1] + [float("nan")]), (903, 1, [None] * 20),
           (904, 1, [1.0]), (None, 1, rows[1][2]), (905, 9, rows[2][2]), rows[3]]
    df = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>").withColumn("rank", F.lit("clash"))
    rows.append(odd[6])
    want = _mined(rows, [i for i, _, _ in rows if i % 9 == 0 or i == 905])
    got = [tuple(r) for r in hard_negatives.mine(df, (F.col("vec_id") % 9 == 0) | (F.col("vec_id") == 905)).collect()]
    assert len(got) == len(want) and set(got) == want
    assert hard_negatives.mine(df.limit(0), F.lit(True)).count() == 0


def test_positives_that_point_away_have_their_windows_too(spark):
    rng = np.random.default_rng(8)
    # Few rows a label, so that also far ones are positives, with scores around and below zero.
    rows = [(f"v{i}", f"label {i % 40}", [float(x) for x in v]) for i, v in enumerate(rng.normal(size=(160, 18)))]
    rows[40] = ("v40", "label 0", [-x for x in rows[0][2]])
    rows[41] = ("v41", "label 1", [0.0] * 18)
    df = spark.createDataFrame(rows + rows[:50], "vec_id string, label string, embedding array<double>")
    want = _mined(rows, [i for i, _, _ in rows if i != "v41"])
    got = [tuple(r) for r in hard_negatives.mine(df, F.col("vec_id") != "v41").collect()]
    assert len(got) == len(want) and set(got) == want and len({r[0] for r in got}) > 100


def test_the_index_finds_all_rows_over_each_threshold():
    rng = np.random.default_rng(9)
    vectors, queries = (np.floor(rng.normal(size=(n, 40)) * rng.uniform(1, 300, (n, 1))) for n in (500, 20))
    vectors[:20] = queries
    index, some = hard_negatives.Index(vectors, queries), np.array([3, 4, 11, 19])
    for threshold in hard_negatives.THRESHOLDS:
        index.lower(threshold)
        for i, least, (rows, scores) in zip(some, index.least(some), index.above(some), strict=True):
            want = vectors @ queries[i]
            assert sorted(rows) == list(np.flatnonzero(want >= least)) and (scores == want[rows]).all()
