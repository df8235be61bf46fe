"""Operators on single documents and sources, against plain versions of the same rules."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelterlens.llm import curve_packing, host_rules, line_dedup, quality_votes, source_mix, token_counts
from shelterlens.llm.store import WORD

from samples import odd_documents

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return odd_documents(spark)


def test_measures_and_verdicts(spark, odd_docs):
    got = host_rules.judge(host_rules.measure(odd_docs.withColumnRenamed("kept", "other"))).collect()
    assert len(got) == odd_docs.count()
    for row in got:
        text = row.text or ""
        words, lines = re.findall(WORD, text), [x for x in text.split("\n") if re.search(WORD, x)]
        runs = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        repeated = {k for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1 for k in range(i, i + 8)}
        assert tuple(row.measures) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                                       len(lines), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    assert {r.doc_id for r in got if r.kept} == {*range(1, 10), 14}
    assert host_rules.keep_good(odd_docs).columns == odd_docs.columns
    assert host_rules.keep_good(odd_docs.limit(0)).count() == 0


def test_a_domain_with_a_bad_habit_is_judged_strictly(spark):
    mild = " ".join(["word"] + [f"w{i}" for i in range(30)]) + " # # # #"  # more than a tenth, less than a third
    clean = " ".join(f"c{i}" for i in range(30))
    rows = [(i, mild, "bad") for i in range(30)] + [(100, mild, "good"), (101, clean, "bad")]
    rows += [(200 + i, clean, "good") for i in range(30)] + [(300 + i, clean, f"d{i}") for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id for r in host_rules.keep_good(docs).collect()}
    assert kept == {100, 101, *range(200, 230), *range(300, 305)}


def test_token_counts_equal_the_tokenizer(spark, odd_docs):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    for row in token_counts.count_tokens(odd_docs, path).collect():
        n = len(token_counts.load(path).encode(row.text or "", add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len((row.text or "").encode()), n, n > 1024)


def test_pieces_put_the_documents_together_again(spark, odd_docs):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    docs = odd_docs.distinct()
    pieces = curve_packing.pack(docs, path, length=256).collect()
    for row in docs.collect():
        own = sorted((p.start, p) for p in pieces if p.doc_id == row.doc_id)
        ids = np.frombuffer(b"".join(p.ids for _, p in own), "<u4").tolist()
        assert ids == token_counts.load(path).encode(row.text or "", add_special_tokens=False).ids + [2]
        assert all(p.doc_tokens == len(ids) and p.length == len(p.ids) // 4 for _, p in own)
    sizes = Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sizes[p.sequence_id]
        sizes[p.sequence_id] += p.length
    assert all(n <= 256 and n & (n - 1) == 0 for n in sizes.values())


def test_the_curve_visits_neighbouring_cells():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    keys = curve_packing.hilbert_keys(cells, bits=3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def _targets(sizes: dict, weights=(5, 2, 1), share=1.5, epochs=2):
    weight = {s: weights[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    fixed, words = {}, share * sum(sizes.values())
    while True:
        free = [s for s in sizes if s not in fixed]
        part = {s: (words - sum(fixed.values())) * weight[s] / sum(weight[f] for f in free) for s in free}
        over = [s for s in free if part[s] > epochs * sizes[s]]
        if not over:
            return fixed | part
        fixed |= {s: epochs * sizes[s] for s in over}


def test_sources_come_near_their_targets(spark, odd_docs):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(1, 60), f"s{min(i % 9, 5)}" if i % 11 else None) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = source_mix.mix(docs).collect()
    sizes = Counter()
    for row in got:
        sizes[row.source] += len(row.text.split())
    for source, target in _targets(sizes).items():
        mine = [r for r in got if r.source == source]
        assert abs(mine[0].target - target) < 1e-6
        assert abs(sum(r.copies * len(r.text.split()) for r in mine) - target) <= 60
    assert max(r.copies for r in got) == 2
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, source_mix.mix(docs.repartition(7)).collect()), key=repr)
    assert source_mix.mix(odd_docs).count() == odd_docs.count()
    assert source_mix.repeat(odd_docs.limit(0)).columns == odd_docs.columns


def test_votes_tell_junk_from_prose(spark, odd_docs):
    prose = [r.text for r in odd_docs.where("doc_id < 9").distinct().collect()]
    rng = random.Random(3)
    mixed = [" ".join(rng.sample(t.split(), 40)) for t in prose for _ in range(12)]
    junk = [" ".join(w + rng.choice(["###", "!!!", "$$"]) for w in t.split()[:30]) for t in mixed]
    loops = [" ".join([t.split()[0]] * 12 + [t.split()[1]] * 12) for t in mixed]
    texts, labels = mixed + junk + loops, [1] * len(mixed) + [0] * 2 * len(mixed)
    held = np.arange(len(texts)) % 4 == 0
    voters = quality_votes.Voters.fit([t for t, h in zip(texts, held) if not h], [x for x, h in zip(labels, held) if not h])
    scores = voters.score([t for t, h in zip(texts, held) if h])
    right = (scores >= 0.3) == (np.array(labels)[held] == 1)
    assert right.mean() > 0.95
    scored = quality_votes.score(odd_docs, voters)
    assert scored.where("score between 0 and 1 and predicted in (0, 1)").count() == odd_docs.count()


def test_one_occurrence_of_a_line_stays(spark):
    long = "the quick brown fox jumps over the lazy dog while seven wizards mix strong potions in the old tower room"
    rows = [(1, f"First own line of this text.\n{long}.\nshort line"), (2, f"{long}, 2024!\nshort line\nSecond own line of that text."),
            (3, f"Third line that stands here only.\n{long.replace('wizards', 'witches')}"), (4, None), (5, ""), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got[1] == rows[0][1]
    assert got[2] == "short line\nSecond own line of that text."
    assert got[3].startswith("Third line that stands here only.")
    assert got[4] is None and got[5] == ""
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_similar_lines_are_linked(spark):
    words = [f"word{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10]}" for i in range(90)]
    variants = [" ".join(words[:k] + ["changed"] + words[k + 1:]) for k in range(30, 60)]
    docs = spark.createDataFrame(list(enumerate(variants)), "doc_id long, text string")
    left = line_dedup.drop_repeated_lines(docs).where("text != ''").count()
    assert left == 1


def test_short_lines_may_differ_in_one_word(spark):
    lines = ["all our shops stay closed on monday", "all our shops stay closed on sunday", "all the shops stay closed on sunday",
             "our shops stay closed on sunday", "all our shops close early on friday", "please call the shelter", "please call the keeper"]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    left = {r.doc_id for r in line_dedup.drop_repeated_lines(docs).where("text != ''").collect()}
    assert left == {0, 4, 5, 6}


def test_unrelated_lines_of_frequent_words_share_no_block(spark):
    rng = random.Random(5)
    frequent = ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "was", "on"]
    lines = [" ".join(rng.choice(frequent) for _ in range(n)) for n in (24, 36, 48, 90) for _ in range(50)]
    docs = spark.createDataFrame(list(enumerate(lines)), "id long, text string").selectExpr("id", "id as doc", "text")
    keys = line_dedup.block_keys(line_dedup.mark_lines(docs))
    assert keys.groupBy("key").count().where("count > 1").count() <= keys.count() / 100


def _distance(a: list, b: list) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_parities_differ_by_two_bits_a_changed_word_at_most(spark):
    rng = random.Random(7)
    pairs = []
    for n in (7, 20, 60, 200):
        line = [f"w{rng.randint(0, 999)}" for _ in range(n)]
        for changed in (0, 1, 3):
            other = list(line)
            for at in rng.sample(range(n), changed):
                other[at] = "new"
            pairs.append((" ".join(line), " ".join(other[1:]), changed + 1))
    docs = spark.createDataFrame(pairs, "a string, b string, most int")
    one, other = (line_dedup.parity(line_dedup.spell(F.col(c))) for c in "ab")
    assert docs.where(F.bit_count(one.bitwiseXOR(other)) <= 2 * F.col("most")).count() == len(pairs)


def test_lines_with_several_common_blocks_are_compared_once(spark):
    lines = [(1, True, [5, 7, 9]), (2, True, [9, 7, 3]), (3, False, [7, 9, 5])]
    members = spark.createDataFrame(lines, "line long, outside boolean, keys array<long>").select(
        F.struct("*").alias("x"), F.explode("keys").alias("key"))
    pairs = (members.where("x.outside").withColumnRenamed("x", "one").join(members.withColumnRenamed("x", "other"), "key")
             .where("one.line != other.line"))
    due = pairs.where(line_dedup.first_meeting(F.col("one"), F.col("other"), F.col("key")))
    assert sorted(map(tuple, due.select("one.line", "other.line", "key").collect())) == [(1, 2, 7), (1, 3, 5), (2, 3, 7)]


def test_gaps_between_words_become_one_space(spark):
    # Made-up text with every kind of gap.
    texts = ["One two  three, four - 5 six", " a.b c\n d  \n\n7 e7", "x ,y, z 1", "Äpfel\u2019s \u00a0 für\u3000日本 \tend ", "", " ", "3"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    plain = [re.sub(r"[^a-z\n\xC0-\u1FFF\u2070-\u2FFF\u3040-\U0010FFFF]+", " ", t.lower()) for t in texts]
    assert [r[0] for r in docs.select(line_dedup.normal(F.col("text"))).collect()] == plain


def _most(n_words: int) -> int:
    return max(1, min(n_words // 20, 20)) if n_words >= 7 else 0


def test_variants_are_found_wherever_they_differ(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 9)))
    opening, lines = [word() for _ in range(8)], []
    for n in [7, 13, 19, 20, 27, 39, 40, 60, 130, 420] * 5:
        line = (opening if n > 13 and rng.random() < 0.5 else []) + [word() for _ in range(n)]
        variant = list(line)
        for at in [0, len(line) - 1, *rng.sample(range(1, len(line) - 1), min(len(line) - 2, 30))][:_most(len(line))]:
            variant[at] = word()
        lines += [line, variant, [*line, word()], line[1:]]
    group = list(range(len(lines)))
    for i, a in enumerate(lines):
        for j, b in enumerate(lines[:i]):
            most = _most(max(len(a), len(b)))
            if group[i] != group[j] and len(set(a) & set(b)) >= len(set(a)) - most and _distance(a, b) <= most:
                group = [group[j] if g == group[i] else g for g in group]
    docs = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(lines)], "doc_id long, text string")
    assert line_dedup.drop_repeated_lines(docs).where("text != ''").count() == len(set(group)) < len(lines) * 0.6


def test_variants_are_found_among_many_lines_with_one_opening(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "BLOCK", 16)
    name = lambda i: "".join("abcdefghij"[int(c)] for c in f"{i:03}")
    opening = " ".join(f"opening{x}" for x in "abcdefghijklmnopq")
    texts = [f"{opening} {name(i)}x {name(i)}y {end}" for i in range(60) for end in ("yes", "no")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert line_dedup.drop_repeated_lines(docs).where("text != ''").count() == 60


def test_long_lines_without_spaces_and_clashing_columns(spark):
    line = "この文章は空白のない長い一行であり多くの文書に同じ形で繰り返し現れることがある"
    docs = spark.createDataFrame([(1, line, "a"), (2, f"{line}。", None), (3, "短い行", "c"), (4, "短い行", "c")],
                                 "doc_id long, text string, dropped string")
    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs, count_col="dropped").collect()}
    assert [got[i].dropped for i in range(1, 5)] == [0, 1, 0, 0]
    assert got[1].text == line and got[2].text == "" and got[4].text == "短い行"
