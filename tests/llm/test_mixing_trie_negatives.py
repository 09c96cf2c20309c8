"""Source mixing, conversation tries and hard negatives against plain Python on small made-up rows."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnscope.llm import conversation_trie as trie
from churnscope.llm.hard_negatives import hard_negatives
from churnscope.llm.mixing import cycled_weights, mix_sources, mixed_blocks, words_taken

TURNS = "conv_id bigint, turn int, role string, text string, depth string"
BRANCHES = "conv_id bigint, base_id bigint, shared int"
DOCS = "doc_id bigint, text string, source string, slot int, size string"


def expected_trie(turns, branches):
    content = defaultdict(list)
    for conv_id, turn, role, text, _ in turns:
        content[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    stored = {c: [t[2:] for t in sorted(rows)] for c, rows in content.items()}
    rebuilt = {c: tuple(stored.get(b, [])[:n] + stored.get(c, [])[n:]) for c, b, n in branches}
    members = defaultdict(list)
    for c, said in rebuilt.items():
        for depth in range(len(said) + 1):
            members[said[:depth]].append(c)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        rows.append((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
            sum(len(n) == len(node) + 1 for n in below),
            sum(not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in members) for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
            hashlib.sha256(",".join(str(c) for c in sorted(convs) if rebuilt[c] == node).encode()).hexdigest(),
        ))
    return sorted(rows)


def made_up_conversations():
    # made-up chat turns; few distinct ones, so that many conversations share prefixes
    rng = random.Random(3)
    turns = [(c, t if t else None, rng.choice(["user", None]), rng.choice(["a", "é😀", None, "long " * 50]), "x") for c in range(60) for t in range(rng.randint(1, 7))]
    turns += [(5000, t, "user", "again", "x") for t in range(300)]
    branches = [(c, rng.choice([0, 7, c, 999]), rng.randint(0, 5)) for c in range(60)] + [(5000, 3, 2), (6000, 5000, 250), (6001, 999, 2)]
    return turns, branches


def test_trie_matches_rebuilt_conversations(spark):
    turns, branches = made_up_conversations()
    rows = spark.createDataFrame([*turns, (None, 0, "user", "nobody's", "x")], TURNS)
    got = trie.conversation_trie(rows, spark.createDataFrame([*branches, branches[0], (None, 1, 1)], BRANCHES))
    assert sorted(map(tuple, got.collect())) == expected_trie(turns, branches)


def test_trie_tries_other_bases_when_fingerprints_clash(spark, monkeypatch):
    turns, branches = made_up_conversations()
    tried, usual = [], trie.bases
    monkeypatch.setattr(trie, "bases", lambda attempt: tried.append(attempt) or (usual(attempt) if attempt else np.zeros(trie.LANES, dtype=np.int64)))
    got = trie.conversation_trie(spark.createDataFrame(turns, TURNS), spark.createDataFrame(branches, BRANCHES))
    assert sorted(map(tuple, got.collect())) == expected_trie(turns, branches)
    assert set(tried) == {0, 1}


def test_trie_of_nothing_is_empty(spark):
    assert trie.conversation_trie(spark.createDataFrame([], TURNS), spark.createDataFrame([], BRANCHES)).count() == 0


def made_up_documents():
    rng = random.Random(5)
    text = lambda n: " \n".join(rng.choice(["wörd", "two", "3", "four4"]) for _ in range(n))
    rows = [(i, text(rng.randint(0, 90)), rng.choice(["big", "big", "big", "b", "é", None]), 0, "x") for i in range(150)]
    return [*rows, (900, text(5000), "big", 0, "x"), (901, None, "big", 0, "x"), (902, "", "empty", 0, "x"), (903, "one two three", "tiny", 0, "x")]


def test_mix_meets_targets_and_repeats_no_word_too_often(spark):
    docs = made_up_documents()
    frame = spark.createDataFrame(docs, DOCS)
    mix = mix_sources(frame, cycled_weights(frame, [5, 2, 1]))
    got = {r.doc_id: r for r in mix.select("*", words_taken(F.col("uses")).alias("taken")).collect()}
    size = {i: len((text or "").split()) for i, text, *_ in docs}
    of_source = Counter()
    for i, _, source, *_ in docs:
        of_source[source] += size[i]
    assert {i: (r.size, r.source_size) for i, r in got.items()} == {i: (size[i], of_source[source]) for i, _, source, *_ in docs}
    # sources by code point: b 5, big 2, empty 1, tiny 5, é 2, null 1; all but the big one reach twice their size
    words = 1.5 * sum(size.values())
    for source, total in of_source.items():
        target = words - 2 * (sum(of_source.values()) - total) if source == "big" else 2 * total
        rows = [got[i] for i, _, s, *_ in docs if s == source]
        assert all(r.target == pytest.approx(target) for r in rows)
        assert target - 1 <= sum(r.taken for r in rows) <= target
    assert all(r.taken <= 2 * r.size for r in got.values())


def test_mixed_blocks_hold_the_documents_words_and_spread_the_sources(spark):
    docs = [(i, " ".join(f"{source}{i}w{j}" for j in range(400)), source, 0, "x") for i in range(60) for source in ["ab"[i % 2]]]
    frame = spark.createDataFrame(docs, DOCS)
    weights = spark.createDataFrame([("a", 3.0), ("b", 1.0)], "source string, weight double")
    mix = mix_sources(frame, weights, share=0.5)
    blocks = sorted(mixed_blocks(frame, mix).collect())
    words = [w for b in blocks for w in b.text.split(" ")]
    assert len(words) == len(set(words)) == 12_000 and set(words) <= {w for _, text, *_ in docs for w in text.split()}
    for b in blocks:  # inside a block, each document's words stay in order
        numbers = [tuple(map(int, re.findall(r"\d+", w))) for w in b.text.split(" ")]
        assert all(y == x + 1 for (i, x), (j, y) in zip(numbers, numbers[1:]) if i == j)
    sources = "".join(b.source for b in blocks)
    for n in range(4, len(sources)):  # every beginning of the mix is close to the weights
        assert abs(sources[:n].count("a") - 0.75 * n) <= 3
    assert sorted(map(str, mix.collect())) == sorted(map(str, mix_sources(frame.repartition(3), weights, share=0.5).collect()))


def test_mix_of_nothing_is_empty(spark):
    none = spark.createDataFrame([], DOCS)
    assert mix_sources(none, cycled_weights(none, [1])).count() == 0


def expected_negatives(rows):
    usable = [(i, label, np.floor(256 * np.array(v, dtype=float)).astype(int)) for i, v, label, *_ in rows if label is not None and v is not None and None not in v and np.isfinite(v).all()]
    found = []
    for i, label, a in usable:
        if i % 10:
            continue
        best = sorted((-int(a @ b), j, other) for j, other, b in usable if j != i and len(a) == len(b))
        for p, positive, _ in [x for x in best if x[2] == label][:5]:
            far = [(n, j) for n, j, other in best if other != label and 30 * -p <= 100 * -n <= 90 * -p][:10]
            found += [(i, positive, rank, j, -p, -n) for rank, (n, j) in enumerate(far, 1)]
    return sorted(found)


def test_negatives_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("churnscope.llm.hard_negatives.BLOCK_ROWS", 90)
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((4, 70)) / 8
    vectors = [(centres[i % 4] + rng.standard_normal(70) / 12).tolist() for i in range(400)]
    rows = [(i, v, int(rng.integers(3)) if i % 5 == 0 else i % 4 % 3) for i, v in enumerate(vectors)]
    rows += [(500, vectors[0][:3], 1), (501, vectors[4][:3], 1), (502, vectors[8][:3], 2), (503, None, 1), (504, vectors[0], None), (510, [None] * 70, 1), (520, [float("inf")] * 70, 1), (530, [], 1), (531, [], 1), (532, [], 0), (540, [0.0] * 70, 1)]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id bigint, embedding array<double>, label int, score string")
    got = sorted(map(tuple, hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()))
    assert got == expected_negatives(rows) and len(got) > 500
    assert hard_negatives(frame.limit(0), F.lit(True)).count() == 0


def test_a_mix_sends_no_table_of_documents_to_every_task(spark, capsys):
    docs = spark.range(5_000).selectExpr("id AS doc_id", "repeat('word ', int(id % 90)) AS text", "string(id % 2) AS source")
    mix = mix_sources(docs, cycled_weights(docs, [5, 2]))
    capsys.readouterr()
    mix.explain()
    plan = capsys.readouterr().out
    assert "BuildLeft" not in plan and plan.count("SortMergeJoin") == 2
