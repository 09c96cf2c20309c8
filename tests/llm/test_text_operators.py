"""Corpus operators on small made-up rows, compared with direct computation."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from churnscope.llm import decontamination
from churnscope.llm.decontamination import Benchmark, common_subsequence, item_words, leaks, learn_benchmark
from churnscope.llm.language_id import identify, learn_languages
from churnscope.llm.near_duplicates import near_duplicate_groups
from churnscope.llm.packing import join_pieces, pack_documents
from churnscope.llm.shingles import shingle_set, super_min_hash, variance_share
from churnscope.llm.token_counts import count_tokens
from churnscope.llm.token_files import read_token_files, write_token_files
from churnscope.llm.tokens import default_tokenizer, id_encoder, read_vocabulary

WORDS = "river stone light under carry small yellow window paper morning garden silver bridge letter quiet number".split()

# made up for the tests: odd spacing, other scripts, special strings, emoji and very long words
ODD_TEXTS = [
    None, "", " ", "\n\n", "one", "two  spaces \n and\tmore ", "it's he'll  don't", "<|endoftext|> inside <|endoftext|>",
    "naïve café, über alles … 東京 タワー 🙂🙂", "a\x1cb \x85 c", "x" * 3000, "tail, marks;. .,;\nnew line\n  indented", "ǅ ɐɐ, ßß. 123abc 45,6",
]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(n))


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(5)
    base = sentence(rng, 120)
    changed = base.split()
    changed[60] = "different"
    texts = [*ODD_TEXTS, base, base, " ".join(changed), base.upper(), *(sentence(rng, rng.randrange(1, 400)) for _ in range(40))]
    rows = [(i, t, "extra", i) for i, t in enumerate(texts)]
    rows += [(None, "a text without an id", "extra", 0), rows[20], rows[20]]  # repeated rows and a missing id
    return spark.createDataFrame(rows, "doc_id bigint, text string, ids string, part int").repartition(3).cache()


@pytest.fixture(scope="module")
def encoded(documents):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return [(r.doc_id, tokenizer.encode(r.text or "", add_special_tokens=False).ids) for r in documents.collect()]


def checksum(ids):
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


def in_order(rows):
    return sorted(map(tuple, rows), key=lambda r: tuple((x is not None, x) for x in r))


def test_token_counts_equal_the_library(documents, encoded):
    got = count_tokens(documents, default_tokenizer(), limit=100).select("doc_id", "n_tokens", "over_limit").collect()
    assert in_order(got) == in_order((i, len(ids), len(ids) > 100) for i, ids in encoded)


def test_many_lines_without_spaces_are_encoded_like_the_library():
    text = "\n".join(f"{i},value{i % 7};" for i in range(5000)) + "\n\nend\n"
    want = Tokenizer.from_file(default_tokenizer()).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(id_encoder(read_vocabulary(default_tokenizer()))(text), dtype="<u4").tolist() == want


def test_packed_sequences_hold_every_token_once(documents, encoded):
    pieces = pack_documents(documents, default_tokenizer(), end_id=1, sequence_tokens=64).cache()
    rows = pieces.collect()
    by_place = sorted(rows, key=lambda r: (r.sequence_id, r.offset))
    at = 0
    for r in by_place:
        assert (r.sequence_id * 64 + r.offset, r.length) == (at, len(r.ids) // 4)
        at += r.length
    assert at == sum(len(ids) + 1 for _, ids in encoded)
    stream = np.frombuffer(b"".join(r.ids for r in by_place), dtype="<u4").tolist()
    want = sorted(ids + [1] for _, ids in encoded)
    starts = [i for i, r in enumerate(by_place) if r.start == 0]
    found, position = [], 0
    for r in (by_place[i] for i in starts):
        found.append(stream[position : position + r.doc_tokens])
        position += r.doc_tokens
    assert sorted(found) == want
    whole = join_pieces(pieces, 64).orderBy("sequence_id").collect()
    assert b"".join(r.ids for r in whole) == b"".join(r.ids for r in by_place)
    assert all(r.n_tokens == 64 for r in whole[:-1])


def test_token_files_round_trip(documents, encoded, tmp_path):
    files = write_token_files(documents, f"file://{tmp_path}/tokens", default_tokenizer(), end_id=0, sequence_tokens=32)
    got = read_token_files(files).collect()
    assert in_order((r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == in_order((i, len(ids) + 1, checksum(ids + [0])) for i, ids in encoded)
    at = 0
    for r in sorted(got, key=lambda r: r.start):
        assert r.start == at
        at += r.n_tokens
    ordered = [r.doc_id for r in sorted(got, key=lambda r: r.start)]
    assert ordered == sorted(ordered, key=lambda i: (i is not None, i))


def groups_by_brute_force(rows):
    sets = [(r.doc_id, set(shingle_set(r.text).tolist())) for r in rows]
    group = {i: i for i, _ in sets if i is not None}

    def root(i):
        return i if group[i] == i else root(group[i])

    for i, a in sets:
        for j, b in sets:
            if None not in (i, j) and a and i != j and 100 * len(a & b) >= 75 * len(a | b):
                group[max(root(i), root(j))] = min(root(i), root(j))
    return [(i, len(s), None if i is None else root(i), i is None or root(i) == i) for i, s in sets]


def test_near_duplicates_match_brute_force(documents):
    want = groups_by_brute_force(documents.collect())
    got = near_duplicate_groups(documents).select("doc_id", "n_shingles", "component_id", "kept").collect()
    assert in_order(got) == in_order(want)
    assert sum(not kept for *_, kept in want) > 2  # there were copies to find


def test_near_duplicates_link_chains_and_documents_with_several_texts(spark):
    """Drifting versions of one text share buckets with many others, only some of them similar enough."""
    rng = random.Random(11)
    rows = []
    for family in range(6):
        words = sentence(rng, 300).split()
        for version in range(30):
            rows.append((rng.randrange(10**6), " ".join(words)))
            at = rng.randrange(270)
            words[at : at + 30] = sentence(rng, rng.randrange(5, 45)).split()
            words += sentence(rng, max(0, 300 - len(words))).split()
    rows += [(rows[0][0], rows[40][1]), (rows[70][0], sentence(rng, 50))]  # a second text under the same id
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = near_duplicate_groups(docs).select("doc_id", "n_shingles", "component_id", "kept").collect()
    assert in_order(got) == in_order(groups_by_brute_force(docs.collect()))


def test_signature_agreement_estimates_similarity_with_low_variance():
    rng = np.random.default_rng(0)
    found = []
    for _ in range(2000):
        both, own = rng.integers(0, 2**63, 60).astype(np.uint64), rng.integers(0, 2**63, 40).astype(np.uint64)
        found.append(np.mean(super_min_hash(np.r_[both, own[:20]]) == super_min_hash(np.r_[both, own[20:]])))
    assert abs(np.mean(found) - 0.6) < 0.01
    independent = 0.6 * 0.4 / 256
    assert np.var(found) == pytest.approx(independent * variance_share(100), rel=0.15)
    assert np.var(found) < 0.6 * independent


def test_languages_are_told_apart_on_held_out_texts(spark):
    rng = random.Random(1)
    # made-up languages: words built from different syllables
    kinds = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ein", "ung", "ver"], "cc": ["ção", "lh", "não", "em"]}
    make = lambda lang: " ".join("".join(rng.choices(kinds[lang], k=3)) for _ in range(30))
    train = spark.createDataFrame([(make(k), k) for k in kinds for _ in range(30)] + [(None, "aa"), ("12 34", "bb"), (make("aa"), None)], "text string, lang string")
    prototypes = learn_languages(train)
    tests = [(make(k), k) for k in kinds for _ in range(20)] + [(None, "und"), ("", "und"), ("12 ... 34", "und")]
    got = spark.createDataFrame(tests, "text string, lang string").select("lang", identify(F.col("text"), prototypes).alias("f")).collect()
    assert all(r.lang == r.f.lang and 0 <= r.f.score <= 1 for r in got)
    empty = spark.createDataFrame([("words",)], "text string")
    assert empty.select(identify(F.col("text"), learn_languages(train.limit(0))).alias("f")).first().f.lang == "und"


def test_benchmark_items_are_found_and_clean_texts_left(spark):
    rng = random.Random(2)
    items = [(i, sentence(rng, 40)) for i in range(30)]
    reworded = items[3][1].split()
    for i in range(0, 28, 4):
        reworded[i] = "otherwise"
    docs = [(i, f"{sentence(rng, 200)} {items[i][1]} {sentence(rng, 90)}") for i in range(3)]
    docs += [(3, f"{sentence(rng, 70)} {' '.join(reworded)} {sentence(rng, 90)}"), (4, None), (5, "")]
    docs += [(i, sentence(rng, 300)) for i in range(6, 30)]
    frame = spark.createDataFrame(docs, "doc_id int, text string")
    benchmark = spark.createDataFrame([*items, (99, None), (98, ""), items[0]], "item_id bigint, text string")
    found = frame.select("doc_id", leaks(F.col("text"), learn_benchmark(frame, benchmark)).alias("l")).collect()
    assert {(r.doc_id, x.item_id) for r in found for x in r.l} == {(i, i) for i in range(4)}
    clean = frame.select(leaks(F.col("text"), learn_benchmark(frame, benchmark.limit(0))).alias("l")).collect()
    assert all(not r.l for r in clean)


def test_items_without_their_rarest_words_are_found(spark):
    rng = random.Random(11)
    common, rare = [f"common{i}" for i in range(60)], [f"rare{i}" for i in range(4000)]
    prose = lambda n: [rng.choice(common if rng.random() < 0.65 else rare) for _ in range(n)]
    items = [prose(rng.randrange(20, 50)) for _ in range(40)]
    reworded = []
    for item in items:  # a third is replaced, rare words first; the answer at the end stays
        body = sorted(range(len(item) - 8), key=lambda i: item[i] in common)[: int(0.35 * len(item))]
        reworded.append([f"new{rng.randrange(9999)}" if i in body else word for i, word in enumerate(item)])
    docs = [(i, " ".join(prose(rng.randrange(150)) + text + prose(100))) for i, text in enumerate(reworded)]
    docs += [(1000 + i, " ".join(prose(600))) for i in range(150)]
    frame = spark.createDataFrame(docs, "doc_id int, text string")
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id bigint, text string")
    found = {(r.doc_id, x.item_id) for r in frame.select("doc_id", leaks(F.col("text"), learn_benchmark(frame, benchmark)).alias("l")).collect() for x in r.l}
    assert len(found & {(i, i) for i in range(40)}) >= 36 and not [pair for pair in found if pair[0] != pair[1]]


@pytest.mark.parametrize("n_items", [50, 600])
def test_copies_are_found_however_large_the_benchmark(spark, n_items):
    rng = random.Random(n_items)
    items = [(i, sentence(rng, rng.randrange(12, 60))) for i in range(n_items)]
    docs = spark.createDataFrame([(i, f"{sentence(rng, rng.randrange(40, 90))} {t} {sentence(rng, 70)}") for i, t in items], "doc_id long, text string")
    known = learn_benchmark(docs, spark.createDataFrame(items, "item_id long, text string"))
    found = docs.select("doc_id", F.explode(leaks(F.col("text"), known)).alias("l")).where("l.item_id = doc_id and l.share = 1")
    assert found.count() == n_items


def test_long_items_are_found_anywhere_in_very_long_texts(monkeypatch):
    monkeypatch.setattr(decontamination, "PORTION", 1)  # 2,048 words at once
    rng = random.Random(6)
    item = " ".join(f"{rng.choice(WORDS)}{i}" for i in range(400))
    known = Benchmark([(1, item_words(item))])
    known.place(np.eye(len(known.terms)))
    for start in range(1600, 2200, 50):
        assert [x["share"] for x in known.leaks("other " * start + item + " other" * 900)] == [1.0]


def test_common_subsequence_matches_the_usual_table():
    rng = random.Random(3)
    for _ in range(50):
        a, b = (rng.choices([b"a", b"b", b"c"], k=rng.randrange(1, 20)) for _ in range(2))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        assert common_subsequence(a, b) == table[-1, -1]


def test_an_unlabelled_corpus_keeps_its_documents(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, None, None)], "doc_id bigint, text string, lang string")
    assert corpus_pipeline.keep_wanted_languages(spark, docs, "").count() == 2
    mixed = docs.union(spark.createDataFrame([(3, "some more words here", "en"), (4, "漢字漢字漢字", None)], docs.schema))
    assert {(r.doc_id, r.lang) for r in corpus_pipeline.keep_wanted_languages(spark, mixed, "").collect() if r.doc_id < 4} == {(1, "en"), (3, "en")}


def test_pipeline_keeps_clean_documents_and_all_columns(spark, documents, tmp_path):
    rng = random.Random(8)
    item = sentence(rng, 30)
    leak = spark.createDataFrame([(500, f"{sentence(rng, 50)} {item} {sentence(rng, 50)}", "en", "s", 1)], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs = documents.select("doc_id", "text", F.lit("en").alias("lang"), F.lit("s").alias("source"), F.lit(1).cast("bigint").alias("n_chars")).unionByName(leak)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    packed = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().collect()}
    lettered = {r.doc_id for r in docs.where(F.col("text").rlike(r"\p{L}")).collect()}
    copies = {len(ODD_TEXTS) + i for i in (1, 2, 3)}
    assert packed == lettered - copies - {500}
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, empty, str(tmp_path)).columns == docs.columns
