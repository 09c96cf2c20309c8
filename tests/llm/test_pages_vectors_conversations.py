"""Web archive, vector groups, components and preference pairs on small made-up rows."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from churnscope.llm.components import connected_components
from churnscope.llm.preferences import format_preferences
from churnscope.llm.similar_vectors import similar_vector_groups
from churnscope.llm.web_archive import read_pages, read_records, write_archive


def test_archive_stores_each_payload_once_and_rebuilds_records(spark, tmp_path):
    long, folder = "<p>é</p>" * 20, str(tmp_path / "archive")
    rows = [(5, "http://a.example/", long), (3, "http://b.example/\r\nX: y", long), (9, None, long), (1, "u", "short"), (2, "u", "short"), (4, "u", None), (6, "u", long + "!")]
    write_archive(spark.createDataFrame(rows, "page_id bigint, url string, html string"), folder)
    got = {r.page_id: r for r in read_pages(spark, folder).collect()}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        assert (got[page_id].payload_bytes, got[page_id].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
    assert {i: (r.record_type, r.refers_to) for i, r in got.items() if r.record_type == "revisit"} == {5: ("revisit", 3), 9: ("revisit", 3)}
    assert spark.read.parquet(f"{folder}/payloads").count() == 4
    for record in (bytes(r.record) for r in read_records(spark, folder).collect()):
        head, block = record.split(b"\r\n\r\n", 1)
        length = int(dict(x.split(b": ", 1) for x in head.split(b"\r\n")[1:])[b"Content-Length"])
        assert len(block) == length + 4 and block.endswith(b"\r\n\r\n")


def test_vector_groups_match_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((12, 16))
    vectors = [(centres[i % 12] + 0.1 * rng.standard_normal(16)).tolist() for i in range(90)]
    vectors += [vectors[0], vectors[0], [2 * x for x in vectors[1]], None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, vectors[2][:8]]
    rows = [(100 + i, v, i) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame([*rows, (None, vectors[0], 0)], "vec_id bigint, embedding array<double>, digest int")
    usable = [(i, np.array(v)) for i, v, _ in rows if v and None not in v and np.isfinite(v).all() and any(v)]
    near = {i: {j for j, b in usable if i != j and len(a) == len(b) and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.9} for i, a in usable}
    got = {r.vec_id: r for r in similar_vector_groups(frame).collect()}
    assert len(got) == len(rows) + 1 and got[None].n_links == 0 and got[None].kept
    found = sum(got[i].n_links for i in near)
    assert 0.9 * sum(map(len, near.values())) <= found <= sum(map(len, near.values())) + 3  # the row without an id is a copy
    assert all(got[i].component_id == i and got[i].kept and not got[i].n_links for i, _, _ in rows if i not in near)
    assert got[190].component_id == got[100].component_id == 100


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(0, 300)]
    star = [(1000, i) for i in range(1001, 1200)]
    links = spark.createDataFrame([*chain, *star, (5, None), (7, 7)], "x bigint, y bigint").repartition(7)
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(301)} | {i: 1000 for i in range(1000, 1200)}
    assert connected_components(links.limit(0)).count() == 0


def test_preference_pairs_share_the_longest_common_prompt(spark):
    # made-up chat turns
    chosen = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (1, 2, "user", "and?"), (1, 3, "assistant", "yes"), (2, 0, "user", "only here"), (3, 0, None, None), (3, 0, None, None), (None, 0, "user", "no pair")]
    rejected = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (1, 2, "user", "and?"), (1, 3, "assistant", "no <|im_end|>"), (3, 0, None, None)]
    schema = "conv_id bigint, turn bigint, role string, text string"
    got = {r.pair_id: r for r in format_preferences(spark.createDataFrame(chosen, schema), spark.createDataFrame(rejected, schema)).collect()}
    one = got[1]
    assert set(got) == {1, 2, 3} and one.n_common_turns == 3
    assert one.prompt == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n<|im_start|>user\nand?<|im_end|>\n"
    assert [tuple(x) for x in one.chosen] == [("<|im_start|>assistant\n", False), ("yes<|im_end|>\n", True)]
    assert [tuple(x) for x in one.rejected][1] == ("no < |im_end|><|im_end|>\n", True)
    assert (got[2].n_common_turns, got[2].prompt, len(got[2].chosen), len(got[2].rejected)) == (0, "", 2, 0)
    assert (got[3].n_common_turns, got[3].chosen, got[3].rejected) == (1, [], [])
