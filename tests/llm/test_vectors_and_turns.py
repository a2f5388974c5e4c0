"""Vector near-duplicates, graph components and preference pairs, on rows built here."""

import random

import numpy as np

from rosterlens.llm import embeddings
from rosterlens.llm.components import connected_components
from rosterlens.llm.preferences import preference_examples


def test_components_of_chains_stars_and_loops(spark):
    random.seed(1)
    chain = list(range(100, 160))
    random.shuffle(chain)
    links = [*zip(chain, chain[1:], strict=False), *((7, i) for i in range(8, 40)), (50, 50), (None, 3), (8, 7), (200, 201)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(chain, 100), **dict.fromkeys(range(7, 40), 7), 200: 200, 201: 200}


def test_vectors_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", 16)  # so that large buckets are split
    random_numbers = np.random.default_rng(1)
    centres = random_numbers.standard_normal((6, 32))
    vectors = [(centres[i % 6] + random_numbers.standard_normal(32) * 0.27).tolist() for i in range(240)]
    vectors += [vectors[0]] * 40 + [[0.0] * 32, [float("nan")] * 32, [1.0, None] * 16, None, [1.0, 2.0], [2.0, 4.0]]
    rows = [(i, v, None if i % 50 == 49 else i % 2) for i, v in enumerate(vectors)]
    got = embeddings.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    n_links, root = [0] * len(rows), list(range(len(rows)))
    usable = [
        (i, np.float64(np.float32(v)), label)
        for i, v, label in rows
        if v and None not in v and np.isfinite(v).all() and any(v) and label is not None
    ]
    links = [
        (i, j)
        for i, one, a in usable
        for j, other, b in usable
        if i < j and a == b and len(one) == len(other) and one @ other / np.sqrt((one @ one) * (other @ other)) >= 0.93
    ]
    for i, j in links:
        n_links[i], n_links[j] = n_links[i] + 1, n_links[j] + 1
    for _ in rows:
        for i, j in links:
            root[i] = root[j] = min(root[i], root[j])
    assert len(links) > 1000
    assert sorted(map(tuple, got.collect())) == [(i, n_links[i], root[i], root[i] == i) for i in range(len(rows))]


def test_preference_pairs_share_their_prompt_once(spark):
    # Conversations made up for the test.
    ask, good, bad, more = ("user", "Hi?"), ("assistant", "Hello."), ("assistant", "Go."), ("user", None)
    rows = [(1, [ask, good, more], [ask, bad]), (2, [ask], [ask]), (3, None, [ask]), (4, [ask, good], [ask]), (5, [], [])]
    turns = "array<struct<role:string,text:string>>"
    pairs = spark.createDataFrame(rows, f"conv_id long, chosen {turns}, rejected {turns}")
    got = {r.conv_id: r for r in preference_examples(pairs).collect()}
    assert [got[i].n_common for i in range(1, 6)] == [1, 1, 0, 1, 0]
    assert got[1].prompt == "<|user|>\nHi?<|end|>\n" and got[3].prompt == ""
    assert [tuple(s) for s in got[1].chosen] == [
        ("<|assistant|>\n", False), ("Hello.<|end|>\n", True), ("<|user|>\n", False), ("<|end|>\n", False)
    ]
    assert [tuple(s) for s in got[1].rejected] == [("<|assistant|>\n", False), ("Go.<|end|>\n", True)]
    assert got[2].chosen == got[2].rejected == got[4].rejected == []
