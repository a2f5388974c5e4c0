"""A saved line index after additions and deletions against one built afresh. All texts are made up."""

import random
from collections import Counter

import numpy as np
import pytest

from rosterlens.llm import line_dedup, line_index

SCHEMA = "doc_id long, text string, note string"


def rows(df):
    return Counter(tuple(row) for row in df.collect())


def corpus(ids, lines, seed):
    random.seed(seed)
    made = [(i, "\n".join([f"Words of document {i} and of no other", *random.choices(lines, k=3)]), "x") for i in ids]
    return [*made, (ids[0], None, "a null text"), (None, "\n".join(lines), "a null id"), (ids[1], "", "empty")]


def few(n):
    return [f"  Recurring LINE number {i}, with spaces " for i in range(n)]


def held_keys(spark, folder):
    filters, _, _ = line_index._read_filters(spark, folder)
    keys = rows(spark.read.parquet(f"{folder}/counts").filter("n_documents >= 3").select("high", "low"))
    return filters, keys


def test_updated_index_equals_a_fresh_one(spark, tmp_path):
    first = spark.createDataFrame(corpus(range(40), few(12), 1), SCHEMA)
    second = spark.createDataFrame(corpus(range(40, 90), few(30), 2), SCHEMA)
    one, two, three = (str(tmp_path / name) for name in ("one", "two", "three"))
    line_index.create_index(first, one)
    assert rows(line_index.drop_indexed_lines(first, one)) == rows(line_dedup.drop_repeated_lines(first))

    line_index.update_index(spark, one, two, added=second)
    both = first.unionByName(second)
    assert rows(line_index.drop_indexed_lines(both, two)) == rows(line_dedup.drop_repeated_lines(both))

    # The second delivery holds the keepers of most lines: the first one's documents inherit them.
    third = spark.createDataFrame(corpus(range(90, 120), few(5), 3), SCHEMA)
    line_index.update_index(spark, two, three, added=third, removed=second, remaining=first)
    left = first.unionByName(third)
    assert rows(line_index.drop_indexed_lines(left, three)) == rows(line_dedup.drop_repeated_lines(left))


def test_filters_grow_with_the_lines_that_repeat(spark, tmp_path):
    small, large = str(tmp_path / "small"), str(tmp_path / "large")
    line_index.create_index(spark.createDataFrame(corpus(range(9), few(1), 4), SCHEMA), small)
    lines = "\n".join(few(6000))
    added = spark.createDataFrame([(i, lines, "x") for i in range(100, 104)], SCHEMA)
    line_index.update_index(spark, small, large, added=added)
    filters, keys = held_keys(spark, large)
    assert len(keys) == 6000
    assert not any(held.full for held in filters.values())
    for high, low in keys:
        assert filters[low % line_dedup.SHARDS].holds(*(np.array([x]) for x in (high, low))).all()


def test_empty_index_and_missing_rows(spark, tmp_path):
    none = spark.createDataFrame([], SCHEMA)
    empty, filled = str(tmp_path / "empty"), str(tmp_path / "filled")
    line_index.create_index(none, empty, min_chars=5, min_documents=2)
    docs = spark.createDataFrame([(1, "a short\none", "x"), (2, "A short", "x")], SCHEMA)
    assert [r.n_dropped for r in line_index.drop_indexed_lines(docs, empty).collect()] == [0, 0]
    line_index.update_index(spark, empty, filled, added=docs)
    # The settings of the index hold for later updates.
    assert {r.doc_id: r.n_dropped for r in line_index.drop_indexed_lines(docs, filled).collect()} == {1: 1, 2: 0}
    with pytest.raises(ValueError):
        line_index.update_index(spark, filled, str(tmp_path / "never"), removed=docs)


def test_rows_that_repeat_an_id_lose_their_own_lines_only(spark):
    line = "This line is in each of the documents"
    texts = [(1, f"{line}\nfirst"), (1, f"{line}\nfirst"), (1, f"second\n{line}"), (1, None), (2, line), (3, line)]
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string"))
    assert rows(got) == Counter(
        [(1, "first", 2, 1), (1, "first", 2, 1), (1, "second", 2, 1), (1, None, 1, 0), (2, "", 1, 1), (3, line, 1, 0)]
    )
