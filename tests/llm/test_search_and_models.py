"""Lexical search, the language model and vector codes against plain Python, on rows built here."""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from math import floor, log, log10

import numpy as np
import pytest

from rosterlens.llm.elias_fano import EliasFano
from rosterlens.llm.language_model import score_documents
from rosterlens.llm.lexical_search import search_documents
from rosterlens.llm.vector_codes import compress_vectors

ODD_TEXTS = [None, "", " \n ", "...", "A b a", "É é É x", "word " * 3000, "a b c", "x", "x", "\x00a\x7fb"]


def made_up_texts(n, seed=1):
    random.seed(seed)
    words = [f"w{i}" for i in range(60)] + ["The", "the", "de,", "né", "x-y"]
    weights = [1 / (i + 1) for i in range(len(words))]
    return [" ".join(random.choices(words, weights, k=random.randrange(1, 60))) for _ in range(n)] + ODD_TEXTS


@pytest.mark.parametrize("largest", [1, 7, 10**4, 2**40, 2**62])
def test_rising_sequences(largest):
    numbers = np.random.default_rng(largest)
    for n in (0, 1, 5, 3000):
        values = np.sort(numbers.integers(0, largest, n))
        packed = EliasFano.of(values)
        assert packed.values(np.arange(n)).tolist() == values.tolist()
        wanted = np.concatenate([values, values + 1, numbers.integers(0, largest, 50), [0, 2 * largest - 1]])
        position, equal = packed.successor(wanted)
        assert position.tolist() == np.searchsorted(values, wanted).tolist()
        assert equal.tolist() == np.isin(wanted, values).tolist()


def expected_ranking(docs, queries, k):
    def terms(text):
        found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        return [re.sub("[A-Z]", lambda letter: letter[0].lower(), term) for term in found]

    held = {doc: Counter(terms(text)) for doc, text in docs}
    held = {doc: counts for doc, counts in held.items() if counts}
    n_docs, n_terms = len(held), sum(map(Counter.total, held.values()))
    holders = Counter(term for counts in held.values() for term in counts)
    ranking = set()
    for query, text in queries:
        scores = Counter()
        for term in terms(text):
            weight = floor(1000 * log((2 * n_docs + 2) / (2 * holders[term] + 1)))
            for doc, counts in held.items():
                if term in counts:
                    size = 25 + 75 * counts.total() * n_docs // n_terms
                    scores[doc] += weight * (10**9 * counts[term] // (1000 * counts[term] + 8 * size))
        best = sorted((-score, doc) for doc, score in scores.items() if score > 0)[:k]
        ranking |= {(query, rank, doc, -score) for rank, (score, doc) in enumerate(best, 1)}
    return ranking


def test_search_equals_scoring_every_document(spark, monkeypatch):
    docs = list(enumerate(made_up_texts(400)))
    docs += [(1000 + i, text) for i, text in docs[:50]]  # ties
    random.Random(2).shuffle(docs)
    queries = [(1, "w1 w7 w7 THE"), (2, "w59 x-y É"), (3, None), (4, "unknown"), (5, docs[3][1]), (6, "w0"), (7, "")]
    rows = spark.createDataFrame(docs, "doc_id long, text string").withColumnRenamed("text", "body").selectExpr("*", "1 as rank", "'q' as id")
    asked = spark.createDataFrame(queries, "item_id int, text string")
    for size in (1, 1 << 20):  # every query in a group of its own, then all together
        monkeypatch.setattr("rosterlens.llm.lexical_search.QUERY_BYTES", size)
        found = search_documents(rows.repartition(3), asked, text_col="body").collect()
        assert len(found) == len(set(found))
        assert {tuple(row) for row in found} == expected_ranking(docs, queries, 10)
    assert search_documents(rows.limit(0), asked, text_col="body").count() == 0
    assert search_documents(rows, asked.limit(0), text_col="body").count() == 0


def expected_scores(rows):
    texts = [(doc, [*(text or "").encode().lower().split(), b""], held_out) for doc, text, held_out in rows]
    words, pairs = Counter(), defaultdict(Counter)
    for _, tokens, held_out in texts:
        if not held_out:
            words.update(tokens)
            for before, word in zip([b"", *tokens], tokens, strict=False):
                pairs[before][word] += 1
    alone = lambda word: (words[word] + 1) / (words.total() + len(words) + 1)

    def after(before, word):
        if not words[before]:
            return alone(word)
        followers = pairs[before]
        share = max(followers[word] - 0.75, 0) + 0.75 * len(followers) * alone(word)
        return share / words[before]

    return {
        doc: (
            held_out,
            len(tokens),
            sum(words[word] > 0 for word in tokens),
            words.total(),
            sum(log10(alone(word)) for word in tokens),
            sum(log10(after(*pair)) for pair in zip([b"", *tokens], tokens, strict=False)),
        )
        for doc, tokens, held_out in texts
    }


@pytest.mark.parametrize("shard_tokens", [300, 10**6])
def test_language_model_equals_counting(spark, shard_tokens):
    rows = [(i, text, i % 5 == 2) for i, text in enumerate([*made_up_texts(300), "only here", "only here"])]
    expected = expected_scores(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, score boolean").repartition(4)
    got = score_documents(docs, docs["doc_id"] % 5 == 2, shard_tokens=shard_tokens).collect()
    assert len(got) == len(rows)
    for row in got:
        *exact, base, score = expected[row.doc_id]
        assert [row.held_out, row.n_tokens, row.n_known, row.train_tokens] == exact
        assert row.base_score == pytest.approx(base)
        assert row.score == pytest.approx(score, abs=0.02 * row.n_tokens)  # probabilities are coded in 8 bits
    held_out = [row for row in got if row.held_out]
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)


def test_language_model_without_rows_or_learned_texts(spark):
    docs = spark.createDataFrame([("a", "x y"), ("b", None)], "doc_id string, text string")
    assert score_documents(docs.limit(0)).count() == 0
    rows = score_documents(docs, docs["doc_id"] != "").collect()
    assert {(r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in rows} == {
        ("a", 3, 0, 0, 0.0, 0.0),
        ("b", 1, 0, 0, 0.0, 0.0),
    }


def test_vector_codes_equal_comparing_all_entries(spark):
    numbers = np.random.default_rng(3)
    vectors = (numbers.standard_normal((700, 16)) * numbers.choice([0.02, 0.3, 5], (700, 1))).astype(np.float32).tolist()
    vectors[5:9] = [vectors[4]] * 4
    vectors += [None, [float("nan")] * 16, [float("inf"), *[0.0] * 15], [None, *[0.0] * 15], [0.0] * 16]
    rows = [(900 - i, vector, None if i % 9 == 0 else f"l{i % 4}") for i, vector in enumerate(vectors)]
    usable = sorted((i, v, label) for i, v, label in rows if v and None not in v and np.isfinite(v).all())
    parts = np.floor(1024 * np.array([v for _, v, _ in usable])).astype(np.int64).reshape(-1, 4, 4)
    books = parts[:256].swapaxes(0, 1).copy()
    for turn in range(5):
        far = ((parts[:, :, None] - books[None]) ** 2).sum(axis=3)
        codes = far.argmin(axis=2)
        for part in range(4 if turn < 4 else 0):
            for entry in set(codes[:, part].tolist()):
                members = parts[codes[:, part] == entry, part]
                books[part, entry] = members.sum(axis=0) // len(members)
    errors, by_label = far.min(axis=2).sum(axis=1).tolist(), Counter()
    for (_, _, label), error in zip(usable, errors, strict=True):
        by_label[label] += error
    digest = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    expected = {
        (i, bytes(code).hex(), error, by_label[label], digest)
        for (i, _, label), code, error in zip(usable, codes.tolist(), errors, strict=True)
    }
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label string").selectExpr("*", "1 as code", "2 as id")
    assert {tuple(row) for row in compress_vectors(table.repartition(3)).collect()} == expected
    assert compress_vectors(table.limit(0)).count() == 0
