"""The best documents for each query by the terms that they share.

A term's weight falls with the number of documents that hold it; its impact on a
document grows with its share of the document's terms. Documents stay where they
are: each task keeps lists of postings for a chunk of them, sorted by impact, and
finds the chunk's best documents for every query without random access. It reads
all lists of a query from the top, in growing steps, and keeps for each document
the score seen so far and the score it could still reach. Reading ends when no
other document can get among the best or tie with them, and their own scores are
complete. The best of all chunks are then ranked together.

Queries are taken in groups of bounded size, whose terms are broadcast; each group
is one pass over the documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import repeat
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterlens.llm.storage import written

# ASCII letters and digits and all characters beyond ASCII make terms.
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
TERM_BYTES = bytes.maketrans(SEPARATORS, b" " * len(SEPARATORS))
QUERY_BYTES = 4 << 20
CHUNK_POSTINGS = 4_000_000
FIRST_READ = 64
PRECISION = 1_000_000_000


def terms(text: bytes) -> list[bytes]:
    """The terms of a text in UTF-8, with A-Z as a-z."""
    return text.translate(TERM_BYTES).lower().split()


def query_groups(queries: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[object, Counter]]]:
    """Queries as ``(id, terms)``, in groups of about ``QUERY_BYTES`` of text; those without terms are left out."""
    group, size = [], 0
    for query, text in queries.select(id_col, text_col).toLocalIterator():
        text = (text or "").encode()
        found = Counter(terms(text))
        if found:
            group.append((query, found))
            size += len(text)
        if size >= QUERY_BYTES:
            yield group
            group, size = [], 0
    if group:
        yield group


def postings(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document with terms its ``id``, ``n_terms``, and which ``terms`` of the vocabulary it holds how often (``counts``)."""
    numbers = docs.sparkSession.sparkContext.broadcast(vocabulary)
    id_type = docs.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number_of = numbers.value.get
        for batch in batches:
            lengths, found, counts, ends = [], [], [], [0]
            for text in batch.column(1).cast(pa.binary()):
                words = terms(text.as_py() or b"")
                known = np.fromiter(map(number_of, words, repeat(-1)), np.int32, len(words))
                held, times = np.unique(known[known >= 0], return_counts=True)
                lengths.append(len(words))
                found.append(held)
                counts.append(times)
                ends.append(ends[-1] + len(held))
            ends = pa.array(ends, pa.int32())
            lists = [
                pa.ListArray.from_arrays(ends, pa.array(np.concatenate([*parts, np.zeros(0, np.int32)]), pa.int32()))
                for parts in (found, counts)
            ]
            lengths = pa.array(lengths, pa.int64())
            rows = pa.RecordBatch.from_arrays([batch.column(0), lengths, *lists], names=["id", "n_terms", "terms", "counts"])
            yield rows.filter(pa.array(lengths.to_numpy() > 0))

    return docs.select("id", "text").mapInArrow(run, f"id {id_type}, n_terms long, terms array<int>, counts array<int>")


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], n_docs: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` documents with the highest sums, and these; equal ones by ascending number.

    Each list holds document numbers and their impacts, highest first. Documents in no
    list, or with a sum of 0, are not returned.
    """
    low = np.zeros(n_docs, np.int64)
    seen = np.zeros((len(lists), n_docs), bool)
    bounds = np.array([impacts[0] for _, impacts in lists], np.int64)
    start, step = 0, FIRST_READ
    while True:
        for at, (docs, impacts) in enumerate(lists):
            part = docs[start : start + step]
            low[part] += impacts[start : start + step]
            seen[at, part] = True
            bounds[at] = impacts[start + step] if start + step < len(impacts) else 0
        start, step = start + step, 2 * step
        high = low + bounds.sum() - bounds @ seen
        least = np.partition(low, n_docs - k)[n_docs - k] if n_docs > k else 0
        best = np.flatnonzero(low >= least)
        best = best[np.argsort(-low[best], kind="stable")][:k]
        last = best[-1]
        others = np.ones(n_docs, bool)
        others[best] = False
        others &= (high > low[last]) | ((high == low[last]) & (np.arange(n_docs) < last))
        if (high[best] == low[best]).all() and not others.any():
            best = best[low[best] > 0]
            return best, low[best]


def searched(found: DataFrame, queries: list[tuple[object, list[tuple[int, int]]]], weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """Each chunk's best documents: ``query`` (its place in ``queries``), ``id`` and ``score``."""
    shared = found.sparkSession.sparkContext.broadcast((queries, weights))
    id_type = found.schema["id"].dataType.simpleString()

    def search(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value
        docs = pa.Table.from_batches(batches).combine_chunks().sort_by("id")
        ids, lengths = docs.column("id").combine_chunks(), docs.column("n_terms").to_numpy()
        lists = docs.column("terms").combine_chunks()
        doc = np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy())
        term = lists.flatten().to_numpy()
        times = docs.column("counts").combine_chunks().flatten().to_numpy().astype(np.int64)
        size = 25 + 75 * lengths * n_docs // n_terms
        impact = PRECISION * times // (1000 * times + 8 * size[doc])
        order = np.lexsort((-impact, term))
        doc, impact = doc[order], impact[order] * weights[term[order]]
        begins = np.searchsorted(term[order], np.arange(len(weights) + 1))
        for number, (_, wanted) in enumerate(queries):
            parts = [(slice(begins[t], begins[t + 1]), times) for t, times in wanted if begins[t] < begins[t + 1]]
            if not parts:
                continue
            best, scores = best_documents([(doc[part], impact[part] * times) for part, times in parts], len(ids), k)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(best), number, np.int32)), ids.take(pa.array(best)), pa.array(scores)],
                names=["query", "id", "score"],
            )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                size += len(batch.column(2).flatten())
            if size >= CHUNK_POSTINGS:
                yield from search(held)
                held, size = [], 0
        if held:
            yield from search(held)

    return found.mapInArrow(run, f"query int, id {id_type}, score long")


def search_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_col: str = "item_id",
    query_text_col: str = "text",
) -> DataFrame:
    """The ``k`` best of all documents for each query: ``query_col``, ``rank`` (from 1), ``id_col`` and ``score``.

    With N documents that hold a term, L terms in all of them and df documents that
    hold the term, a term weighs floor(1000 ln((2N+2)/(2df+1))). Its weight is
    multiplied by 10^9 tf div (1000 tf + 8m), where m is 25 + 75nN div L for a
    document of n terms. Repeated terms of a query count each time.

    Equal scores rank by ``id_col``. Only documents with a score above 0 are returned.
    Null texts have no terms; rows with a null id are left out; repeated rows count as
    documents or queries of their own. Without documents or queries the result is empty.
    """
    spark: SparkSession = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter("id is not null")
    query_type = queries.schema[query_col].dataType.simpleString()
    id_type = docs.schema["id"].dataType.simpleString()
    results = []
    for group in query_groups(queries, query_col, query_text_col):
        vocabulary: dict[bytes, int] = {}
        numbered = [
            (query, [(vocabulary.setdefault(term, len(vocabulary)), times) for term, times in found.items()])
            for query, found in group
        ]
        found = written(postings(docs, vocabulary), "postings")
        n_docs, n_terms = found.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
        if not n_docs:
            continue
        holders = np.zeros(len(vocabulary), np.int64)
        # One row per term of this group's queries.
        rows = found.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
        holders[rows["term"].to_numpy()] = rows["count"].to_numpy()
        weights = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
        best = searched(found, numbered, weights, n_docs, n_terms, k)
        order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
        ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        names = spark.createDataFrame([(i, query) for i, (query, _) in enumerate(numbered)], f"query int, name {query_type}")
        results.append(written(ranked.join(names, "query").select("name", "rank", "id", "score"), "ranked"))
    empty = spark.createDataFrame([], f"name {query_type}, rank int, id {id_type}, score long")
    return reduce(DataFrame.unionAll, results or [empty]).toDF(query_col, "rank", id_col, "score")
