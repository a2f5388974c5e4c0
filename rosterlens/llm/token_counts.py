"""Counting tokens without shuffling words.

The lengths in tokens of the corpus's most frequent words are broadcast as a
compact hash table; other words are encoded by the worker that meets them
and kept in its cache. Which words are frequent is found over the whole
corpus by mergeable summaries of bounded size, one per task, merged in a
tree: no word is shuffled by itself.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from heapq import nlargest

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.llm.tokenization import (
    Cache,
    WordTable,
    broadcast_tokenizer,
    library_tokenizer,
    piece_ids,
)

# Entries of the broadcast table, about 2 MB; also those of each summary.
FREQUENT_WORDS = 65_536
# Summaries that one task merges.
FAN_IN = 32


def trimmed(counts: Counter, size: int) -> Counter:
    """The ``size`` largest counts, each less the next largest one.

    Summaries trimmed so and added up keep every word that makes up more
    than one part in ``size`` of all words.
    """
    if len(counts) <= size:
        return counts
    kept = nlargest(size + 1, counts.items(), key=lambda item: item[1])
    least = kept.pop()[1]
    return Counter({word: n - least for word, n in kept if n > least})


def _packed(counts: Counter) -> bytes:
    batch = pa.record_batch({"word": pa.array(counts, pa.string()), "n": pa.array(counts.values(), pa.int64())})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpacked(data: bytes) -> Counter:
    table = pa.ipc.open_stream(data).read_all()
    return Counter(dict(zip(table["word"].to_pylist(), table["n"].to_pylist(), strict=True)))


def _merged(summaries: Iterable[bytes], size: int) -> bytes:
    total = Counter()
    for summary in summaries:
        total.update(_unpacked(summary))
        total = trimmed(total, 4 * size)
    return _packed(trimmed(total, size))


def frequent_words(docs: DataFrame, text_col: str = "text", size: int = FREQUENT_WORDS) -> Counter:
    """The most frequent words of all texts, at most ``size``, with counts that may be too low.

    A word is what :class:`WordTable` looks up: text between blanks, or from
    a line break to the next blank.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                if text:
                    counts.update(text.replace("\n", " \n").split(" ")[1:])
                if len(counts) > 8 * size:
                    counts = trimmed(counts, 4 * size)
        part = TaskContext.get().partitionId()
        yield pa.record_batch({"part": pa.array([part], pa.int64()), "summary": pa.array([_packed(trimmed(counts, size))], pa.binary())})

    def merge(table: pa.Table) -> pa.Table:
        summary = _merged((x.as_py() for x in table["summary"]), size)
        return pa.table({"part": table["part"].slice(0, 1), "summary": pa.array([summary], pa.binary())})

    schema = "part long, summary binary"
    texts = docs.select(text_col)
    summaries, parts = texts.mapInArrow(count, schema), texts.rdd.getNumPartitions()
    while parts > FAN_IN:
        summaries = summaries.withColumn("part", F.expr(f"part div {FAN_IN}")).groupBy("part").applyInArrow(merge, schema)
        parts = -(-parts // FAN_IN)
    return _unpacked(_merged((row.summary for row in summaries.select("summary").collect()), size))


class FrequentFirst(dict):
    """Looks a word up in the frequent words, then in a worker's cache of the others."""

    def __init__(self, frequent: dict[str, int], others: Cache):
        super().__init__(frequent)
        self.others = others

    def __missing__(self, word: str) -> int:
        return self.others[word]


def length_table(tokenizer_text: str) -> WordTable:
    """Words to their number of tokens."""
    tokenizer = library_tokenizer(tokenizer_text)
    return WordTable(tokenizer, lambda piece: len(piece_ids(tokenizer, piece)), sum, lambda _: 1)


_TABLES: dict[str, WordTable] = {}


def count_tokens(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row's whole text.

    No begin, end or padding tokens are counted; a special token's string
    inside a text counts as one token. A null text is empty. Repeated rows
    and null ids are passed on as they are.
    """
    context = docs.sparkSession.sparkContext
    shared = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    table = length_table(shared.value)
    frequent = context.broadcast(
        {word: table.words[word] for word in frequent_words(docs, text_col) if word not in ("", "\n")}
    )
    run_id = uuid.uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if run_id not in _TABLES:  # one table a worker, kept between its tasks
            _TABLES.clear()
            _TABLES[run_id] = made = length_table(shared.value)
            made.words = FrequentFirst(frequent.value, made.words)
        lengths = _TABLES[run_id]
        for batch in batches:
            texts = batch.column(1).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(text.encode()) if text else 0 for text in texts], pa.int64()),
                    pa.array([sum(lengths.values(text)) if text else 0 for text in texts], pa.int64()),
                ],
                names=[id_col, "n_bytes", "n_tokens"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, n_bytes long, n_tokens long")
