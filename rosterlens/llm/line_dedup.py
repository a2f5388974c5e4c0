"""Removing lines that recur across documents, reversibly.

The index of a corpus has two parts:

* exact reference counts: for the key of every long enough line, how many
  documents hold it and which of them, the one with the largest id, keeps it;
* sharded cuckoo filters over the keys that repeat. They have a fixed total
  size, so every task can hold them. While a corpus is cleaned, a line that
  misses its shard's filter is certainly no repeated one and goes no further;
  the few that hit it are looked up in the exact counts.

Cuckoo filters can forget keys, and counts can be lowered: documents can be
added to an index and taken out again, and the index is then as if they had
never been there. A shard that overflows lets every line through to the exact
counts, which costs time and changes no result.

A line's key is its text without ASCII white space at both ends, A-Z
lower-cased, hashed to 128 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.llm.storage import written

MIN_CHARS = 20
MIN_DOCUMENTS = 3
SHARDS = 64
SLOTS = 4
# Buckets of a shard's filter: 64 shards of up to 256 kB, 16 MB in all.
MAX_BUCKETS = 1 << 15
MOVES = 200
COUNTS = "high long, low long, n_documents long, keeper long"


def line_key(line: bytes, min_chars: int = MIN_CHARS) -> bytes | None:
    """The key text of a line, or None if it has fewer than ``min_chars`` code points."""
    key = line.strip().lower()
    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode()) < min_chars:
        return None
    return key


def _keys(text: str, min_chars: int) -> Iterator[tuple[int, int, int]]:
    """Line number and both halves of the key of each long enough line."""
    for number, line in enumerate(text.encode().split(b"\n")):
        if key := line_key(line, min_chars):
            digest = xxhash.xxh3_128_intdigest(key)
            yield number, (digest >> 64) - (1 << 63), (digest & ((1 << 64) - 1)) - (1 << 63)


class CuckooFilter:
    """A set of 128-bit keys that answers "certainly not" or "probably", and can forget.

    Each key has a 16-bit fingerprint in one of two buckets; either bucket
    follows from the other and the fingerprint. ``full`` filters answer
    "probably" to everything.
    """

    def __init__(self, buckets: int):
        self.table = np.zeros((buckets, SLOTS), np.uint16)
        self.full = False

    def _places(self, high, low):
        mask = len(self.table) - 1
        mark = (high & 0xFFFF) | 1
        first = (low >> 16) & mask
        return mark, first, first ^ ((mark * 0x5BD1) & mask)

    def add(self, high: int, low: int) -> None:
        mark, bucket, other = self._places(high, low)
        for step in range(MOVES):
            for place in (bucket, other):
                free = np.flatnonzero(self.table[place] == 0)
                if len(free):
                    self.table[place, free[0]] = mark
                    return
            # Both are full: an older fingerprint moves to its other bucket.
            slot = step % SLOTS
            mark, self.table[other, slot] = int(self.table[other, slot]), mark
            bucket, other = other, other ^ ((mark * 0x5BD1) & (len(self.table) - 1))
        self.full = True

    def remove(self, high: int, low: int) -> None:
        mark, bucket, other = self._places(high, low)
        for place in (bucket, other):
            held = np.flatnonzero(self.table[place] == mark)
            if len(held):
                self.table[place, held[0]] = 0
                return

    def holds(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        if self.full:
            return np.ones(len(high), bool)
        mark, bucket, other = self._places(high, low)
        wanted = mark[:, None].astype(np.uint16)
        return (self.table[bucket] == wanted).any(axis=1) | (self.table[other] == wanted).any(axis=1)


def references(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``high``, ``low`` (the key) and ``id`` for each distinct long enough line of a document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, keys = [], []
            for row, text in enumerate(batch.column(1)):
                found = {key[1:] for key in _keys(text.as_py() or "", min_chars)}
                keys += found
                rows += [row] * len(found)
            halves = np.array(keys, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(halves[:, 0]), pa.array(halves[:, 1]), batch.column(0).take(pa.array(rows, pa.int64()))],
                names=["high", "low", "id"],
            )

    return docs.select("id", "text").mapInArrow(run, "high long, low long, id long")


def count_references(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Exact reference counts of the lines of ``docs``: one row per key, as :data:`COUNTS`."""
    return references(docs, min_chars).groupBy("high", "low").agg(
        F.count("*").alias("n_documents"), F.max("id").alias("keeper")
    )


def add_documents(counts: DataFrame, docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """The counts after new documents arrived."""
    return counts.unionByName(count_references(docs, min_chars)).groupBy("high", "low").agg(
        F.sum("n_documents").alias("n_documents"), F.max("keeper").alias("keeper")
    )


def remove_documents(
    counts: DataFrame, removed: DataFrame, remaining: DataFrame, min_chars: int = MIN_CHARS
) -> DataFrame:
    """The counts after ``removed`` documents were deleted and ``remaining`` ones stay.

    Only keys whose keeper went are looked for in the remaining documents.
    """
    less = count_references(removed, min_chars).select("high", "low", F.col("n_documents").alias("less"), F.col("keeper").alias("gone"))
    lowered = counts.join(less, ["high", "low"], "left").withColumn(
        "n_documents", F.col("n_documents") - F.coalesce("less", F.lit(0))
    ).filter("n_documents > 0")
    lowered = written(lowered, "lowered")
    orphaned = lowered.filter("keeper = gone").select("high", "low")
    heirs = references(remaining, min_chars).join(orphaned, ["high", "low"], "left_semi")
    heirs = heirs.groupBy("high", "low").agg(F.max("id").alias("heir"))
    return lowered.join(heirs, ["high", "low"], "left").select(
        "high", "low", "n_documents", F.coalesce("heir", "keeper").alias("keeper")
    )


def update_filters(
    filters: dict[int, CuckooFilter], added: DataFrame, removed: DataFrame | None = None
) -> dict[int, CuckooFilter]:
    """New filters, by shard, that also hold the keys ``added`` and no longer those ``removed``.

    Each shard is filled by the task that gets its keys. Without ``filters`` their
    size follows the number of keys, up to :data:`MAX_BUCKETS`.
    """
    shard = F.pmod("low", F.lit(SHARDS)).cast("int").alias("shard")
    changes = [added.select(shard, "high", "low", F.lit(True).alias("added"))]
    if removed is not None:
        changes.append(removed.select(shard, "high", "low", F.lit(False).alias("added")))
    changes = reduce(DataFrame.unionAll, changes)
    expected = added.count() * 1.2 / SLOTS / SHARDS + 4
    buckets = min(MAX_BUCKETS, 1 << int(np.ceil(np.log2(expected))))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {}
        for batch in batches:
            for number, high, low, new in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if number not in held:
                    held[number] = CuckooFilter(buckets)
                    if number in filters:
                        held[number].table = filters[number].table.copy()
                        held[number].full = filters[number].full
                if not held[number].full:
                    (held[number].add if new else held[number].remove)(high, low)
        yield pa.record_batch(
            {
                "shard": pa.array(held, pa.int32()),
                "full": pa.array([x.full for x in held.values()], pa.bool_()),
                "table": pa.array([x.table.tobytes() for x in held.values()], pa.binary()),
            }
        )

    made = dict(filters)
    for row in changes.repartition(SHARDS, "shard").mapInArrow(fill, "shard int, full boolean, table binary").collect():
        made[row.shard] = CuckooFilter(1)
        made[row.shard].table = np.frombuffer(row.table, np.uint16).reshape(-1, SLOTS)
        made[row.shard].full = row.full
    return made


def repeated_lines(docs: DataFrame, repeated: DataFrame, filters: Broadcast, min_chars: int = MIN_CHARS) -> DataFrame:
    """``id``, ``mark`` and ``dropped``: the numbers of the lines that other documents keep.

    ``mark`` is the hash of the text; it tells rows apart that repeat an id.
    """

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, keys = [], []
            for row, text in enumerate(batch.column(1)):
                found = list(_keys(text.as_py() or "", min_chars))
                keys += found
                rows += [row] * len(found)
            number, high, low = np.array(keys, np.int64).reshape(-1, 3).T
            hit = np.zeros(len(keys), bool)
            shards = low % SHARDS
            for shard, held in filters.value.items():
                there = np.flatnonzero(shards == shard)
                hit[there] = held.holds(high[there], low[there])
            held_by = pa.array(np.array(rows, np.int64)[hit])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i).take(held_by) for i in (0, 2)), *(pa.array(x[hit]) for x in (number, high, low))],
                names=["id", "mark", "number", "high", "low"],
            )

    marked = docs.select("id", "text", F.xxhash64("text").alias("mark"))
    hits = marked.mapInArrow(probe, "id long, mark long, number long, high long, low long")
    dropped = hits.join(repeated, ["high", "low"]).filter("id < keeper")
    return dropped.groupBy("id", "mark").agg(F.collect_set("number").alias("dropped"))


def drop_repeated_lines(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop lines found in ``min_documents`` or more documents, but for the one with the largest id.

    Shorter lines than ``min_chars`` always stay. The result has all columns of
    ``docs``, the text without the lines dropped, and ``n_lines`` (before) and
    ``n_dropped``; those two replace columns of the same names. A null text
    counts as one empty line and stays null. Rows with a null id neither count
    nor lose lines; rows that repeat an id count as one document each but never
    lose a line to one another.
    """
    named = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).filter("id is not null")
    repeated = written(count_references(named, min_chars).filter(F.col("n_documents") >= min_documents), "repeated")
    return drop_lines(docs, repeated, update_filters({}, repeated), min_chars, id_col, text_col)


def drop_lines(
    docs: DataFrame,
    repeated: DataFrame,
    filters: dict[int, CuckooFilter],
    min_chars: int = MIN_CHARS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``docs`` without the lines in ``repeated`` (see :data:`COUNTS`) that another document keeps.

    ``filters`` hold at least the keys of ``repeated``. The columns are those of
    :func:`drop_repeated_lines`.
    """
    named = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).filter("id is not null")
    drops = repeated_lines(named, repeated, docs.sparkSession.sparkContext.broadcast(filters), min_chars)

    text = F.col(text_col)
    rows = docs.select(
        F.struct("*").alias("row"), F.col(id_col).cast("long").alias("id"), text.alias("text"), F.xxhash64(text).alias("mark")
    )
    joined = rows.join(drops, ["id", "mark"], "left").select("row", "text", "dropped")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, before, less = [], [], []
            for text, dropped in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                before.append((text or "").count("\n") + 1)
                less.append(len(dropped or ()))
                if dropped:
                    gone = set(dropped)
                    text = "\n".join([line for at, line in enumerate(text.split("\n")) if at not in gone])
                texts.append(text)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string()), pa.array(before, pa.int64()), pa.array(less, pa.int64())],
                names=["row", "text", "n_lines", "n_dropped"],
            )

    schema = joined.schema["row"].dataType.simpleString()
    cleaned = joined.mapInArrow(rewrite, f"row {schema}, text string, n_lines long, n_dropped long")
    kept = [
        F.col("text").alias(name) if name == text_col else F.col("row")[name].alias(name)
        for name in docs.columns
        if name not in ("n_lines", "n_dropped")
    ]
    return cleaned.select(*kept, "n_lines", "n_dropped")
