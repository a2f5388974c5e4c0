"""A saved line index, kept current while documents come and go.

The folder of an index holds two tables: ``counts``, the exact reference
counts of all long enough lines, and ``filters``, the cuckoo filters over the
lines that repeat. An update reads the index and the documents that changed,
and writes the new state to a folder of its own, so a failed update harms
nothing and the state before can be returned to. Texts that stay are read only
when documents are deleted, to find who keeps their lines from then on.

Lines are dropped by an index exactly as if it had been built afresh from the
documents it stands for.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.llm.line_dedup import (
    COUNTS,
    MIN_CHARS,
    MIN_DOCUMENTS,
    SLOTS,
    CuckooFilter,
    add_documents,
    drop_lines,
    remove_documents,
    update_filters,
)

FILTERS = "shard int, full boolean, table binary, min_chars int, min_documents int"


def _named(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).filter("id is not null")


def _read_filters(spark: SparkSession, folder: str) -> tuple[dict[int, CuckooFilter], int, int]:
    """The filters by shard, with the least length and number of documents of the lines in them."""
    filters = {}
    for row in spark.read.schema(FILTERS).parquet(f"{folder}/filters").collect():
        filters[row.shard] = CuckooFilter(1)
        filters[row.shard].table = np.frombuffer(row.table, np.uint16).reshape(-1, SLOTS)
        filters[row.shard].full = row.full
    # Shard -1 is always there, so the settings are known for an index without repeated lines too.
    del filters[-1]
    return filters, row.min_chars, row.min_documents


def create_index(
    docs: DataFrame,
    folder: str,
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Write the index of ``docs`` to ``folder``, which must not exist yet.

    Null texts have no lines. Rows with a null id are left out; rows that repeat
    an id count as one document each.
    """
    spark = docs.sparkSession
    counts = add_documents(spark.createDataFrame([], COUNTS), _named(docs, id_col, text_col), min_chars)
    counts.write.parquet(f"{folder}/counts")
    repeated = spark.read.schema(COUNTS).parquet(f"{folder}/counts").filter(F.col("n_documents") >= min_documents)
    _write_filters(spark, folder, update_filters({}, repeated), min_chars, min_documents)


def update_index(
    spark: SparkSession,
    folder: str,
    updated: str,
    added: DataFrame | None = None,
    removed: DataFrame | None = None,
    remaining: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Write the index in ``folder``, with documents added and removed, to the new folder ``updated``.

    ``removed`` are documents of the index, with the texts they were added with,
    and ``remaining`` all those that stay, ``added`` ones not included. A document
    whose text changed is removed and added. Only keys that began or ceased to
    repeat change the filters; filters that ran full are built anew, in the size
    that they need by now.
    """
    if removed is not None and remaining is None:
        raise ValueError("deleting documents needs those that remain")
    filters, min_chars, min_documents = _read_filters(spark, folder)
    before = spark.read.schema(COUNTS).parquet(f"{folder}/counts")
    counts = before
    if removed is not None:
        counts = remove_documents(
            counts, _named(removed, id_col, text_col), _named(remaining, id_col, text_col), min_chars
        )
    if added is not None:
        counts = add_documents(counts, _named(added, id_col, text_col), min_chars)
    counts.select("high", "low", "n_documents", "keeper").write.parquet(f"{updated}/counts")

    repeats = F.col("n_documents") >= min_documents
    now = spark.read.schema(COUNTS).parquet(f"{updated}/counts").filter(repeats)
    earlier = before.filter(repeats)
    keys = ["high", "low"]
    filters = update_filters(filters, now.join(earlier, keys, "left_anti"), earlier.join(now, keys, "left_anti"))
    if any(held.full for held in filters.values()):
        filters = update_filters({}, now)
    _write_filters(spark, updated, filters, min_chars, min_documents)


def _write_filters(
    spark: SparkSession, folder: str, filters: dict[int, CuckooFilter], min_chars: int, min_documents: int
) -> None:
    rows = [(shard, held.full, held.table.tobytes(), min_chars, min_documents) for shard, held in filters.items()]
    rows.append((-1, False, b"", min_chars, min_documents))
    spark.createDataFrame(rows, FILTERS).write.parquet(f"{folder}/filters")


def drop_indexed_lines(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs``, some or all documents of an index, without the lines that other documents of it keep.

    The result is that of :func:`~rosterlens.llm.line_dedup.drop_repeated_lines`
    for the whole indexed corpus, for the rows given.
    """
    spark = docs.sparkSession
    filters, min_chars, min_documents = _read_filters(spark, folder)
    counts = spark.read.schema(COUNTS).parquet(f"{folder}/counts")
    return drop_lines(docs, counts.filter(F.col("n_documents") >= min_documents), filters, min_chars, id_col, text_col)
