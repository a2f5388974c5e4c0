"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents. A stopped run
loses no more than the stage it was in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.llm import line_dedup, near_duplicates, packing, quality, secrets
from rosterlens.llm.storage import written
from rosterlens.llm.tokenization import default_tokenizer_path
from rosterlens.sources.readers import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Reject documents that fail the quality rules of their language and source.

    Null and empty texts go, as they have too few words. Repeated rows are judged alike.
    """
    return quality.good_documents(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take lines that recur in three or more documents out of all but one.

    Null texts and rows without an id stay as they are.
    """
    cleaned = line_dedup.drop_repeated_lines(docs).select(*docs.columns)
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles: that with the smallest id.

    Rows are judged one by one, whatever their ids: of equal rows one stays, and
    a row isn't dropped for another text under its id. A null id counts as the
    smallest. Null texts and texts without words stay.
    """
    numbered = docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number"))
    rows = written(numbered, "numbered")
    groups = near_duplicates.near_duplicates(rows.select("number", "row.text"), size=5, percent=80, id_col="number")
    members = rows.select("number", "row.doc_id").join(groups.select("number", "component_id"), "number")
    first = members.groupBy("component_id").agg(F.min(F.struct("doc_id", "number")).alias("first"))
    return rows.join(first.select("first.number"), "number", "left_semi").select("row.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace passwords, keys and tokens, encoded ones included. Null texts stay null."""
    return secrets.redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 1024 tokens.

    A null or empty text becomes one token, the end. Repeated rows are packed each time.
    """
    return packing.pack_documents(docs, default_tokenizer_path(), keep_ids=True)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of ``root``; returns the packed pieces."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
