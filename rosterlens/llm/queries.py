"""The corpus operators applied to whole tables of a folder.

Each function takes ``(spark, root)``, where ``root`` holds
``documents.parquet``, ``embeddings.parquet`` and the like, and returns
one row per document (or piece, or vector) with digests of the result, so
two corpora or two versions of a job can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.llm import (
    bpe,
    embeddings,
    language_model,
    lexical_search,
    line_dedup,
    near_duplicates,
    packing,
    quality,
    secrets,
    token_counts,
    token_files,
    vector_codes,
)
from rosterlens.llm.tokenization import default_tokenizer_path
from rosterlens.sources.readers import read_table

TOKEN_LIMIT = 512


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 80 % of their four-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, root, "documents"), size=4, percent=80)


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    path = default_tokenizer_path()
    ids = bpe.encode(read_table(spark, root, "documents"), path)
    return bpe.decode(ids, path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds the limit."""
    counts = token_counts.count_tokens(read_table(spark, root, "documents"), default_tokenizer_path())
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in few sequences of at most 1024 tokens."""
    return packing.pack_documents(read_table(spark, root, "documents"), default_tokenizer_path())


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """All documents written as Arrow files of token sequences, and what these hold."""
    manifest = token_files.write_sequences(read_table(spark, root, "documents"), default_tokenizer_path())
    return token_files.read_documents(manifest)


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings of the same label with a cosine of 0.93 or more."""
    return embeddings.near_duplicate_vectors(read_table(spark, root, "embeddings"), cosine=0.93)


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that recur in others, as a digest."""
    cleaned = line_dedup.drop_repeated_lines(read_table(spark, root, "documents"))
    text = F.coalesce("text", F.lit(""))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(text, 256).alias("kept_sha256"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """How many secrets every document shows, and where they and encoded ones are."""
    found = secrets.secret_spans(read_table(spark, root, "documents"))
    number = [F.regexp_count("base", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in secrets.KINDS]
    return found.select("doc_id", *number, F.sha2("base", 256).alias("base_sha256"), "spans")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """What the quality rules count in every document, and their verdict."""
    return quality.judged(read_table(spark, root, "documents")).select("row.doc_id", "*").drop("row")


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents most like each benchmark item by their terms."""
    return lexical_search.search_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is under a language model of six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return language_model.score_documents(read_table(spark, root, "documents"), held_out)


def compressed_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding as a code of four bytes, and how far off the codes are."""
    return vector_codes.compress_vectors(read_table(spark, root, "embeddings"))
