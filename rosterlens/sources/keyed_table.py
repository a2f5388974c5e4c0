"""Tables with one row per key that take in deliveries of changes.

Rows are dealt to buckets by a hash of their key. Each version of a table is a small
index that names, for every bucket, the folders holding its rows. Merging a delivery
reads only the buckets of the keys in it and writes only the rows of these keys, to a
folder of their own; of a key's rows, the one written last counts. :func:`compact`
writes a bucket's rows together again. A version counts once its index is committed, so
a stopped merge changes nothing, and its delivery can simply be merged again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterlens.operators import lookup, updates
from rosterlens.sources import tables

BUCKET = "_bucket"
WRITTEN = "_written"
BUCKET_ROWS = 1_000_000
LEAST_BUCKETS = 8
# A merge first compacts a table with a bucket in more folders than this.
MOST_FOLDERS = 24
# Bits of the filter that finds the rows of changed keys: 2 MB.
FILTER_BITS = 1 << 24
INDEX_SCHEMA = "buckets int, bucket int, paths array<string>"


def _versions(spark: SparkSession, table_dir: str) -> dict[str, str]:
    """``{delivery: index path}`` in the order of merging; versions are named ``<number>-<delivery>``."""
    found = tables.committed_versions(spark, f"{table_dir}/index")
    return {version.partition("-")[2]: found[version] for version in sorted(found)}


def deliveries(spark: SparkSession, table_dir: str) -> list[str]:
    """Names of all deliveries merged so far, in order; the first stands for the rows the table began with."""
    return list(_versions(spark, table_dir))


def _index(spark: SparkSession, table_dir: str) -> tuple[int, dict[int, list[str]]]:
    """The number of buckets and their :func:`bucket_folders`."""
    newest = list(_versions(spark, table_dir).values())[-1]
    rows = spark.read.schema(INDEX_SCHEMA).parquet(newest).collect()
    return rows[0].buckets, {row.bucket: row.paths for row in rows if row.paths}


def bucket_folders(spark: SparkSession, table_dir: str) -> dict[int, list[str]]:
    """Where each bucket's rows lie, in the order of writing; empty buckets are left out."""
    return _index(spark, table_dir)[1]


def _write_buckets(rows: DataFrame, table_dir: str) -> dict[int, list[str]]:
    """Write rows dealt out by their bucket to a new folder, one file per bucket."""
    spark = rows.sparkSession
    path = f"{table_dir}/rows/{uuid.uuid4().hex}"
    number = len(tables.committed_versions(spark, f"{table_dir}/index"))
    rows.withColumn(WRITTEN, F.lit(number)).write.partitionBy(BUCKET).parquet(path)
    fs, folder = tables._fs(spark, path)
    found = [status.getPath() for status in fs.listStatus(folder) if status.isDirectory()]
    return {int(part.getName().partition("=")[2]): [part.toString()] for part in found}


def _commit(spark: SparkSession, table_dir: str, delivery: str, buckets: int, folders: dict[int, list[str]]) -> None:
    version = f"{len(tables.committed_versions(spark, f'{table_dir}/index')):08d}-{delivery}"
    index = [(buckets, bucket, folders.get(bucket, [])) for bucket in range(buckets)]
    tables.commit_table(
        spark,
        lambda: spark.createDataFrame(index, INDEX_SCHEMA).coalesce(1),
        f"{table_dir}/index",
        version,
    )


def _stored(spark: SparkSession, folders: Iterable[list[str]], schema) -> DataFrame:
    """All rows in these folders, with the number of the version that wrote them."""
    paths = sorted(path for bucket in folders for path in bucket)
    schema = T.StructType([*schema, T.StructField(WRITTEN, T.IntegerType())])
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _rows_of(keys: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """The rows of ``stored`` whose key is among ``keys``.

    A small bitmap of the keys' hashes goes to the rows where they lie, so that few others
    are shuffled.
    """
    place = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    word, bit = F.shiftright(place, 6), F.pmod(place, F.lit(64)).cast("int")
    bits = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    words = lookup.bounded_broadcast(keys.groupBy(word.alias("_word")).agg(bits.alias("_bits")).checkpoint(), FILTER_BITS // 64)
    near = stored.join(words, (word == F.col("_word")) & (F.getbit("_bits", bit) == 1), "left_semi")
    return near.join(keys, key, "left_semi")


def _with_bucket(rows: DataFrame, key: str, buckets: int) -> DataFrame:
    return rows.withColumn(BUCKET, F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int"))


def create(rows: DataFrame, table_dir: str, key: str, buckets: int | None = None) -> None:
    """Begin a table with ``rows`` (one per ``key``), unless it exists.

    By default a bucket holds about ``BUCKET_ROWS`` rows.
    """
    spark = rows.sparkSession
    if not _versions(spark, table_dir):
        buckets = buckets or max(LEAST_BUCKETS, -(-rows.count() // BUCKET_ROWS))
        dealt = _with_bucket(rows, key, buckets).repartition(BUCKET)
        _commit(spark, table_dir, "start", buckets, _write_buckets(dealt, table_dir))


def read(spark: SparkSession, table_dir: str, key: str, schema) -> DataFrame:
    """The table's current rows."""
    folders = bucket_folders(spark, table_dir).values()
    stored = _stored(spark, folders, schema)
    if any(len(paths) > 1 for paths in folders):
        stored = updates.latest_per_key(stored, key, [WRITTEN])
    return stored.drop(WRITTEN)


def compact(spark: SparkSession, table_dir: str, key: str, schema) -> None:
    """Write the current rows of every bucket that lies in several folders to a single one."""
    buckets, folders = _index(spark, table_dir)
    spread = {bucket: paths for bucket, paths in folders.items() if len(paths) > 1}
    if spread:
        delivery = deliveries(spark, table_dir)[-1]
        # Dealt out by bucket, the rows of a key are together already.
        dealt = _with_bucket(_stored(spark, spread.values(), schema), key, buckets).repartition(BUCKET)
        columns = [F.max_by(name, WRITTEN).alias(name) for name in schema.names if name != key]
        current = dealt.groupBy(BUCKET, key).agg(*columns).select(*schema.names, BUCKET)
        _commit(spark, table_dir, delivery, buckets, folders | _write_buckets(current, table_dir))


def merge(
    changes: DataFrame, table_dir: str, key: str, delivery: str, schema, combine: Callable[[DataFrame, DataFrame], DataFrame]
) -> DataFrame | None:
    """Merge one delivery of changes and return the new rows of the keys in it.

    ``combine`` takes these keys' present rows and the changes, and returns the rows to
    keep, one for each key, in the columns of ``schema``. A delivery that was merged
    before changes nothing and gives None.
    """
    spark = changes.sparkSession
    if delivery in _versions(spark, table_dir):
        return None
    buckets, folders = _index(spark, table_dir)
    if max(map(len, folders.values()), default=0) > MOST_FOLDERS:
        compact(spark, table_dir, key, schema)
        buckets, folders = _index(spark, table_dir)
    # The keys are needed three times; kept aside, they cost one pass over the changes.
    keys = changes.select(key).distinct().checkpoint()
    touched = {row[0] for row in _with_bucket(keys, key, buckets).select(BUCKET).distinct().collect()}
    stored = _stored(spark, [folders[bucket] for bucket in touched & folders.keys()], schema)
    old = updates.latest_per_key(_rows_of(keys, stored, key), key, [WRITTEN]).drop(WRITTEN)
    new = _write_buckets(_with_bucket(combine(old, changes), key, buckets).repartition(BUCKET), table_dir)
    _commit(spark, table_dir, delivery, buckets, folders | {bucket: folders.get(bucket, []) + paths for bucket, paths in new.items()})
    return _stored(spark, new.values(), schema).drop(WRITTEN)
