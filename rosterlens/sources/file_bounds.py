"""Extrema of a growing table, kept for each of its files.

The extrema of all rows are those of the files' extrema, so a table that gains a file
costs one scan of that file. A changed file, by size or modification time, counts as
new, and what was kept of files that are gone is left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.operators.features import column_bounds
from rosterlens.sources import tables

FILE = "_file"


def _path_only(uri: str) -> Column:
    """A file's decoded path without scheme and host."""
    return F.regexp_replace(F.url_decode(F.replace(F.col(uri), F.lit("+"), F.lit("%2B"))), "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")


def bounds_of_files(
    spark: SparkSession,
    path: str,
    schema,
    columns: Sequence[str],
    table_dir: str,
    prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """One row with ``<c>_min`` and ``<c>_max`` of every column over the Parquet files at ``path``.

    ``prepare`` may compute columns and drop rows, one by one; it has to keep the column
    ``_file``. What was found is added to the table in ``table_dir``.
    """
    files = {file: stamp for file, stamp in tables.input_files(spark, path).items() if not file.rpartition("/")[2].startswith(("_", "."))}
    jvm = spark.sparkContext._jvm
    keys = {f"{jvm.org.apache.hadoop.fs.Path(file).toUri().getPath()}:{stamp}": file for file, stamp in files.items()}
    kept = tables.committed_versions(spark, table_dir)
    known = {row[0] for row in spark.read.parquet(*kept.values()).select(FILE).collect()} if kept else set()
    new = sorted(keys.keys() - known)
    if new:
        stamped = spark.createDataFrame([(key.rsplit(":", 2)[0], key) for key in new], f"path string, `{FILE}` string")

        def scan() -> DataFrame:
            rows = spark.read.schema(schema).parquet(*[keys[key] for key in new])
            rows = prepare(rows.select("*", F.col("_metadata.file_path").alias(FILE)))
            found = column_bounds(rows, columns, by=FILE)
            # A file without rows is kept too, so that it isn't read again.
            return stamped.join(found.withColumn("path", _path_only(FILE)).drop(FILE), "path", "left").drop("path")

        tables.commit_table(spark, scan, table_dir, hashlib.sha1("\n".join(new).encode()).hexdigest()[:16])
        kept = tables.committed_versions(spark, table_dir)
    if not kept:
        empty = prepare(spark.createDataFrame([], schema).withColumn(FILE, F.lit("")))
        return column_bounds(empty, columns)
    present = spark.createDataFrame([(key,) for key in keys], f"`{FILE}` string") if keys else None
    stored = spark.read.parquet(*kept.values())
    stored = stored.join(present, FILE, "left_semi") if present else stored.limit(0)
    return stored.agg(*[edge(f"{c}_{name}").alias(f"{c}_{name}") for c in columns for name, edge in (("min", F.min), ("max", F.max))])
