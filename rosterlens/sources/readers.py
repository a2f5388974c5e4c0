"""Batch and stream readers for the roster tables.

Every reader takes the folder that holds the tables (``root``) or a path as
an argument; nothing here names a fixed location. Parquet reads use the
declared schema, so column pruning and filter pushdown reach the scan and
no inference pass is spent.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterlens.sources.schemas import (
    PLAYERS_SCHEMA,
    POSITIONS_SCHEMA,
    ROSTER_UPDATES_SCHEMA,
)


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read ``<root>/<name>.parquet``, with ``schema`` when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_players(spark: SparkSession, root: str) -> DataFrame:
    """The raw roster, one row per scraped player record."""
    return read_table(spark, root, "players", PLAYERS_SCHEMA)


def read_roster_updates(spark: SparkSession, root: str) -> DataFrame:
    """Later re-scrapes of single players, in arrival order."""
    return read_table(spark, root, "roster_updates", ROSTER_UPDATES_SCHEMA)


def read_positions(spark: SparkSession, root: str) -> DataFrame:
    """Lookup of the known position codes."""
    return read_table(spark, root, "positions", POSITIONS_SCHEMA)


# What the parser puts for an absent field; a code point that is no character, so no text equals it.
ABSENT_FIELD = "\uffff"


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, **options: str) -> DataFrame:
    """Read a UTF-8 CSV file or folder with a header row.

    Without a schema the types are inferred, which costs an extra pass over
    the data; pass ``schema`` for large inputs. Text is kept exactly as
    stored (no whitespace trimming), and a quote inside a quoted field is
    doubled, as other tools write it. An empty field is null, a quoted empty one
    empty text. Extra reader options (for example
    ``nullValue``) are passed through. Set ``multiLine`` where fields hold line
    breaks; Spark then cannot split a file between tasks.
    """
    reader = (
        spark.read.option("header", "true")
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .option("nullValue", ABSENT_FIELD)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
    )
    infer = options.pop("inferSchema", "true" if schema is None else "false")
    for key, val in options.items():
        reader = reader.option(key, val)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", infer)
    return reader.csv(path)


# Roster CSV headers that do not follow the naming rule: the blank index header, and the id.
CSV_HEADER_NAMES = {"_c0": "row_index", "ID": "player_id"}


def roster_column_name(header: str) -> str:
    """Column name for a roster CSV header: ``Club Logo`` -> ``club_logo``,
    ``HeadingAccuracy`` -> ``heading_accuracy``, ``GKDiving`` -> ``gk_diving``."""
    if header in CSV_HEADER_NAMES:
        return CSV_HEADER_NAMES[header]
    name = header.strip().replace(" ", "_")
    name = re.sub(r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])", "_", name)
    return name.lower()


def read_roster_csv(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """A roster delivered as a wide CSV (headers such as ``Club Logo`` or
    ``HeadingAccuracy``), as the ``players`` table with its declared schema.

    Every field is read as text (no inference pass over the data), headers
    are named by :func:`roster_column_name`, and values are cast to the
    declared types; a malformed number becomes null rather than failing the
    job, and a column the file lacks is null.
    """
    raw = read_csv(spark, path, inferSchema="false", **options)
    by_name = {roster_column_name(h): h for h in raw.columns}
    cols = []
    for field in PLAYERS_SCHEMA.fields:
        if field.name in by_name:
            src = F.col(f"`{by_name[field.name]}`")
            col = src if isinstance(field.dataType, T.StringType) else src.try_cast(field.dataType)
        else:
            col = F.lit(None).cast(field.dataType)
        cols.append(col.alias(field.name))
    return raw.select(*cols)


def stream_table(
    spark: SparkSession,
    root: str,
    name: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read table ``name`` as a stream of parquet files appended to ``root``.

    The table may be one file, a folder of part files, or both with further
    ones beside it: files at or below ``<name>.parquet`` and
    ``<name>-*.parquet`` are picked up as they arrive. The declared schema is
    required because a stream cannot infer one.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{root.rstrip('/')}/{name}{{,-*}}.parquet")


def stream_players(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw roster as a stream of appended player files."""
    return stream_table(spark, root, "players", PLAYERS_SCHEMA, max_files_per_trigger)


def stream_roster_updates(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Roster updates as a stream of appended files."""
    return stream_table(spark, root, "roster_updates", ROSTER_UPDATES_SCHEMA, max_files_per_trigger)
