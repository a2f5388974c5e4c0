"""Committed output tables in the cluster's shared folder.

Jobs write their results as parquet tables under the folder named by the
session setting ``spark.checkpoint.dir``, which every executor can reach.
A table lives in ``<table_dir>/<version>/<attempt>/``:

* ``version`` names what the table was computed from (a fingerprint of the
  input files and the job's parameters, or a stream batch id), so a rerun
  on the same input finds the finished table and skips the work;
* every write goes to a fresh ``attempt`` folder and Spark marks it with
  ``_SUCCESS`` only once the whole job has committed, so a stopped run
  leaves an unmarked attempt that readers ignore and a restart writes a
  new one. Nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable
from functools import lru_cache
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

import rosterlens

SUCCESS_MARKER = "_SUCCESS"


@lru_cache(maxsize=1)
def code_digest() -> str:
    """A short digest of the package's source: results of other code are never reused."""

    def sources(folder) -> list[bytes]:
        found = []
        for entry in sorted(folder.iterdir(), key=lambda entry: entry.name):
            if entry.is_dir():
                found += sources(entry)
            elif entry.name.endswith(".py"):
                found += [entry.name.encode(), entry.read_bytes()]
        return found

    return hashlib.sha1(b"\x00".join(sources(resources.files(rosterlens)))).hexdigest()[:12]


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Falls back to the folder given to ``SparkContext.setCheckpointDir`` (Spark
    keeps its checkpoints in a subfolder of it). Raises when the session
    names neither: results and lineage cuts must go to storage that survives
    the loss of any one machine.
    """
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir") or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if not conf:
        ckpt = spark.sparkContext.getCheckpointDir()
        if ckpt:
            conf = ckpt.rstrip("/").rsplit("/", 1)[0]
    if not conf:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every executor can reach"
        )
    return conf.rstrip("/")


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """Folder for the outputs of ``job`` over the given input locations.

    The digest of the code is part of the key, so a changed library starts its
    own folder (and its own stream checkpoints).
    """
    key = hashlib.sha1("\x00".join((*inputs, code_digest())).encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/rosterlens/{job}/{key}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def input_files(spark: SparkSession, path: str) -> dict[str, str]:
    """Every file at or below ``path`` and its size and modification time."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return {}
    found, files = {}, fs.listFiles(hpath, True)
    while files.hasNext():
        status = files.next()
        found[status.getPath().toString()] = f"{status.getLen()}:{status.getModificationTime()}"
    return found


def fingerprint(spark: SparkSession, paths: list[str], *params: object) -> str:
    """A short digest of the input files (name, size, modification time) and parameters.

    Two runs get the same fingerprint exactly when they read the same files
    with the same settings and the same code, so a finished output can be
    reused.
    """
    parts: list[str] = []
    for path in paths:
        files = input_files(spark, path)
        parts += [f"{file}:{stamp}" for file, stamp in files.items()] or [f"{path}:missing"]
    parts.extend(repr(p) for p in (*params, code_digest()))
    return hashlib.sha1("\n".join(sorted(parts)).encode("utf-8")).hexdigest()[:16]


def committed_attempt(spark: SparkSession, table_dir: str, version: str) -> str | None:
    """Path of a finished attempt of ``version``, or None."""
    fs, _ = _fs(spark, table_dir)
    jvm = spark.sparkContext._jvm
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{table_dir}/{version}/*/{SUCCESS_MARKER}"))
    if not found:
        return None
    return sorted(s.getPath().getParent().toString() for s in found)[0]


def committed_versions(spark: SparkSession, table_dir: str) -> dict[str, str]:
    """``{version: attempt path}`` of every finished version (one attempt each)."""
    fs, hpath = _fs(spark, table_dir)
    if not fs.exists(hpath):
        return {}
    jvm = spark.sparkContext._jvm
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{table_dir}/*/*/{SUCCESS_MARKER}")) or []
    out: dict[str, str] = {}
    for st in sorted(found, key=lambda s: s.getPath().toString()):
        attempt = st.getPath().getParent()
        out.setdefault(attempt.getParent().getName(), attempt.toString())
    return out


def latest_version(spark: SparkSession, table_dir: str) -> tuple[str, str] | None:
    """(version, attempt path) of the greatest finished version, or None."""
    fs, hpath = _fs(spark, table_dir)
    if not fs.exists(hpath):
        return None
    jvm = spark.sparkContext._jvm
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{table_dir}/*/*/{SUCCESS_MARKER}"))
    if not found:
        return None
    best = max((s.getPath().getParent().getParent().getName(), s.getPath().getParent().toString()) for s in found)
    return best


def write_version(df: DataFrame, table_dir: str, version: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new attempt of ``version`` and return its path."""
    path = f"{table_dir}/{version}/{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def commit_table(
    spark: SparkSession,
    build: Callable[[], DataFrame],
    table_dir: str,
    version: str,
    partition_by: list[str] | None = None,
) -> tuple[DataFrame, bool]:
    """Ensure ``version`` of the table exists, building and writing it only if it does not.

    ``build`` is called only when no finished attempt exists, so a rerun
    spends nothing on outputs an earlier run completed. Returns the
    committed table read back from storage (which also cuts its lineage)
    and whether an earlier run's output was reused.
    """
    done = committed_attempt(spark, table_dir, version)
    reused = done is not None
    if done is None:
        done = write_version(build(), table_dir, version, partition_by)
    return spark.read.parquet(done), reused


def read_latest(spark: SparkSession, table_dir: str, schema=None) -> DataFrame | None:
    """The greatest finished version of a table, or None when it has none."""
    found = latest_version(spark, table_dir)
    if found is None:
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(found[1])
