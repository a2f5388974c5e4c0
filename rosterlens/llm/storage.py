"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from rosterlens.sources.tables import shared_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder path of its own for this run, below ``spark.checkpoint.dir``."""
    return f"{shared_dir(spark)}/rosterlens-llm/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder as Parquet and read back.

    This cuts the lineage: a lost executor costs later steps nothing but the
    tasks it was running.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
