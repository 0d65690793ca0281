"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from quotaflow.session import checkpoint_dir, join_path


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for a new folder beside the session's checkpoints; nothing is created yet."""
    return join_path(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write a table that several later steps read, and return it as read back.

    Later steps neither repeat the work nor depend on the executors that did it.
    """
    spark = table.sparkSession
    path = new_folder(spark, name)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)
