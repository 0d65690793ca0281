"""Writers for stored tables and exports.

A stored table is a folder of runs. Each refresh writes a run of its own, which
counts once it is complete, so a stopped refresh leaves the table as it was and
frames read earlier keep their files. Old runs stay until someone who knows
that nobody reads them any more removes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.session import join_path


def _new_run(path: str) -> str:
    return join_path(path, f"run-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")


def overwrite_table(
    df: DataFrame, path: str, partition_by: list[str] | None = None, types: dict[str, str] | None = None
) -> str:
    """Write ``df`` as the new content of the table at ``path``; returns the run's folder.

    ``types`` casts columns to declared types first. Before a partitioned write
    the rows are rebalanced on the partition columns (the ``rebalance`` hint),
    so adaptive execution writes files near its advisory size: a small month
    does not become one file per task, and a large month is split over several
    tasks instead of landing in one.
    """
    if types:
        df = df.select(*[df[c].cast(types[c]).alias(c) if c in types else df[c] for c in df.columns])
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    run = _new_run(path)
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(run)
    return run


def current_run(spark: SparkSession, path: str) -> str:
    """The folder of the newest complete run of the table at ``path``."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(join_path(path, "run-*", "_SUCCESS"))
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    runs = sorted(str(status.getPath().getParent()) for status in found or [])
    if not runs:
        raise FileNotFoundError(f"no complete table at {path}")
    return runs[-1]


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """The table that the last complete refresh left at ``path``."""
    return spark.read.parquet(current_run(spark, path))


def table_location(store: str, name: str) -> str:
    return join_path(store, name)


def overwrite_tables(df: DataFrame, path: str, names: list[str], partition_by: list[str] | None = None) -> list[DataFrame]:
    """Replace several tables in one pass: each row goes to the one that its column ``table`` names.

    The input is read once for all of them. Returns the named tables as stored,
    those without rows too.
    """
    run = overwrite_table(df, path, ["table", *(partition_by or [])])
    stored = df.sparkSession.read.schema(df.schema).parquet(run)
    return [stored.where(F.col("table") == name).drop("table") for name in names]


def overwrite_bucketed(df: DataFrame, path: str, name: str, keys: list[str], buckets: int) -> DataFrame:
    """Replace the catalogue table ``name`` by ``df``, stored at ``path`` in sorted buckets of its keys.

    Tables with as many buckets of the same keys join on these without a
    shuffle. The name is a view of the newest run, so it never lacks a table and
    frames read earlier keep theirs. Returns the new table.
    """
    spark = df.sparkSession
    run = _new_run(path)
    table = f"{name}_{run.rsplit('run-', 1)[1].replace('-', '_')}"
    # Rows of a bucket come from one task, so each bucket is one file.
    df.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*keys).option("path", run).saveAsTable(table)
    spark.sql(f"create or replace view {name} as select * from {table}")
    return spark.table(table)


#: How delimited files are written and read, so that text comes back exactly: null as nothing, '' as "".
DELIMITED = {"quote": '"', "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def csv_export(df: DataFrame, path: str, sep: str = "|") -> str:
    """Delimited export with a header row (bar-delimited by default); returns the run's folder."""
    run = _new_run(path)
    df.write.options(**DELIMITED).option("header", True).option("sep", sep).csv(run)
    return run
