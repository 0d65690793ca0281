"""Incremental daily roll-up of the tool-usage log with Structured Streaming.

The raw log folder is read as a file stream. Each event is parsed, dropped if
its time is unparseable, and de-duplicated by event id in checkpointed state,
so a re-delivered copy is never counted twice and a restart resumes from the
last committed micro-batch. There is deliberately no watermark: a row that
arrives late, however late, still counts in its own day.

The streaming aggregate keeps an event count per (day, tool, action, login).
Each micro-batch's updated counts are written by ``foreachBatch`` into a
folder named for the batch id, with overwrite, so a batch replayed after a
failure replaces its own output. The roll-up reads the latest count per key
and sums per (day, tool, action); distinct users are the logins with counts.

The ids live in the RocksDB state store, so they need disk rather than memory,
and a backlog is taken in micro-batches of a bounded number of files. A log file
that changes under its name starts a roll-up of its own, since its old rows
can't be taken back from the counts.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.operators.usage import USAGE_COLUMNS
from quotaflow.functions.dates import parse_mixed_timestamp
from quotaflow.functions.text import normalize_login
from quotaflow.session import join_path, store_dir
from quotaflow.sources.tables import table_path


FILES_PER_BATCH = 1000
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _stream_counts(raw: DataFrame) -> DataFrame:
    parsed = raw.select(
        "event_id", "tool", "action",
        normalize_login("login").alias("login"),
        parse_mixed_timestamp("created_at").alias("created"),
    ).filter(F.col("created").isNotNull())
    unique = parsed.dropDuplicates(["event_id"])
    return unique.groupBy(F.to_date("created").alias("day"), "tool", "action", "login").agg(
        F.count(F.lit(1)).alias("events")
    )


def _stream_location(spark: SparkSession, source: str) -> tuple[str, str | None]:
    """Folder to watch and an optional file-name filter.

    A table stored as a folder is watched as is; a table stored as one file is
    watched through its parent folder, limited to that file name.
    """
    files = spark.read.parquet(source).inputFiles()
    name = source.rstrip("/").rsplit("/", 1)[-1]
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + name):
        return source.rstrip("/").rsplit("/", 1)[0], name
    return source, None


def run_usage_stream(
    spark: SparkSession, source: str, output: str, checkpoint: str, max_files_per_trigger: int = FILES_PER_BATCH
) -> None:
    """Process every file now in ``source`` and stop (``availableNow`` trigger).

    Safe to call again: the checkpoint remembers processed files and state.
    """
    schema = spark.read.parquet(source).select(*USAGE_COLUMNS).schema
    folder, name_filter = _stream_location(spark, source)
    reader = spark.readStream.schema(schema)
    if name_filter:
        reader = reader.option("pathGlobFilter", name_filter)
    reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    counts = _stream_counts(reader.parquet(folder).select(*USAGE_COLUMNS))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            join_path(output, f"batch={batch_id}")
        )

    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def rollup_from_updates(spark: SparkSession, output: str) -> DataFrame:
    """Daily (day, tool, action) events and distinct users from the stored updates."""
    updates = spark.read.parquet(join_path(output, "batch=*"))
    key = ["day", "tool", "action", "login"]
    latest = updates.groupBy(*key).agg(F.max_by("events", "batch_id").alias("events"))
    return latest.groupBy("day", "tool", "action").agg(
        F.sum("events").cast("bigint").alias("events"),
        F.count("login").cast("bigint").alias("users"),
    )


def _log_version(spark: SparkSession, source: str) -> str:
    """A tag that changes when the log is one file and that file is replaced.

    In a log kept as a folder, new files have new names and continue the count.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(source)
    status = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path)
    state = "" if status.isDirectory() else f"{status.getLen()}-{status.getModificationTime()}"
    return hashlib.sha1(f"{source} {state}".encode()).hexdigest()[:12]


def usage_stream_rollup(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Run the usage stream over the folder's log to completion and return the roll-up."""
    source = table_path(data_dir, "tool_usage")
    base = join_path(store if store is not None else store_dir(spark, data_dir), f"usage_rollup_{_log_version(spark, source)}")
    output = join_path(base, "updates")
    run_usage_stream(spark, source, output, join_path(base, "checkpoint"))
    return rollup_from_updates(spark, output)
