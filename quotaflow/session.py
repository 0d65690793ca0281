"""Spark session set-up and the shared folders jobs write to."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

# Settings every quotaflow session wants. Adaptive execution re-plans joins
# from runtime sizes (broadcasting only what turned out small, splitting
# skewed partitions) and coalesces small shuffle partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

STORE_CONF_KEY = "spark.quotaflow.store.dir"

# Shuffle sizing for large inputs: aim for about this much shuffled data per
# reduce task, so a task's share fits in executor memory and spills rarely.
TARGET_SHUFFLE_PARTITION_BYTES = 256 * 1024 * 1024


def scale_conf(input_bytes: int, total_cores: int) -> dict[str, str]:
    """Settings sized to the data a job reads, for ``build_session(conf=...)``.

    Shuffle partitions start at input size / 256 MiB (at least three waves of
    tasks), and adaptive execution coalesces them towards the same advisory
    size when a stage turns out smaller. Scan splits stay at 256 MiB. Skewed
    partitions five times the median and above 1 GiB are split.
    """
    wanted = -(-int(input_bytes) // TARGET_SHUFFLE_PARTITION_BYTES)
    partitions = max(3 * total_cores, wanted)
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_SHUFFLE_PARTITION_BYTES),
        "spark.sql.files.maxPartitionBytes": str(TARGET_SHUFFLE_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(1024 * 1024 * 1024),
    }


def build_session(
    app_name: str = "quotaflow",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the library relies on.

    On a cluster leave ``master`` unset so the launcher decides. Timestamps
    in the data carry no time zone, so the session runs in UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, as the cluster names it.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only
    a local session without one gets a fresh private folder; on a cluster a
    missing setting is an error, since a machine-local folder would not be
    visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="quotaflow-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def store_dir(spark: SparkSession, data_dir: str) -> str:
    """Folder where refresh jobs keep the tables of a data folder when no path is given.

    Each data folder has a store of its own below a common one.
    ``spark.quotaflow.store.dir`` wins; otherwise a ``quotaflow-store`` folder
    beside the checkpoints, which is shared storage on a cluster.
    """
    base = spark.conf.get(STORE_CONF_KEY, None)
    if not base:
        checkpoints = checkpoint_dir(spark).rstrip("/")
        parent = checkpoints.rsplit("/", 1)[0] if "/" in checkpoints else checkpoints
        base = f"{parent}/quotaflow-store"
    return join_path(base, hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12])


def join_path(base: str, *parts: str) -> str:
    """Join folder parts with '/', keeping URI schemes intact."""
    out = base.rstrip("/")
    for part in parts:
        out = f"{out}/{part.strip('/')}"
    return out
