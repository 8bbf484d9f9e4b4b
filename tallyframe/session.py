"""Session settings and the shared folders jobs write to."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for any date shown to users, adaptive
# execution for runtime re-planning of joins, partition sizes and skewed keys.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Let Spark delete checkpoint files of results nothing refers to any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state (running counts, open days, latest ratings) in RocksDB,
    # off the JVM heap, so state larger than memory does not fail the stream.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "tallyframe",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect.

    On a cluster, leave ``master`` unset and pass ``spark.checkpoint.dir`` (a shared
    folder) through the submit configuration.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if master:
        builder = builder.master(master)
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a local one only in local mode.

    A cluster must name a shared folder in ``spark.checkpoint.dir``; local runs
    without it get a fresh folder under the system temporary directory.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        base = tempfile.mkdtemp(prefix="tallyframe-")
        spark.conf.set("spark.checkpoint.dir", base)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base


def shared_folder(spark: SparkSession, *parts: str) -> str:
    """A folder below the shared checkpoint location, for outputs and stream state."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return "/".join([base, "tallyframe", *parts])


def source_tag(path: str) -> str:
    """Short stable tag of an input location, so state of different inputs never mixes."""
    location = path if "://" in path else os.path.abspath(path)
    return hashlib.sha1(location.encode("utf-8")).hexdigest()[:12]


def checkpointed(df):
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    This cuts the lineage (a lost executor recomputes nothing before this point)
    and lets later steps read one consistent copy. Partitioning and row order
    of the result are kept.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
