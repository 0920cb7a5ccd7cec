"""Spark session defaults and the shared working folder of a job."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every headway job relies on. Time zone is pinned so that any
# instant shown to users is UTC; the engine itself converts epochs without
# consulting the session zone.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "headway", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with headway's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs keep intermediate tables, stream checkpoints and lineage cuts there,
    so the folder must be visible to every executor (HDFS, object store or a
    shared mount). It is read from the session and never invented here.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        # SparkContext appends a per-application subfolder; keep its parent so
        # that runs of several applications share one layout.
        return root.rsplit("/", 1)[0]
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    sc.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make Dataset.checkpoint() usable: register the configured folder."""
    if not spark.sparkContext.getCheckpointDir():
        checkpoint_root(spark)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern, on any file system that Spark reaches."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().toString() for status in found or []]


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/headway/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def nested_rows_singly(spark: SparkSession) -> Iterator[None]:
    """Plan reads of nested Parquet columns row by row, also those of a stream started meanwhile.

    By default thousands of rows are read at once, which for whole snapshots
    takes more memory than an executor has. Flat tables are read as ever.
    """
    key = "spark.sql.parquet.enableNestedColumnVectorizedReader"
    previous = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        spark.conf.set(key, previous)
