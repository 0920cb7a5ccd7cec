"""Reading a folder of Parquet tables named `<table>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table `name` stored under `root` (a file or a folder)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def decoded_snapshots(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Decoded snapshot headers and their entities: feed_polls, feed_entities."""
    return read_table(spark, root, "feed_polls"), read_table(spark, root, "feed_entities")
