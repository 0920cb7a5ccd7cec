"""Consecutive row numbers in a global order without a single-task window.

A window with no PARTITION BY sends every row to one task. Instead the rows
are range-partitioned on the order, sorted within partitions, and
checkpointed so partition membership is fixed; each row's number is the
count of rows in earlier partitions plus its position in its own partition.
Only one row per partition is aggregated to compute those offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.session import ensure_checkpoint_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def number_rows(df: DataFrame, order: list[str], id_column: str, first: Column | int = 1,
                partitions: int | None = None) -> DataFrame:
    """Add `id_column` = first, first + 1, ... following `order` (ascending).

    `order` must be a total order over the rows. `first` may be a literal or
    a one-value Column expression such as a previous maximum plus one.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.repartitionByRange(n, *order)
               .sortWithinPartitions(*order)
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_pos", F.monotonically_increasing_id()
                           - F.shiftleft(F.col("_part").cast("bigint"), _POSITION_BITS)))
    # Fix partition membership and positions before they are read twice.
    staged = ordered.checkpoint(eager=True)
    sizes = staged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    # One row per partition: the side is bounded by the partition count.
    numbered = staged.join(F.broadcast(offsets), "_part")
    start = first if isinstance(first, Column) else F.lit(first)
    return (numbered.withColumn(id_column, (start + F.col("_offset") + F.col("_pos")).cast("int"))
            .drop("_part", "_pos", "_offset"))
