"""Running sums in a global order, without sending a group to one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.session import ensure_checkpoint_dir


def total_before(rows: DataFrame, group: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add `name`: the sum of `value` over the rows of the same group that come earlier in `order`.

    Rows are range-sorted by group and order, so that a large group lies in
    many partitions. Each partition sums its own rows; the sums of the
    partitions before it are added from a table with a row per partition and
    group in it. Ties in `order` are broken arbitrarily, but once.
    `group` must not be null.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range partitioning reads its input twice, first for a sample. The second
    # checkpoint fixes the bounds for both uses below.
    ranged = (rows.checkpoint().repartitionByRange(parts, group, *order)
              .withColumn("_part", F.spark_partition_id()).checkpoint())
    sums = ranged.groupBy(group, "_part").agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(group, "_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_part", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0)))
            .join(offsets, ["_part", group])
            .withColumn(name, F.col("_offset") + F.col("_within"))
            .drop("_part", "_offset", "_within"))
