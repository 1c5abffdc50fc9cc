"""A 1-based position of every row in a total order, computed without one big task.

The rows are range-partitioned and sorted; each row's position is its index
within its partition plus the number of rows in earlier partitions. Only the
per-partition counts (one row per partition) meet in a single place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name``: 1 for the first row in ``order``, n for the last.

    ``order`` must be a total order (no ties) for the result to be unique. Needs a
    checkpoint folder.
    """
    ordered = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        # Stored, not cached: a later call over the same, grown files must not find these rows.
        .checkpoint()
    )
    # monotonically_increasing_id puts the partition index in the upper 31 bits
    # and the row's index within the partition in the lower 33.
    within = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a window over all of them stays small.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    out = ordered.join(F.broadcast(offsets), on="_part").withColumn(name, within + F.col("_offset") + 1)
    return out.drop("_part", "_mono", "_offset")
