"""What each customer has bought: a table kept beside the order lines.

After a merge into the order lines, only the customers and products whose lines changed
are counted again, from the lines as they stand; pairs left without lines leave the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.operators import tables
from lakeloom.operators.datasets import ORDER_ITEMS
from lakeloom.plans.loading import curated_table, table_def
from lakeloom.workspace import LakeLayout

#: Customers are spread over this many partitions; a merge rewrites those that it touches.
BUCKETS = 64
HISTORY = tables.TableDef(
    name="customer_product_history",
    ddl="user_id bigint, product_id bigint, orders bigint, first_order_ts timestamp, last_order_ts timestamp, bucket int",
    key=("user_id", "product_id"),
    partition="bucket",
)


def purchases(items: DataFrame) -> DataFrame:
    """One row per customer and product of ``items``: orders, and their first and last time."""
    counted = items.groupBy(*HISTORY.keys).agg(
        F.count_distinct("order_id").alias("orders"),
        F.min("order_ts").alias("first_order_ts"),
        F.max("order_ts").alias("last_order_ts"),
    )
    return counted.withColumn("bucket", F.pmod(F.hash("user_id"), F.lit(BUCKETS)))


def update_history(spark: SparkSession, lake: LakeLayout, batch_id: str) -> DataFrame:
    """Bring the history up to date with the order lines that a batch merged; return it.

    Builds and registers the table if there is none. Doing the same again changes nothing.
    """
    path, qualified = lake.table_path(HISTORY.name), lake.qualified(HISTORY.name)
    staging = lake.staging_path(HISTORY.name, batch_id)
    items = curated_table(spark, lake, ORDER_ITEMS.name)
    if not tables.table_exists(spark, qualified, path):
        tables.create_table(spark, purchases(items), HISTORY, path, qualified, staging)
    else:
        changed = tables.changed_groups(spark, table_def(ORDER_ITEMS), lake.staging_path(ORDER_ITEMS.name, batch_id))
        if changed is not None:
            current = purchases(items.join(changed, HISTORY.keys, "left_semi"))
            tables.upsert(spark, current, HISTORY, path, qualified, staging, removed=changed)
    return spark.table(qualified).drop("bucket")
