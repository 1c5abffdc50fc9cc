"""Every version of each product, with the time in which it was valid.

The curated products table holds what is true now. This table beside it keeps what was true
before, so that a past sale can be reported under the department and name of its day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom.operators import tables
from lakeloom.operators.datasets import FILE_MODIFIED_AT, PRODUCTS, SOURCE_FILE
from lakeloom.plans.loading import prepare_batch
from lakeloom.workspace import LakeLayout

#: Products are spread over this many partitions; an update rewrites those that it touches.
BUCKETS = 64
VERSIONS = tables.TableDef(
    name="product_versions",
    ddl=f"{PRODUCTS.ddl}, valid_from timestamp, valid_to timestamp, bucket int",
    key=("product_id", "valid_from"),
    partition="bucket",
)
_KEY = PRODUCTS.key
_VALUES = [c for c in PRODUCTS.column_names if c != _KEY]


def _changes(states: DataFrame) -> DataFrame:
    """Versions from the ``states`` of products at some times: equal neighbours are one version."""
    by_time = Window.partitionBy(_KEY).orderBy("valid_from")
    values = F.struct(*_VALUES)
    before = F.lag(values).over(by_time)
    changed = states.withColumn("_new", before.isNull() | ~values.eqNullSafe(before)).where("_new").drop("_new")
    return changed.withColumns(
        {"valid_to": F.lead("valid_from").over(by_time), "bucket": F.pmod(F.hash(_KEY), F.lit(BUCKETS))}
    ).select(*VERSIONS.columns)


def product_states(raw: DataFrame) -> DataFrame:
    """Each product as it stands after all files of one instant, for every instant that sends it."""
    rows = prepare_batch(raw, PRODUCTS).accepted
    last = F.max(F.struct(SOURCE_FILE, *PRODUCTS.column_names)).alias("_last")
    states = rows.groupBy(_KEY, FILE_MODIFIED_AT).agg(last)
    return states.select(*[F.col("_last")[c].alias(c) for c in PRODUCTS.column_names], F.col(FILE_MODIFIED_AT).alias("valid_from"))


def update_versions(spark: SparkSession, lake: LakeLayout, raw: DataFrame, batch_id: str) -> DataFrame:
    """Add the product rows of a batch to the table of versions; return the table.

    Builds and registers the table if there is none. Only products in the batch are worked
    on. Batches must come in the order of their files; the same batch again changes nothing.
    """
    path, qualified = lake.table_path(VERSIONS.name), lake.qualified(VERSIONS.name)
    staging = lake.staging_path(VERSIONS.name, batch_id)
    if not tables.table_exists(spark, qualified, path):
        tables.create_table(spark, _changes(product_states(raw)), VERSIONS, path, qualified, staging)
    else:
        states = tables.finished_step(spark, f"{staging}/states", lambda: product_states(raw))
        sent = states.select(_KEY).distinct()
        known = tables.finished_step(spark, f"{staging}/known", lambda: spark.table(qualified).join(sent, _KEY, "left_semi"))
        # A version that this batch has begun before is replaced by the batch's own row.
        older = known.select(*states.columns).join(states, list(VERSIONS.keys), "left_anti")
        tables.upsert(
            spark, _changes(older.unionByName(states)), VERSIONS, path, qualified, staging, removed=known.select(*VERSIONS.keys)
        )
    return spark.table(qualified).drop("bucket")


def lines_per_version(versions: DataFrame, items: DataFrame) -> DataFrame:
    """``versions`` with ``lines``: the order lines that were sold under each.

    Lines older than a product's first version count under it. Lines are counted by product
    and time before they meet the versions, so a best-seller sends no line twice.
    """
    sold = items.groupBy(_KEY, "order_ts").agg(F.count(F.lit(1)).alias("_sold"))
    first = F.min("valid_from").over(Window.partitionBy(_KEY)) == F.col("valid_from")
    spans = versions.select(_KEY, "valid_from", "valid_to", first.alias("_first"))
    within = (F.col("_first") | (F.col("order_ts") >= F.col("valid_from"))) & (
        F.col("valid_to").isNull() | (F.col("order_ts") < F.col("valid_to"))
    )
    counts = sold.join(spans, _KEY).where(within).groupBy(*VERSIONS.keys).agg(F.sum("_sold").alias("lines"))
    return versions.join(counts, list(VERSIONS.keys), "left").select(*versions.columns, F.coalesce("lines", F.lit(0)).alias("lines"))
