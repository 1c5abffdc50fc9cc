"""Revenue per order date after each arriving order file.

A stream notes, for each file, the version that it brings of every order. No table is
replayed: an order's next version adds to one date and leaves another, and running sums
of these changes over the files give every state of the daily revenue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom.operators.datasets import ARRIVAL_COLUMNS, FILE_MODIFIED_AT, ORDERS, SOURCE_FILE, type_cells
from lakeloom.operators.ranking import global_position
from lakeloom.operators.validation import FAILED_RULES, IS_VALID, tag_rules

#: Amounts are summed as decimals, so that what an order added is taken away exactly.
AMOUNT = "decimal(28,10)"


def _note_versions(folder: str):
    def note(batch: DataFrame, epoch_id: int) -> None:
        # A repeated micro-batch writes its own folder again.
        valid = tag_rules(type_cells(batch, ORDERS), ORDERS).where(IS_VALID).drop(FAILED_RULES, IS_VALID)
        valid.select("order_id", "order_date", "total_amount", *ARRIVAL_COLUMNS).write.mode("overwrite").parquet(
            f"{folder}/versions/batch={epoch_id}"
        )
        batch.select(*ARRIVAL_COLUMNS).distinct().write.mode("overwrite").parquet(f"{folder}/arrivals/batch={epoch_id}")

    return note


def revenue_after_each(versions: DataFrame, arrivals: DataFrame) -> DataFrame:
    """``(source_file, file_modified_at, order_date, revenue, orders)`` for each arrival and date.

    ``versions`` holds valid order rows with their arrival; ``arrivals`` every arrival, also
    those without valid rows. Dates without orders have no row.
    """
    ranked = global_position(arrivals.select(*ARRIVAL_COLUMNS).distinct(), [F.col(FILE_MODIFIED_AT), F.col(SOURCE_FILE)], "place")
    count = arrivals.distinct().count()
    one = versions.groupBy("order_id", *ARRIVAL_COLUMNS).agg(F.max(F.struct("total_amount", "order_date")).alias("row"))
    by_order = Window.partitionBy("order_id").orderBy("place")
    followed = one.join(ranked, list(ARRIVAL_COLUMNS)).select("place", "row", F.lag("row").over(by_order).alias("old"))
    change = F.explode(F.array(F.struct(F.lit(1).alias("sign"), "row"), F.struct(F.lit(-1).alias("sign"), F.col("old").alias("row"))))
    changes = followed.select("place", change.alias("change")).where("change.row is not null").select(
        "place", "change.sign", "change.row.*"
    )
    exact = F.col("total_amount").try_cast(AMOUNT)
    daily = changes.groupBy("order_date", "place").agg(
        F.sum(exact * F.col("sign")).cast("decimal(38,10)").alias("amount"),
        F.sum(F.col("total_amount") * F.col("sign")).alias("rough"),
        F.sum(F.when(exact.isNull(), F.col("sign")).otherwise(0)).alias("outside"),
        F.sum("sign").alias("orders"),
    )
    by_date = Window.partitionBy("order_date").orderBy("place")
    states = daily.select(
        "order_date",
        "place",
        (F.coalesce(F.lead("place").over(by_date), F.lit(count + 1)) - 1).alias("until"),
        *[F.sum(c).over(by_date).alias(c) for c in ("amount", "rough", "outside", "orders")],
    )
    revenue = F.when(F.col("outside") == 0, F.coalesce(F.col("amount").cast("double"), F.lit(0.0))).otherwise(F.col("rough"))
    lasting = states.where("orders > 0").select(
        "order_date", revenue.alias("revenue"), "orders", F.explode(F.sequence("place", "until")).alias("place")
    )
    return lasting.join(ranked, "place").select(*ARRIVAL_COLUMNS, "order_date", "revenue", "orders")


def revenue_by_arrival(spark: SparkSession, orders: DataFrame, folder: str) -> DataFrame:
    """Drain a stream of raw order rows and return the revenue after each of its files.

    Progress and versions are kept in ``folder``: called again, this reads only what is new.
    """
    query = orders.writeStream.foreachBatch(_note_versions(folder)).option("checkpointLocation", f"{folder}/checkpoint")
    query.trigger(availableNow=True).start().awaitTermination()
    return revenue_after_each(spark.read.parquet(f"{folder}/versions"), spark.read.parquet(f"{folder}/arrivals").drop("batch"))
