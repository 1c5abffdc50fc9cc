"""Rows of large batches are kept narrow, and tables compared in one pass. All rows are made up."""

from pyspark.sql import functions as F

from lakeloom.operators import tables
from lakeloom.operators.datasets import ORDERS, TEXT_OF
from lakeloom.plans.loading import prepare_batch, table_def

_ORDER = "order_id string, user_id string, order_timestamp string, total_amount string, date string, source_file string, file_modified_at timestamp"


def _orders(spark):
    row = ("1", "2", "2025-03-01T10:00:00", "3.50", "03/01/2025", "a.xlsx")
    return spark.createDataFrame([row], _ORDER.rsplit(",", 1)[0]).withColumn("file_modified_at", F.timestamp_seconds(F.lit(0)))


def test_texts_of_instants_and_days_are_neither_held_nor_sent(spark):
    batch = prepare_batch(_orders(spark), ORDERS, hold=True)
    assert not set(TEXT_OF) & set(batch.held.columns)
    row = batch.tagged.first()
    assert (row["order_timestamp"], row["date"]) == ("2025-03-01 10:00:00", "2025-03-01")
    batch.held.unpersist()
    assert set(table_def(ORDERS).made) == set(TEXT_OF)


def test_same_rows_counts_copies(spark):
    one = spark.createDataFrame([(1, None), (1, None), (2, "b")], "k int, v string")
    assert tables.same_rows(one, one.select("v", "k"))
    assert not tables.same_rows(one, one.distinct())
    assert not tables.same_rows(one.distinct(), one)
