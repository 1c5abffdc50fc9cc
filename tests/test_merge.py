"""Two batches into a partitioned table: moves, emptied and NULL partitions, replays."""

import datetime as dt
import os

from pyspark.sql import functions as F

from lakeloom.operators import tables
from lakeloom.operators.datasets import ORDERS
from lakeloom.plans.loading import curated_table, load_dataset
from lakeloom.plans.reports import daily_revenue
from lakeloom.workspace import LakeLayout, RunInfo

COLS = "order_id string, user_id string, order_timestamp string, total_amount string, date string, source_file string"


def _raw(spark, rows, when):
    df = spark.createDataFrame(rows, COLS)
    return df.withColumn("file_modified_at", F.to_timestamp(F.lit(when)))


def test_later_batch_moves_and_empties_partitions(spark, scratch):
    lake = LakeLayout(os.path.join(scratch, "lake"), database="merge_test")
    # Made-up order rows for two batches.
    first = _raw(
        spark,
        [("1", "7", "2025-04-07 10:00:00", "10", "2025-04-07", "a"),
         ("2", "7", "2025-04-08 10:00:00", "20", "2025-04-08", "a"),
         ("3", "7", "2025-04-08 10:00:00", "30", "unknown", "a"),
         ("4", "7", "bad", "40", "2025-04-09", "a")],
        "2025-04-10 00:00:00",
    )
    r1 = load_dataset(spark, first, ORDERS, lake, RunInfo())
    assert (r1.read_rows, r1.rejected_rows, r1.table_rows_after) == (4, 1, 3)

    second = _raw(
        spark,
        [("1", "7", "2025-05-01 09:00:00", "11", "2025-05-01", "b"),   # leaves 2025-04-07 empty
         ("3", "7", "2025-05-01 09:00:00", "31", "2025-05-01", "b"),   # leaves the NULL partition empty
         ("5", "7", "2025-05-01 09:00:00", "50", "2025-05-01", "b"),
         ("2", "7", "bad", "-1", "2025-05-01", "b")],                  # invalid: never replaces
        "2025-05-20 00:00:00",
    )
    r2 = load_dataset(spark, second, ORDERS, lake, RunInfo())
    assert (r2.source_keys, r2.matched_keys, r2.table_rows_after) == (3, 2, 4)
    assert set(r2.emptied) == {None, dt.date(2025, 4, 7)}

    table = {r["order_id"]: r for r in curated_table(spark, lake, "orders").collect()}
    assert set(table) == {1, 2, 3, 5}
    assert table[1]["total_amount"] == 11 and str(table[1]["order_date"]) == "2025-05-01"
    assert table[2]["total_amount"] == 20
    on_disk = spark.read.schema(
        "order_id bigint, order_date date"
    ).parquet(lake.table_path("orders")).groupBy("order_id").count()
    assert on_disk.filter("count > 1").count() == 0 and on_disk.count() == 4

    # A replay of the later batch changes nothing but the ingestion stamp.
    load_dataset(spark, second, ORDERS, lake, RunInfo())
    again = {r["order_id"]: r for r in curated_table(spark, lake, "orders").collect()}

    def strip(row):
        return {k: v for k, v in row.asDict().items() if k != "ingestion_timestamp"}

    assert {k: strip(v) for k, v in again.items()} == {k: strip(v) for k, v in table.items()}


def _order(key, day, amount="5"):
    return (key, "7", f"{day} 10:00:00", amount, day, "a")


def test_lakes_do_not_share_tables(spark, scratch):
    # Made-up order rows; the second lake is loaded while the first one's result is held.
    lakes = [LakeLayout(os.path.join(scratch, name)) for name in ("one", "two")]
    load_dataset(spark, _raw(spark, [_order("1", "2025-04-07"), _order("2", "2025-04-08")], "2025-04-10"), ORDERS, lakes[0], RunInfo())
    first = curated_table(spark, lakes[0], "orders")
    report = load_dataset(spark, _raw(spark, [_order("9", "2025-04-07")], "2025-04-10"), ORDERS, lakes[1], RunInfo())
    assert (report.matched_keys, report.table_rows_after) == (0, 1)
    assert {r["order_id"] for r in first.collect()} == {1, 2}


def test_merge_stopped_midway_is_finished_by_its_retry(spark, scratch, monkeypatch):
    # Made-up order rows; the process stops after it emptied part of the table.
    lake, run = LakeLayout(os.path.join(scratch, "lake")), RunInfo()
    load_dataset(spark, _raw(spark, [_order(k, "2025-04-07") for k in "123"], "2025-04-10"), ORDERS, lake, RunInfo())
    later = _raw(spark, [_order("3", "2025-04-07", "8"), _order("4", "2025-04-07")], "2025-05-10")
    replace = tables._replace_partitions

    def stop(spark, table, path, qualified, folder):
        tables._clear_partition(spark, qualified, table, dt.date(2025, 4, 7))
        raise InterruptedError

    monkeypatch.setattr(tables, "_replace_partitions", stop)
    try:
        load_dataset(spark, later, ORDERS, lake, run)
    except InterruptedError:
        pass
    monkeypatch.setattr(tables, "_replace_partitions", replace)
    load_dataset(spark, later, ORDERS, lake, run)
    rows = {r["order_id"]: r["total_amount"] for r in curated_table(spark, lake, "orders").collect()}
    assert rows == {1: 5, 2: 5, 3: 8, 4: 5}


def test_daily_revenue_values(spark):
    rows = [(1, "2025-04-07", 10.1), (2, "2025-04-07", 0.2), (3, "2025-04-08", 1e30), (4, "2025-04-08", 2.0), (5, None, 3.0)]
    orders = spark.createDataFrame(rows, "order_id long, day string, total_amount double").selectExpr(
        "order_id", "CAST(day AS DATE) AS order_date", "total_amount"
    )
    got = [(str(r["order_date"]), r["revenue"], r["orders"]) for r in daily_revenue(orders).collect()]
    assert got == [("2025-04-07", 10.3, 2), ("2025-04-08", 1e30, 2), ("None", 3.0, 1)]
