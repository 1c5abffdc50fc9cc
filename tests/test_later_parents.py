"""Lines that come before their parents, and the purchase history that follows the lines."""

import datetime as dt
import os

from pyspark.sql import functions as F

from lakeloom.operators import rejects
from lakeloom.operators.datasets import ORDER_ITEMS
from lakeloom.plans import history, recovery
from lakeloom.plans.loading import curated_table, load_all
from lakeloom.workspace import LakeLayout, RunInfo

SCHEMAS = {
    "products": "product_id string, department_id string, department string, product_name string",
    "orders": "order_id string, user_id string, order_timestamp string, total_amount string, date string",
    "order_items": "id string, order_id string, user_id string, product_id string, order_timestamp string, date string",
}
DAY = "2025-04-07"


def _raws(spark, arrivals):
    """``arrivals``: (dataset, day of the file, rows). All rows are made up."""
    parts = {name: spark.createDataFrame([], f"{ddl}, source_file string, file_modified_at timestamp") for name, ddl in SCHEMAS.items()}
    for name, day, rows in arrivals:
        arrival = {"source_file": F.lit(f"{name}-{day}"), "file_modified_at": F.lit(dt.datetime(2025, 5, day, 1, 2, 3, 456789))}
        parts[name] = parts[name].union(spark.createDataFrame(rows, SCHEMAS[name]).withColumns(arrival))
    return parts


def _item(key, order, product, user="7", day=DAY):
    return (key, order, user, product, f"{day} 10:00:00", day)


FIRST = [
    ("products", 1, [("1", "1", "Home", "Mug")]),
    ("orders", 1, [(o, "7", f"{DAY} 10:00:00", "5", DAY) for o in ("10", "11")]),
    ("order_items", 1, [_item("100", "10", "1"), _item("101", "10", "2"), _item("102", "99", "1"), _item("105", "10", "1", day="bad")]),
    ("order_items", 2, [_item("103", "11", "2"), _item("104", "11", "1"), _item("104", "11", "1")]),
]
LATER = [
    ("products", 3, [("2", "1", "Home", "Cup")]),
    # 103 has come again under another product: its quarantined line is older and must not win.
    ("order_items", 4, [_item("103", "11", "1"), _item("104", "11", "2", user="8")]),
]


def _rows(df):
    return sorted(tuple(r) for r in df.drop("ingestion_timestamp").collect())


def test_late_parents_give_the_tables_of_one_load(spark, scratch):
    lake, whole = (LakeLayout(os.path.join(scratch, name)) for name in ("lake", "whole"))
    for part in (FIRST, LATER):
        load_all(spark, _raws(spark, part), lake, RunInfo(), keep_arrivals=True)
    got = dict(recovery.recover_items(spark, lake, RunInfo()).collect())
    assert got == {101: "recovered", 102: "orphaned", 103: "present"}
    load_all(spark, _raws(spark, FIRST + LATER), whole, RunInfo())
    assert _rows(curated_table(spark, lake, "order_items")) == _rows(curated_table(spark, whole, "order_items"))
    again = dict(recovery.recover_items(spark, lake, RunInfo()).collect())
    assert again == {101: "present", 102: "orphaned", 103: "present"}
    assert _rows(curated_table(spark, lake, "order_items")) == _rows(curated_table(spark, whole, "order_items"))

    run = RunInfo()
    kept = rejects.read_rejects(spark, whole.rejects_path("order_items"), rejects.reject_ddl(list(ORDER_ITEMS.columns))).collect()
    assert sorted((r["id"], r["failed_rules"]) for r in kept) == [(102, ["missing_order"]), (105, ["order_timestamp_invalid"])]
    assert all(r["reject_reason"] == ORDER_ITEMS.reject_reason and r["rejected_at"] <= run.run_at.replace(tzinfo=None) for r in kept)


def test_history_follows_the_lines(spark, scratch):
    lake = LakeLayout(os.path.join(scratch, "lake"))
    for part in (FIRST, LATER, LATER, [("order_items", 6, [_item("103", "10", "2"), _item("100", "10", "2")])]):
        run = RunInfo()
        load_all(spark, _raws(spark, part), lake, run)
        found = history.update_history(spark, lake, run.batch_id)
        fresh = history.purchases(curated_table(spark, lake, "order_items")).drop("bucket")
        rows = _rows(found)
        assert rows == _rows(fresh) == _rows(history.update_history(spark, lake, run.batch_id))
    assert [r[:3] for r in rows] == [(7, 2, 1), (8, 2, 1)]  # customer 7 has no line of product 1 left
