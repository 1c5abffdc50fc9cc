"""Versions of products, against a replay of their files one after another."""

import datetime as dt
import os

from pyspark.sql import functions as F

from lakeloom.plans import reports, versions
from lakeloom.plans.loading import curated_table, load_all
from lakeloom.sources.raw import read_all_raw
from lakeloom.workspace import LakeLayout, RunInfo
from tests.test_later_parents import _raws, _rows

# Made-up products: renamed, sent again unchanged, and set back to an earlier name.
BATCHES = [
    [
        ("products", 1, [("1", "1", "Home", "Mug"), ("2", "2", None, "Cup"), ("x", "1", "Home", "Pot")]),
        ("products", 2, [("1", "1", "Home", "Mug"), ("2", "2", None, "Tea cup"), ("2", "2", None, "Tea cup")]),
    ],
    [
        ("products", 5, [("1", "1", "home", "Mug"), ("2", "2", None, "Tea cup"), ("3", None, None, None)]),
        ("products", 6, [("2", "2", None, "Cup")]),
    ],
]
NAMES = [(1, "Home", "Mug", 1, 5), (1, "home", "Mug", 5, None), (2, None, "Cup", 1, 2)]
NAMES += [(2, None, "Tea cup", 2, 6), (2, None, "Cup", 6, None), (3, None, None, 5, None)]


def _day(time):
    return time and time.day


def test_each_change_begins_a_version(spark, scratch):
    lake = LakeLayout(os.path.join(scratch, "lake"))
    for number, part in enumerate(BATCHES):
        found = versions.update_versions(spark, lake, _raws(spark, part)["products"], str(number))
    # The last batch again, as a retry and under a new id.
    for batch_id in ("1", "2"):
        got = [(r[0], r["department"], r["product_name"], _day(r["valid_from"]), _day(r["valid_to"])) for r in found.collect()]
        assert sorted(got, key=repr) == sorted(NAMES, key=repr)
        found = versions.update_versions(spark, lake, _raws(spark, BATCHES[1])["products"], batch_id)
    whole = LakeLayout(os.path.join(scratch, "whole"))
    assert sorted(_rows(versions.update_versions(spark, whole, _raws(spark, sum(BATCHES, []))["products"], "0")), key=repr) == sorted(
        _rows(found), key=repr
    )


def test_lines_count_under_the_version_of_their_time(spark):
    ddl = "product_id long, valid_from timestamp, valid_to timestamp"
    first, second = dt.datetime(2025, 5, 2), dt.datetime(2025, 5, 4)
    table = spark.createDataFrame([(1, first, second), (1, second, None), (2, first, None)], ddl)
    times = [(1, dt.datetime(2025, 5, day)) for day in (1, 2, 3, 3, 4, 9)]
    items = spark.createDataFrame(times, "product_id long, order_ts timestamp")
    got = {(r["product_id"], r["valid_from"]): r["lines"] for r in versions.lines_per_version(table, items).collect()}
    assert got == {(1, first): 4, (1, second): 2, (2, first): 0}


def test_lines_and_current_versions_are_those_of_the_load(spark, data_dir, scratch):
    lake, raws = LakeLayout(os.path.join(scratch, "lake")), read_all_raw(spark, os.path.join(data_dir, "sf0.001"))
    load_all(spark, raws, lake, RunInfo())
    items = curated_table(spark, lake, "order_items")
    found = versions.lines_per_version(versions.update_versions(spark, lake, raws["products"], "0"), items).collect()
    assert sum(r["lines"] for r in found) == items.count()
    current = [(r[0], r[1], r["department"], r["product_name"]) for r in found if r["valid_to"] is None]
    products = curated_table(spark, lake, "products").drop("ingestion_timestamp").collect()
    assert sorted(current, key=repr) == sorted((tuple(r) for r in products), key=repr)


def test_customers_who_come_back(spark):
    # Made-up orders: customer 1 comes back after two months, 2 orders twice at once, 3 starts on the last of a month.
    times = [(1, "2025-03-01 00:00:00", 5.0), (1, "2025-05-31 23:59:59", 7.0), (2, "2025-03-31 23:59:59", 1.0)]
    times += [(2, "2025-03-31 23:59:59", 1.5), (3, "2025-04-30 12:00:00", 0.0), (3, "2025-05-01 00:00:00", 2.0)]
    orders = spark.createDataFrame(times, "user_id long, time string, total_amount double")
    found = reports.customer_retention(orders.withColumn("order_ts", F.to_timestamp("time"))).collect()
    march, april = dt.date(2025, 3, 1), dt.date(2025, 4, 1)
    expected = [(march, 0, 2, 1.0, 7.5), (march, 2, 1, 0.5, 7.0), (april, 0, 1, 1.0, 0.0), (april, 1, 1, 1.0, 2.0)]
    assert sorted(tuple(r) for r in found) == expected
