"""The load's key survivors against a brute-force replay of the files in order."""

import os

from pyspark.sql import functions as F

from lakeloom.operators import integrity
from lakeloom.operators.datasets import DATASETS
from lakeloom.plans import reports
from lakeloom.sources.raw import read_all_raw


def _replay(typed_rows, spec, parent_keys=None):
    """Apply arrivals one at a time in (file_modified_at, source_file) order."""
    by_arrival = {}
    for r in typed_rows:
        by_arrival.setdefault((r["file_modified_at"], r["source_file"]), []).append(r)
    table = {}
    for arrival in sorted(by_arrival):
        batch = {}
        for r in by_arrival[arrival]:
            if not r["is_valid"]:
                continue
            if parent_keys and any(r[fk] not in parent_keys[parent] for fk, parent, _ in spec.parents):
                continue
            batch.setdefault(r[spec.key], set()).add(tuple(r[c] for c in spec.column_names))
        table.update(batch)
    return table


def test_survivors_match_replay(spark, data_dir):
    raws = read_all_raw(spark, os.path.join(data_dir, "odd"))
    prepared = reports.prepare_all(raws)
    expected_keys = {}
    for name in ("products", "orders", "order_items"):
        spec = DATASETS[name]
        p = prepared[name]
        rows = p.tagged.collect()
        parents = expected_keys if spec.parents else None
        table = _replay(rows, spec, parents)
        got = {tuple(r): None for r in p.survivors.select(*spec.column_names).collect()}
        got_keys = {k[spec.column_names.index(spec.key)] for k in got}
        assert got_keys == set(table), name
        for row in got:
            key = row[spec.column_names.index(spec.key)]
            assert row in table[key], (name, key)
        expected_keys[name] = set(table)


def test_orphans_attributed_to_first_missing_parent(spark):
    # Made-up products, orders and order lines.
    products = spark.createDataFrame([("1", "1", "Home", "a"), ("2", "1", "Home", "b")],
                                     "product_id string, department_id string, department string, product_name string")
    orders = spark.createDataFrame([("10", "7", "2025-04-01 10:00:00", "5", "2025-04-01")],
                                   "order_id string, user_id string, order_timestamp string, total_amount string, date string")
    cols = "id string, order_id string, user_id string, product_id string, order_timestamp string, date string"
    items = spark.createDataFrame(
        [("100", "10", "7", "1", "2025-04-01", "2025-04-01"),   # both parents exist
         ("101", "99", "7", "1", "2025-04-01", "2025-04-01"),   # no order
         ("102", "99", "7", "9", "2025-04-01", "2025-04-01"),   # neither: product first
         ("102", "99", "7", "9", "2025-04-01", "2025-04-01")],  # identical copy, reported once
        cols,
    )
    arrival = {"source_file": F.lit("f"), "file_modified_at": F.current_timestamp()}
    raws = {"products": products.withColumns(arrival), "orders": orders.withColumns(arrival),
            "order_items": items.withColumns(arrival)}
    prepared = reports.prepare_all(raws)
    got = sorted(tuple(r) for r in reports.orphan_items(prepared["order_items"]).collect())
    assert got == [(101, 99, 1, "order"), (102, 99, 9, "product")]
    assert [r["id"] for r in prepared["order_items"].survivors.collect()] == [100]


def test_rows_stay_in_place_while_their_parents_are_looked_up(spark):
    rows = spark.createDataFrame([(1, 1, 1), (2, 9, 1), (3, 1, 9), (4, 9, 9), (5, None, 1)], "id long, product_id long, order_id long")
    keys = spark.createDataFrame([(1,), (2,)], "key long")
    found = integrity.flag_missing_parents(rows, [("product_id", keys, "missing_product"), ("order_id", keys, "missing_order")])
    rules = {r["id"]: r[integrity.MISSING_RULE] for r in found.collect()}
    assert rules == {1: None, 2: "missing_product", 3: "missing_order", 4: "missing_product", 5: "missing_product"}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan
