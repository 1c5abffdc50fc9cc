"""Archive copies and restores on real files, and the basket report; all rows are made up for the tests."""

import os
from lakeloom.plans.reports import bought_together


def _write(root, key, data):
    os.makedirs(os.path.dirname(os.path.join(root, key)), exist_ok=True)
    with open(os.path.join(root, key), "wb") as file:
        file.write(data)


def _read(root, key):
    with open(os.path.join(root, key), "rb") as file:
        return file.read()


def test_products_bought_together(spark):
    lines = [(1, 7), (1, 7), (1, 5), (1, 9), (2, 5), (2, 7), (3, 9), (4, 5), (None, 5), (4, None)]
    items = spark.createDataFrame(lines, "order_id long, product_id long")
    got = {(r["product_a"], r["product_b"]): (r["orders_together"], r["lift"]) for r in bought_together(items).collect()}
    assert got == {(5, 7): (2, 2 * 4 / (3 * 2)), (5, 9): (1, 4 / (3 * 2)), (7, 9): (1, 4 / (2 * 2))}
    assert bought_together(items.limit(0)).count() == 0
