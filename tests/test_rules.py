import pytest
from pyspark.sql import functions as F

from lakeloom.operators.datasets import (
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    MissingColumnsError,
    require_columns,
    trim_headers,
    type_cells,
)
from lakeloom.operators.validation import tag_rules


def _valid_ids(df, key):
    rows = df.select(key, "is_valid").collect()
    return {r[0] for r in rows if r[1]}, {r[0] for r in rows if not r[1]}


def test_trimmed_headers_and_typing(spark):
    df = spark.createDataFrame(
        [("41", "17.25", " 2031-02-03 "), ("n/a", "12,5", "soon")],
        "` order_id ` string, `total_amount	` string, date string",
    )
    t = trim_headers(df)
    assert t.columns == ["order_id", "total_amount", "date"]
    typed = type_cells(t.selectExpr("*", "'8' AS user_id", "NULL AS order_timestamp"), ORDERS).collect()
    assert [(r["order_id"], r["total_amount"], str(r["order_date"])) for r in typed] == [
        (41, 17.25, "2031-02-03"), (None, None, "None")
    ]


def test_every_missing_column_is_named(spark):
    # White space around a header does not matter, its case does.
    cells = spark.createDataFrame([("7", "8", "Mug")], "` Product_ID` string, `department ` string, product_name string")
    with pytest.raises(MissingColumnsError) as found:
        type_cells(cells, PRODUCTS)
    assert str(found.value) == "products is missing required columns: ['product_id', 'department_id']"
    named = cells.toDF("product_id ", "department_id", "department").withColumn(" product_name", F.lit("Mug"))
    require_columns(named, PRODUCTS.name, PRODUCTS.required)


def _orders(spark, rows):
    # Rows passed in are made up for the tests below.
    df = spark.createDataFrame(rows, "order_id string, user_id string, order_timestamp string, total_amount string, date string")
    return tag_rules(type_cells(df, ORDERS), ORDERS)


def test_order_rules(spark):
    tagged = _orders(
        spark,
        [
            ("1", "88", "2031-02-03 18:45", "64.10", "2031-02-03"),
            (None, "88", "2031-02-03 18:45", "64.10", "2031-02-03"),
            ("3", "88", "half past six", "64.10", "2031-02-03"),
            ("4", "88", "2031-02-03 18:45", "-250", "2031-02-03"),
            ("5", "88", "2031-02-03 18:45", None, "2031-02-03"),
            ("6", "88", "2031-02-03 18:45", "0", "unknown"),
            ("7", "88", "2031-02-03 18:45", "NaN", "2031-02-03"),
        ],
    )
    rules = {r["order_id"]: r["failed_rules"] for r in tagged.collect()}
    assert rules[1] == [] and rules[6] == []
    assert rules[None] == ["order_id_null"]
    assert rules[3] == ["order_timestamp_invalid"]
    assert rules[4] == rules[5] == rules[7] == ["total_amount_invalid"]


def test_item_gap_rule_null_passes(spark):
    df = spark.createDataFrame(
        [("1", "1", "1", None, "1", "2025-04-01", "2025-04-01"),
         ("2", "1", "1", "5.0", "1", "2025-04-01", "2025-04-01"),
         ("3", "1", "1", "-1.0", "1", "2025-04-01", "2025-04-01")],
        "id string, order_id string, user_id string, days_since_prior_order string, product_id string, "
        "order_timestamp string, date string",
    )
    tagged = tag_rules(type_cells(df, ORDER_ITEMS), ORDER_ITEMS)
    valid, invalid = _valid_ids(tagged, "id")
    assert valid == {1, 2} and invalid == {3}
    assert tagged.filter(F.col("id") == 3).first()["failed_rules"] == ["days_since_prior_order_negative"]
