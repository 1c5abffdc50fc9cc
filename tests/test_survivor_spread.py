"""Held rows dealt out by key before the last one of each key is found."""

import datetime as dt

from pyspark.sql import functions as F

from lakeloom.operators import survivors


def _rows(spark):
    """Ten rows of each key, and 1,000 of key 7; the file of a row tells its place."""
    rows = spark.range(2000).select(
        F.when(F.col("id") < 1000, F.lit(7)).otherwise(F.col("id") % 100).alias("k"),
        F.col("id").alias("v"),
        F.format_string("f%04d", F.col("id")).alias("source_file"),
        F.lit(dt.datetime(2025, 3, 1)).alias("file_modified_at"),
    )
    return rows.union(spark.range(1).select(F.lit(None), F.lit(1), F.lit("f"), F.lit(dt.datetime(2025, 3, 1))))


def test_large_keys_are_found_and_lose_no_row(spark, monkeypatch):
    monkeypatch.setattr(survivors, "ROWS_PER_TASK", 500)
    monkeypatch.setattr(survivors, "_LOOK_AT", 1)
    rows = _rows(spark)
    spread = survivors.spread_of(rows, "k")
    assert spread == survivors.Spread(tasks=5, large_keys=(7,))
    found = survivors.latest_per_key(rows, "k", ["k", "v"], spread).collect()
    assert sorted(map(tuple, found)) == [(k, 1900 + k) for k in range(100)]


def test_dealt_rows_are_not_sorted_before_they_are_sent(spark):
    found = survivors.latest_per_key(_rows(spark), "k", ["k", "v"], survivors.Spread(tasks=3))
    plan = found._jdf.queryExecution().executedPlan().toString()
    sent = plan.rindex("Exchange hashpartitioning")
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Sort" in plan[:sent] and "Sort" not in plan[sent:]
    assert len(found.collect()) == 100
