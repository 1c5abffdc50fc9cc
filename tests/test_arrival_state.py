import datetime as dt
import random

from lakeloom.operators.datasets import PRODUCTS
from lakeloom.plans import arrival_state
from lakeloom.workspace import LakeLayout

ROW = "product_id long, source_file string, file_modified_at timestamp"


def _day(n):
    return dt.datetime(2025, 1, 1) + dt.timedelta(days=n)


def test_folded_notes_hold_the_latest_arrival_of_each_key(spark, scratch, monkeypatch):
    monkeypatch.setattr(arrival_state, "NOTES", 3)
    lake, chance, latest = LakeLayout(f"{scratch}/lake"), random.Random(4), {}
    for load in range(8):
        rows = [(key, chance.choice("ab"), _day(chance.randrange(9))) for key in chance.sample(range(40), 12)]
        arrival_state.note_arrivals(spark, lake, PRODUCTS, spark.createDataFrame(rows, ROW), f"load-{load}")
        for key, file, day in rows:
            latest[key] = max(latest.get(key, (day, file)), (day, file))
    known = arrival_state.known_arrivals(spark, lake, PRODUCTS)
    assert sorted(map(tuple, known.collect())) == [(key, *latest[key]) for key in sorted(latest)]
    notes = arrival_state._children(f"{arrival_state._generation(lake, 'products')}/notes")
    assert sorted(notes) == ["load-6", "load-7"]


def test_a_load_reads_only_the_buckets_of_its_keys(spark, scratch):
    lake = LakeLayout(f"{scratch}/lake")
    rows = spark.range(2000).selectExpr("id as product_id", "'a' as source_file", "timestamp'2025-01-01' as file_modified_at")
    arrival_state.replace_arrivals(lake, PRODUCTS, rows)
    known = arrival_state.known_arrivals(spark, lake, PRODUCTS, of=rows.where("product_id in (5, 6)"))
    found = {row["product_id"] for row in known.collect()}
    assert {5, 6} <= found
    assert len(found) < 100
