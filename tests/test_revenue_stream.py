"""Revenue after each file against a replay of the files, on made-up orders."""

import datetime as dt
import random

from lakeloom.streaming.revenue import revenue_by_arrival

SCHEMA = "order_id string, user_id string, order_timestamp string, total_amount string, date string, source_file string, file_modified_at timestamp"


def test_running_sums_equal_a_replay(spark, scratch):
    chosen = random.Random(6)
    files = [(f"f{i % 5}", dt.datetime(2025, 5, 1 + i // 2)) for i in range(14)]
    rows = []
    for n, arrival in enumerate(files):
        for key in chosen.sample(range(12), 4):
            day = chosen.choice(["2025-04-07", "2025-04-08", "unknown"])
            amount = "bad" if n == 5 else chosen.choice(["0.1", "10.3", "1e30", "-1"])
            rows.append((str(key), "7", "2025-04-07 10:00:00", amount, day, *arrival))
    wanted, table = {}, {}
    for arrival in sorted(set(files), key=lambda a: a[::-1]):
        for key, _, _, amount, day, *own in rows:
            if tuple(own) == arrival and amount not in ("bad", "-1"):
                table[key] = (None if day == "unknown" else dt.date.fromisoformat(day), float(amount))
        for day in {day for day, _ in table.values()}:
            held = [amount for own, amount in table.values() if own == day]
            wanted[(*arrival, day)] = (round(sum(held), 6), len(held))
    half = len(rows) // 2  # the second delivery comes after a stop, and splits a file
    for part in (rows[:half], rows[half:]):
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/orders")
        stream = spark.readStream.schema(SCHEMA).parquet(f"{scratch}/orders")
        found = revenue_by_arrival(spark, stream, f"{scratch}/progress")
    got = {tuple(r)[:3]: (r["revenue"], r["orders"]) for r in found.collect()}
    assert got.keys() == wanted.keys()
    for place, (revenue, orders) in wanted.items():
        assert got[place][1] == orders and abs(got[place][0] - revenue) <= 1e-9 * max(1, revenue)
