"""Properties of the load on random small batches of made-up order rows."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lakeloom.operators.datasets import ORDERS
from lakeloom.plans.loading import prepare_batch
from tests.test_loads import _replay

CELLS = {
    "order_id": st.sampled_from(["1", "2", "3", " 2 ", "3.0", "x", None]),
    "user_id": st.sampled_from(["7", "8", None]),
    "order_timestamp": st.sampled_from(["2025-04-01 10:00:00", "04/02/2025 09:30", "45748.5", "2025-04-31", None]),
    "total_amount": st.sampled_from(["10", "20.5", "-1", "0", "NaN", "$3", None]),
    "date": st.sampled_from(["2025-04-01", "04/03/2025", "unknown", None]),
    "source_file": st.sampled_from(["raw/orders/a.xlsx", "raw/orders/b.xlsx"]),
    "day": st.integers(min_value=1, max_value=3),
}
ROW = st.fixed_dictionaries(CELLS)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, min_size=1, max_size=25), parts=st.integers(min_value=1, max_value=5))
def test_survivors_equal_replay_and_ignore_partitioning(spark, rows, parts):
    data = [
        (r["order_id"], r["user_id"], r["order_timestamp"], r["total_amount"], r["date"], r["source_file"],
         dt.datetime(2025, 5, r["day"], tzinfo=dt.timezone.utc))
        for r in rows
    ]
    raw = spark.createDataFrame(
        data,
        "order_id string, user_id string, order_timestamp string, total_amount string, date string, "
        "source_file string, file_modified_at timestamp",
    )
    cols = ORDERS.column_names
    one = prepare_batch(raw.repartition(1), ORDERS)
    many = prepare_batch(raw.repartition(parts), ORDERS)
    got_one = sorted(map(tuple, one.survivors.select(*cols).collect()), key=repr)
    got_many = sorted(map(tuple, many.survivors.select(*cols).collect()), key=repr)
    assert got_one == got_many

    table = _replay(one.tagged.collect(), ORDERS)
    keys = [row[cols.index("order_id")] for row in got_one]
    assert len(keys) == len(set(keys)) == len(table)
    for row in got_one:
        assert row in table[row[cols.index("order_id")]]

    counts = one.tagged.groupBy("is_valid").count().collect()
    invalid = sum(r["count"] for r in counts if not r["is_valid"])
    assert len(rows) - invalid - len(got_one) >= 0
