from lakeloom.plans import reports
from tests.test_later_parents import _item, _raws

# Made-up files: a bad date, a repeated line, and orphans that come once, twice alike, and in two files.
ARRIVALS = [
    ("products", 1, [("1", "1", "Home", "Mug"), ("1", "1", "Home", "Cup"), ("x", "1", "Home", "Pot")]),
    ("orders", 1, [("10", "7", "2025-04-07 10:00:00", "5", "2025-04-07")]),
    ("order_items", 1, [_item("100", "10", "1"), _item("100", "10", "1"), _item("101", "10", "2"), _item("102", "10", "1", day="bad")]),
    ("order_items", 2, [_item("101", "10", "2"), _item("101", "10", "2"), _item("103", "99", "1"), _item("104", "99", "9")]),
]


def test_counts_of_each_file(spark):
    found = reports.load_metrics(reports.prepare_all(_raws(spark, ARRIVALS))).collect()
    assert {(r["source_file"], r["read_rows"], r["rejected_rows"], r["kept_keys"]) for r in found} == {
        ("products-1", 3, 1, 1),
        ("orders-1", 1, 0, 1),
        ("order_items-1", 4, 2, 1),
        ("order_items-2", 4, 3, 0),
    }
