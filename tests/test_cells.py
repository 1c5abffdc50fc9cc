import datetime as dt
import re

from pyspark.sql import functions as F

from lakeloom.functions import cells
from lakeloom.operators.datasets import ORDER_ITEMS, type_cells


def _one(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    return dict(df.select("c", fn(F.col("c")).alias("v")).collect())


def test_id_cells(spark):
    got = _one(
        spark,
        ["7", " 7 ", "7.0", "7.9", "-1.9", "1e3", "x", "#REF!", "$5", "inf", "NaN", "",
         "9007199254740993", "9223372036854775807", "9223372036854775808", "\t12\t"],
        cells.parse_long,
    )
    assert got["7"] == got[" 7 "] == got["7.0"] == got["7.9"] == 7
    assert got["-1.9"] == -1 and got["1e3"] == 1000 and got["\t12\t"] == 12
    for bad in ["x", "#REF!", "$5", "inf", "NaN", "", "9223372036854775808"]:
        assert got[bad] is None, bad
    assert got["9007199254740993"] == 9007199254740993
    assert got["9223372036854775807"] == 2**63 - 1


def test_int_cells(spark):
    got = _one(spark, ["1.0", "TRUE", "yes", "", "2147483647", "2147483648", "-3.7"], cells.parse_int)
    assert got == {"1.0": 1, "TRUE": None, "yes": None, "": None, "2147483647": 2**31 - 1,
                   "2147483648": None, "-3.7": -3}


def test_number_cells(spark):
    got = _one(spark, [" 12.50 ", "-3", "NaN", "$12.50", "1,5", "1d", "1e400", "0"], cells.parse_double)
    assert got[" 12.50 "] == 12.5 and got["-3"] == -3.0 and got["0"] == 0.0
    for bad in ["NaN", "$12.50", "1,5", "1d", "1e400"]:
        assert got[bad] is None, bad


def test_timestamp_cells(spark):
    got = _one(
        spark,
        ["2025-04-01 10:00:00", "2025-04-01T10:00:00", "2025-4-1 9:05", "04/01/2025", "2025/04/25 15:31",
         "45748.5", "45748.4375", "10:00:00", "2025-02-30", "2025-04-31", "junk", "", "2025-04-01T10:00",
         "2025-04-01 24:00:00"],
        lambda c: cells.parse_timestamp(c)["text"],
    )
    assert got["2025-04-01 10:00:00"] == got["2025-04-01T10:00:00"] == "2025-04-01 10:00:00"
    assert got["2025-4-1 9:05"] == "2025-04-01 09:05:00"
    assert got["04/01/2025"] == "2025-04-01 00:00:00"
    assert got["2025/04/25 15:31"] == "2025-04-25 15:31:00"
    assert got["45748.5"] == "2025-04-01 12:00:00"
    assert got["45748.4375"] == "2025-04-01 10:30:00"
    for bad in ["10:00:00", "2025-02-30", "2025-04-31", "junk", "", "2025-04-01T10:00", "2025-04-01 24:00:00"]:
        assert got[bad] is None, bad


def test_timestamp_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = _one(spark, ["2025-04-01 10:00:00", "45748.5"], lambda c: cells.parse_timestamp(c)["ts"])
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    utc = dt.timezone.utc
    assert got["2025-04-01 10:00:00"].astimezone(utc) == dt.datetime(2025, 4, 1, 10, tzinfo=utc)
    assert got["45748.5"].astimezone(utc) == dt.datetime(2025, 4, 1, 12, tzinfo=utc)


def test_date_cells(spark):
    got = _one(spark, ["2025-06-15", "03/05/2025", "45745", "unknown", ""], lambda c: cells.parse_date(c)["date"])
    assert got == {
        "2025-06-15": dt.date(2025, 6, 15),
        "03/05/2025": dt.date(2025, 3, 5),
        "45745": dt.date(2025, 3, 29),
        "unknown": None,
        "": None,
    }


def test_csv_integers_are_strict(spark):
    got = _one(spark, ["12", " 12 ", "P-12", "12.0", "seven", "-4"], cells.parse_strict_long)
    assert got == {"12": 12, " 12 ": None, "P-12": None, "12.0": None, "seven": None, "-4": -4}


def test_cells_at_the_edge_of_a_number(spark):
    got = _one(
        spark,
        ["7.99999999999999999999e0", "\x017", "007", "+7", "1234.5e2", "98765e-3", "5e-9", "0e99999", "1e19", ".5e1", "7e"],
        cells.parse_long,
    )
    assert got["7.99999999999999999999e0"] == 7 and got["\x017"] is None
    assert got["007"] == got["+7"] == 7 and got["1234.5e2"] == 123450 and got["98765e-3"] == 98
    assert got["5e-9"] == got["0e99999"] == 0 and got[".5e1"] == 5
    assert got["1e19"] is None and got["7e"] is None
    assert _one(spark, ["12\n", "12", " 12"], cells.parse_strict_long) == {"12\n": None, "12": 12, " 12": None}


def test_instants_are_written_as_they_were_read(spark):
    texts = ["2025-03-01 14:43:53", "1969-12-31 23:59:59", "0001-01-01 00:00:00", "9999-12-31 23:59:59", "2024-02-29 00:00:00"]
    got = _one(spark, texts, lambda c: cells.instant_text(cells.instant_of(c)))
    assert got == {text: text for text in texts}


def test_the_code_that_types_a_row_can_be_compiled(spark, capsys):
    raw = spark.createDataFrame([], ", ".join(f"`{c}` string" for c in ORDER_ITEMS.required))
    type_cells(raw, ORDER_ITEMS).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000  # the JVM interprets longer methods
