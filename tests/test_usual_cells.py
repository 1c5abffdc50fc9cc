"""Cells that look almost like the usual forms. All texts are made up."""

from pyspark.sql import functions as F

from lakeloom.functions import cells


def test_cells_close_to_the_usual_forms(spark):
    texts = [" 7.5 ", "0x10", "1d", "1e3", "7.", "2025-03-01 10:10:5N", "2025-3-1 1:1:1.1234", "2025-04-31 10:00:00", "45717.5", "2025-03-01"]
    made = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = made.select("i", cells.parse_double(F.col("t")).alias("n"), cells.parse_timestamp(F.col("t"))["text"].alias("at")).orderBy("i").collect()
    assert [r["n"] for r in found] == [7.5, None, None, 1000.0, 7.0, None, None, None, 45717.5, None]
    assert [r["at"] for r in found][5:] == [None, None, None, "2025-03-01 12:00:00", "2025-03-01 00:00:00"]


def test_instants_do_not_depend_on_the_session_zone(spark):
    texts = ["2025-03-09 02:30:00", "2025-11-02T01:30:00", "1899-12-31 23:59:59", "2025-03-01 1:4+1:30", "2025-03-01 10:10:+5"]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # has no 02:30 on that day
    try:
        made = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i")
        found = [row[0] for row in made.select(F.unix_seconds(cells.parse_instant(F.col("t")))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == [1741487400, 1762047000, -2208988801, None, None]


def test_integers_with_signs_zeros_and_other_digits(spark):
    texts = ["007", "-5", "+5", "9223372036854775807", "9223372036854775808", "12\n", "1٣", "4000000259720.0", "\u00011"]
    made = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i")
    found = [row[0] for row in made.select(cells.parse_long(F.col("t"))).collect()]
    assert found == [7, -5, 5, 9223372036854775807, None, 12, None, 4000000259720, None]
