"""Column expressions that turn raw text cells into typed values.

Spreadsheet and CSV cells arrive as text. Every function here maps one string
``Column`` to a typed ``Column`` using only built-in Spark expressions, so the
work stays inside whole-stage code generation and never raises under ANSI mode:
a cell that cannot be read becomes NULL.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent. Anything else (currency signs, words, NaN,
# infinity, thousands separators) is not a number.
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"

# An optional sign and digits only, as a strict CSV reader accepts them.
INTEGER_PATTERN = r"^[+-]?\d+\z"

# The usual forms of integers, instants and days, which a cast reads as they are.
_PLAIN_INTEGER = r"^-?[0-9]{1,19}\z"
_PLAIN_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_PLAIN_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Day serials count days from this date (the spreadsheet epoch); 25569 days
# separate it from 1970-01-01.
SERIAL_EPOCH_OFFSET_DAYS = 25569
SECONDS_PER_DAY = 86400

_LONG_MIN = -(2**63)
_LONG_MAX = 2**63 - 1
_INT_MIN = -(2**31)
_INT_MAX = 2**31 - 1


# White space removed around cells: space, tab, line feed, carriage return,
# form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def trim_ws(c: Column) -> Column:
    """Remove white space (spaces, tabs, line breaks) around a cell."""
    return F.trim(c, F.lit(WHITE_SPACE))


def _rarely(read: Callable[[Column], Column], c: Column) -> Column:
    """``read`` of the trimmed cell, for the few cells that are not in their usual form.

    As a function over an array its steps stay out of the code that Spark generates for a
    row. With them that code outgrows what the JVM compiles, and every cell is read slowly.
    """
    return F.transform(F.array(trim_ws(c)), read)[0]


def _shifted_digits(t: Column) -> Column:
    """Whole part of a number in scientific notation, as signed digits."""
    parts = r"^([+-]?)(\d*)\.?(\d*)[eE]([+-]?\d+)\z"
    sign, whole, fraction = (F.regexp_extract(t, parts, i) for i in (1, 2, 3))
    shift = F.regexp_extract(t, parts, 4).try_cast("int")
    # Beyond 1000 places only zero is in range, and it stays zero.
    right = F.rpad(fraction, F.least(shift, F.lit(1000)), F.lit("0"))
    left = F.substring(whole, F.lit(1), F.greatest(F.length(whole) + shift, F.lit(0)))
    return F.concat(sign, F.lit("0"), F.when(shift >= 0, F.concat(whole, right)).otherwise(left))


def _number_as_long(t: Column) -> Column:
    """Whole part of any number that ``NUMBER_PATTERN`` accepts."""
    int_part = F.regexp_extract(t, r"^([+-]?\d*)", 1)
    int_part = F.when(int_part.isin("", "+", "-"), F.lit("0")).otherwise(int_part)
    plain = int_part.try_cast("bigint")
    scientific = _shifted_digits(t).try_cast("bigint")
    return F.when(t.rlike(NUMBER_PATTERN), F.when(t.rlike("[eE]"), scientific).otherwise(plain))


def parse_long(c: Column) -> Column:
    """Read a cell as a 64-bit integer, truncating any fraction toward zero.

    The value is exact for every integer in range: an exponent moves the point
    within the digits, and no value goes through a double. Out-of-range values
    are NULL.
    """
    # Plain integers are by far the most common cells. A cast of other text fails at the
    # price of an exception, many times that of the pattern.
    direct = F.when(c.rlike(_PLAIN_INTEGER), c.try_cast("bigint"))
    return F.coalesce(direct, _rarely(_number_as_long, c))


def parse_int(c: Column) -> Column:
    """Read a cell as a 32-bit integer, as ``parse_long`` but NULL outside 32 bits."""
    v = parse_long(c)
    return F.when(v.between(_INT_MIN, _INT_MAX), v.cast("int")).cast("int")


def _is_digit(c: Column, place: int) -> Column:
    return F.substring(c, place, 1).between("0", "9")


def _number_as_double(t: Column) -> Column:
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def parse_double(c: Column) -> Column:
    """Read a cell as a double; NULL when not a number, NaN or infinite."""
    # Between two digits, a cast reads nothing but numbers and hexadecimal forms.
    plain = _is_digit(c, 1) & _is_digit(c, -1) & ~c.contains("x") & ~c.contains("X")
    v = F.when(plain, c.try_cast("double")).otherwise(_rarely(_number_as_double, c))
    finite = ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    return F.when(finite, v).cast("double")


def parse_strict_long(c: Column) -> Column:
    """Read a CSV field as a 64-bit integer: sign and digits only, no trimming."""
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint")).cast("bigint")


def empty_to_null(c: Column) -> Column:
    """An empty text field carries no value."""
    return F.when(c != F.lit(""), c)


# Accepted date-time text forms, after trimming. Two-digit fields may have
# one digit; the year has four.
#   yyyy-MM-dd HH:mm:ss   yyyy-MM-dd'T'HH:mm:ss   yyyy-MM-dd HH:mm   yyyy-MM-dd
#   yyyy/MM/dd HH:mm      yyyy/MM/dd
#   MM/dd/yyyy HH:mm      MM/dd/yyyy
# and a day serial: a plain number of days since the spreadsheet epoch whose
# fraction is the time of day.
_YEAR_FIRST = (
    r"^\d{4}-\d{1,2}-\d{1,2}([ T]\d{1,2}:\d{1,2}:\d{1,2}| \d{1,2}:\d{1,2})?$"
    r"|^\d{4}/\d{1,2}/\d{1,2}( \d{1,2}:\d{1,2})?$"
)
_MONTH_FIRST = r"^\d{1,2}/\d{1,2}/\d{4}( \d{1,2}:\d{1,2})?$"
_SERIAL = r"^\d+(\.\d+)?$"
# Day serials beyond 9999-12-31 cannot name a calendar day.
_MAX_SERIAL_DAYS = 2958466


def _canonical_text_form(t: Column) -> Column:
    """Rewrite an accepted text form as ``yyyy-MM-dd HH:mm:ss``; NULL for other shapes.

    One chain of replacements: month-first dates become year-first, ``/``
    and ``T`` become ``-`` and a space, single digits get a leading zero, and
    a missing time or seconds become zeros. Calendar validity is checked
    later by a strict parse.
    """
    s = F.regexp_replace(t, r"^(\d{1,2})/(\d{1,2})/(\d{4})", "$3-$1-$2")
    s = F.translate(s, "/T", "- ")
    s = F.regexp_replace(s, r"(?<![0-9])([0-9])(?![0-9])", "0$1")
    s = F.regexp_replace(s, r"^(.{10})$", "$1 00:00")
    s = F.regexp_replace(s, r"^(.{16})$", "$1:00")
    return F.when(t.rlike(_YEAR_FIRST) | t.rlike(_MONTH_FIRST), s)


def _serial_seconds(t: Column) -> Column:
    """Seconds from 1970 to the time that a day serial names, rounded half up."""
    serial = t.try_cast("decimal(38,18)")
    total = F.when(serial < _MAX_SERIAL_DAYS, F.round(serial * SECONDS_PER_DAY, 0).cast("bigint"))
    return total - SERIAL_EPOCH_OFFSET_DAYS * SECONDS_PER_DAY


def instant_of(canonical: Column) -> Column:
    """The UTC instant of canonical text; NULL for impossible dates and times.

    Seconds are counted between times without a zone, so the session zone plays no part and
    no zone has to be looked up for each cell.
    """
    since = canonical.try_cast("timestamp_ntz") - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_seconds(since.cast("interval second").cast("bigint"))


def instant_text(instant: Column) -> Column:
    """The canonical text of an instant, whatever the session zone: undoes ``instant_of``."""
    seconds = F.unix_seconds(instant)
    day = F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int")).cast("string")
    clock = [F.lpad((F.pmod(F.floor(seconds / unit), F.lit(most))).cast("string"), 2, "0") for unit, most in ((3600, 24), (60, 60), (1, 60))]
    return F.concat(day, F.lit(" "), F.concat_ws(":", *clock))


def day_of(canonical: Column) -> Column:
    """The calendar day of canonical text; NULL for impossible dates."""
    return F.substring(canonical, 1, 10).try_cast("date")


def _instant_of_any(t: Column) -> Column:
    return F.when(t.rlike(_SERIAL), F.timestamp_seconds(_serial_seconds(t))).otherwise(instant_of(_canonical_text_form(t)))


def parse_instant(c: Column) -> Column:
    """Read a cell as a UTC instant.

    Accepted, after trimming: the text forms listed above and day serials.
    An impossible calendar date (2025-04-31) or time (24:00), a time without
    a date, or anything else gives NULL.
    """
    return F.coalesce(F.when(c.rlike(_PLAIN_INSTANT), instant_of(c)), _rarely(_instant_of_any, c))


def _day_of_any(t: Column) -> Column:
    text = _canonical_text_form(t)
    day = F.date_from_unix_date(F.floor(_serial_seconds(t) / SECONDS_PER_DAY).cast("int"))
    return F.when(t.rlike(_SERIAL), day).when(instant_of(text).isNotNull(), day_of(text))


def parse_day(c: Column) -> Column:
    """Read a cell with the forms of ``parse_instant`` as the day that it names."""
    return F.coalesce(F.when(c.rlike(_PLAIN_DAY), c.try_cast("date")), _rarely(_day_of_any, c))


def parse_timestamp(c: Column) -> Column:
    """Read a cell as ``struct(ts, text)``: UTC instant and canonical text, or NULLs."""
    ts = parse_instant(c)
    return F.struct(ts.alias("ts"), instant_text(ts).alias("text"))


def parse_date(c: Column) -> Column:
    """Read a cell as ``struct(date, text)``: its day and the text of it, or NULLs."""
    day = parse_day(c)
    return F.struct(day.alias("date"), day.cast("string").alias("text"))


# How ``parse_cells`` reads each kind of cell.
LONG, INT, DOUBLE, STRICT_LONG, TEXT, INSTANT, DAY = "long", "int", "double", "strict_long", "text", "instant", "day"
_READ: dict[str, Callable[[Column], Column]] = {
    LONG: parse_long,
    INT: parse_int,
    DOUBLE: parse_double,
    STRICT_LONG: parse_strict_long,
    TEXT: empty_to_null,
    INSTANT: parse_instant,
    DAY: parse_day,
}


def parse_cells(df: DataFrame, plan: dict[str, tuple[str, str]]) -> DataFrame:
    """Parse many cell columns at once: ``plan`` maps an output column to ``(kind, input column)``."""
    return df.withColumns({name: _READ[kind](F.col(source)) for name, (kind, source) in plan.items()})
