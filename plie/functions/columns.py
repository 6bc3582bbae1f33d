"""Column expressions shared by the operators.

All helpers return built-in Spark expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time zone of class start times (wall-clock, as typed by the academy).
ACADEMY_TZ = "Europe/Dublin"
# A valid start time, HH:mm:ss.
CLOCK_TIME = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(x: Column, y: Column) -> Column:
    """Exact floor division of non-negative integer columns."""
    return ((x - F.pmod(x, y)) / y).cast("long")


def pct_hundredths(num: Column | str, den: Column | str, decimal_type: str = "decimal(5,2)",
                   zero_when_no_denominator: bool = True) -> Column:
    """``num / den * 100`` rounded half away from zero to 2 places, exactly.

    Works in integer hundredths, ``(20000*|a| + b) div (2*b)`` with the sign of
    ``a``, so no binary floating point is involved. Returns 0.00 when the
    denominator is null, zero or negative (if ``zero_when_no_denominator``);
    a null numerator with a positive denominator gives null.
    """
    a = col(num).cast("long")
    b = col(den).cast("long")
    hundredths = F.signum(a).cast("long") * int_div(F.abs(a) * 20000 + b, b * 2)
    value = (hundredths.cast("decimal(38,0)") / F.lit(100)).cast(decimal_type)
    zero = F.lit(0).cast(decimal_type)
    if zero_when_no_denominator:
        return F.when(b.isNull() | (b <= 0), zero).otherwise(value)
    return F.when(b > 0, value)


def whole_pct(num: Column | str, den: Column | str) -> Column:
    """Double-precision ``num / den``, times 100, rounded half up to an int; 0 if den is 0.

    The quotient is taken before the multiplication, as a double, so 29 of 200
    gives 14 (0.145 * 100 is 14.499...).
    """
    n = col(num).cast("double")
    d = col(den).cast("double")
    return F.when(d.isNull() | (d == 0), F.lit(0)).otherwise(
        F.floor(n / d * 100 + 0.5).cast("int"))


def instant_to_utc(ts: Column | str) -> Column:
    """An instant (``timestamp``) as a UTC wall-clock ``timestamp_ntz``, whatever the session zone."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), col(ts).cast("timestamp_ntz"))


def utc_to_instant(ts: Column | str) -> Column:
    """A UTC wall-clock ``timestamp_ntz`` as an instant (``timestamp``)."""
    return F.convert_timezone(F.lit("UTC"), F.current_timezone(), col(ts)).cast("timestamp")


def local_start_utc(date: Column | str, time: Column | str, tz: str = ACADEMY_TZ) -> Column:
    """``date`` + ``HH:mm:ss`` read as wall-clock time in ``tz``, as UTC ``timestamp_ntz``."""
    local = F.to_timestamp_ntz(F.concat_ws(" ", col(date).cast("string"), col(time)))
    return F.convert_timezone(F.lit(tz), F.lit("UTC"), local)


def month_year(date: Column | str) -> Column:
    """``yyyy-MM`` of a date."""
    return F.date_format(col(date), "yyyy-MM")


def html_escape(text: Column | str) -> Column:
    """Escape ``& < >`` for HTML text, ampersand first."""
    c = F.replace(col(text), F.lit("&"), F.lit("&amp;"))
    c = F.replace(c, F.lit("<"), F.lit("&lt;"))
    return F.replace(c, F.lit(">"), F.lit("&gt;"))


def new_id(table: str, *parts: Column | str) -> Column:
    """Repeatable positive 64-bit id for a row created from ``parts`` (a request id, ...).

    A hash of the table name and the parts: deterministic across reruns and
    partitionings, unlike a global row number (one partition) or
    ``monotonically_increasing_id`` (depends on the partitioning).
    """
    h = F.xxhash64(F.lit(table), *[col(p) for p in parts])
    return h.bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))


def bool_true(c: Column | str) -> Column:
    """True only for a true value; null and false give false."""
    return F.coalesce(col(c), F.lit(False))
