"""Column expressions that turn raw trip strings into typed values.

All of them stay inside Spark's JVM expressions (regular expressions and
arithmetic), so parsing runs in whole-stage generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# year-month-day hour:minute:second, each field one or more ASCII digits;
# anything after the seconds is ignored.
DATETIME_PATTERN = r"^[0-9]+-[0-9]+-[0-9]+ [0-9]+:[0-9]+:[0-9]+"

DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

_MS_PER_DAY = 86_400_000


def lenient_epoch_millis(text: Column) -> Column:
    """UTC epoch milliseconds of a ``y-M-d H:m:s`` text, fields rolling over.

    Out-of-range fields carry into the next larger one (month 13 is January
    of the following year, February 30 is March 2, hour 25 the next day).
    Null for text that does not match the pattern or a time beyond BIGINT; the
    caller decides what a null input means. One regular-expression match per value: the matched
    prefix is split into its six fields.
    """
    matched = F.regexp_extract(text, DATETIME_PATTERN, 0)
    field = F.split(matched, "[-: ]").try_cast("array<bigint>")
    year, month, day, hour, minute, second = [F.get(field, i) for i in range(6)]
    days = _days_since_epoch(year, month, day)
    millis = F.try_multiply(days, F.lit(_MS_PER_DAY))
    for value, unit in ((hour, 3_600_000), (minute, 60_000), (second, 1000)):
        millis = F.try_add(millis, F.try_multiply(value, F.lit(unit)))
    return millis


def _days_since_epoch(year: Column, month: Column, day: Column) -> Column:
    """Days from 1970-01-01 in the proleptic Gregorian calendar; null beyond BIGINT.

    Years are counted from March, so the leap day ends them, and from 400 years
    earlier, so that no count is negative and integer division rounds down.
    """
    months = F.try_add(month, F.lit(9))  # from March of the year before
    years = F.try_add(F.try_add(year, F.lit(399)), F.call_function("div", months, F.lit(12)))
    leap_days = sum((sign * F.call_function("div", years, F.lit(n)) for n, sign in ((100, -1), (400, 1))),
                    F.call_function("div", years, F.lit(4)))
    before_month = F.call_function("div", months % 12 * 153 + 2, F.lit(5))
    days = F.try_add(F.try_multiply(years, F.lit(365)), leap_days)
    return F.try_add(F.try_add(days, before_month), F.try_subtract(day, F.lit(1 + 719_468 + 146_097)))


def decimal_number(text: Column) -> Column:
    """The text as a double, surrounding blanks ignored; null when it is not a decimal number."""
    number = F.trim(text)
    return F.when(number.rlike(DECIMAL_PATTERN), number.try_cast("double"))
