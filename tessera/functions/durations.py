"""Differences between times in milliseconds, for any two BIGINT values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ``later - earlier`` in whole units, truncated toward zero. A difference beyond BIGINT is taken in decimals.
WHOLE_UNITS_SQL = ("coalesce(try_subtract({later}, {earlier}) div {unit}, "
                   "(cast({later} as decimal(20, 0)) - cast({earlier} as decimal(20, 0))) div {unit})")


def whole_units_between(earlier: str, later: str, unit: int) -> Column:
    """Whole units of ``unit`` milliseconds from column ``earlier`` to column ``later``, truncated toward zero."""
    return F.expr(WHOLE_UNITS_SQL.format(earlier=earlier, later=later, unit=unit))
