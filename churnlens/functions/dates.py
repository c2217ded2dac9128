"""Dates stored as ``yyyyMMdd`` integers.

A value is a valid date when, read as ``yyyyMMdd``, it names a real calendar
day of years 1000 to 9999.  ``0``, ``20170230`` and ``20171300`` are not
valid; ``19700101`` is.  The checks are plain integer arithmetic, so they stay
inside whole-stage code generation and never raise under ANSI mode.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _parts(c: Column) -> tuple[Column, Column, Column]:
    value = c.cast("long")
    year = F.floor(value / 10000)
    month = F.floor(value / 100) % 100
    day = value % 100
    return year, month, day


def is_valid_yyyymmdd(c) -> Column:
    """True when the integer names a real calendar day, False otherwise (NULL stays NULL)."""
    value = _col(c).cast("long")
    year, month, day = _parts(value)
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    days_in_month = (
        F.when(month == 2, F.when(leap, F.lit(29)).otherwise(F.lit(28)))
        .when(month.isin(4, 6, 9, 11), F.lit(30))
        .otherwise(F.lit(31))
    )
    return (value.between(10000101, 99991231) & month.between(1, 12)
            & (day >= 1) & (day <= days_in_month))


def yyyymmdd_to_date(c, strict: bool = False) -> Column:
    """The DATE a ``yyyyMMdd`` integer names; NULL when missing.

    Invalid values give NULL, or raise when ``strict`` is set, so a pipeline can
    either quarantine them or fail loudly.
    """
    value = _col(c).cast("long")
    year, month, day = _parts(value)
    valid = is_valid_yyyymmdd(value)
    as_date = F.make_date(year.cast("int"), month.cast("int"), day.cast("int"))
    if strict:
        return (F.when(value.isNull(), F.lit(None).cast("date"))
                .when(valid, as_date)
                .otherwise(F.raise_error(F.concat(F.lit("invalid yyyyMMdd date: "),
                                                  value.cast("string"))).cast("date")))
    return F.when(valid, as_date)


def days_to_anchor(c, anchor: _dt.date | Column) -> Column:
    """Whole days from the date in ``c`` to ``anchor``: positive when earlier, NULL when invalid."""
    anchor_col = F.lit(anchor) if isinstance(anchor, _dt.date) else anchor
    return F.datediff(anchor_col, yyyymmdd_to_date(c)).cast("int")


def python_date_from_yyyymmdd(value: int | None) -> _dt.date | None:
    """Driver-side twin of :func:`yyyymmdd_to_date` for one scalar."""
    if value is None:
        return None
    value = int(value)
    if not 10000101 <= value <= 99991231:
        return None
    try:
        return _dt.date(value // 10000, value // 100 % 100, value % 100)
    except ValueError:
        return None
