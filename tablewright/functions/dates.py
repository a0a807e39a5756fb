"""Calendar helpers for timestamps without a time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_date(c: str | Column) -> Column:
    """The date of a timestamp, time of day dropped, no time-zone shift."""
    return F.to_date(_col(c))


def date_parts(c: str | Column) -> tuple[Column, Column, Column]:
    """Integer (year, month, day) of a date or timestamp."""
    d = calendar_date(c)
    return F.year(d).cast("int"), F.month(d).cast("int"), F.dayofmonth(d).cast("int")


def week_start(c: str | Column) -> Column:
    """The Monday on or before the day, as a date."""
    return F.to_date(F.date_trunc("week", _col(c)))


def in_year(c: str | Column, year: int) -> Column:
    """Timestamp falls in calendar ``year``.

    Written as a half-open range on the raw column so the predicate reaches
    the parquet reader (row-group skipping and partition pruning).  The bounds
    are read from text, so no time zone can shift them.
    """
    start, end = (F.lit(f"{y:04d}-01-01").cast("timestamp_ntz") for y in (year, year + 1))
    col = _col(c)
    return (col >= start) & (col < end)
