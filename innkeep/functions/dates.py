"""Calendar expressions: integer date keys, day types and period labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default calendar range of the date dimension.
CALENDAR_START = "2020-01-01"
CALENDAR_END = "2030-12-31"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(c: str | Column) -> Column:
    """``yyyyMMdd`` of a date or timestamp as an integer."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def key_to_date(c: str | Column) -> Column:
    """Calendar date of a ``yyyyMMdd`` key."""
    k = _col(c)
    return F.make_date(F.floor(k / 10000).cast("int"), (F.floor(k / 100) % 100).cast("int"),
                       (k % 100).cast("int"))


def to_key(value: str | dt.date | None) -> int | None:
    """Python-side ``yyyyMMdd`` of a date or ISO date string."""
    if value is None:
        return None
    if isinstance(value, str):
        value = dt.date.fromisoformat(value[:10])
    return value.year * 10000 + value.month * 100 + value.day


def key_year(c: str | Column) -> Column:
    return F.floor(_col(c) / 10000).cast("int")


def key_month(c: str | Column) -> Column:
    return (F.floor(_col(c) / 100) % 100).cast("int")


def is_weekend(c: str | Column) -> Column:
    """Saturday or Sunday."""
    return F.dayofweek(_col(c)).isin(1, 7)


def day_type(c: str | Column) -> Column:
    """``Weekend`` for Saturday and Sunday, else ``Weekday``."""
    return F.when(is_weekend(c), F.lit("Weekend")).otherwise(F.lit("Weekday"))


def period(year: str | Column, month: str | Column) -> Column:
    """``YYYY-MM`` label with a two-digit month."""
    return F.format_string("%04d-%02d", _col(year), _col(month))


def midnight(c: str | Column) -> Column:
    """A date as a timestamp at midnight, without a zone."""
    return _col(c).cast("timestamp_ntz")
