"""Money expressions: exact decimal sums, cents, safe percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reported money totals are decimal(38,2): exact cents, wide enough for any sum.
TOTAL = "decimal(38,2)"
CENTS = "decimal(10,2)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def total(c: str | Column) -> Column:
    """Exact sum as ``decimal(38,2)``, 0 when there are no rows."""
    return F.coalesce(F.sum(_col(c)).cast(TOTAL), F.lit(0).cast(TOTAL))


def as_total(c: str | Column) -> Column:
    """A value widened to the reporting decimal, 0 when null."""
    return F.coalesce(_col(c).cast(TOTAL), F.lit(0).cast(TOTAL))


def to_cents(c: str | Column, default: float | None = 0) -> Column:
    """A floating-point amount rounded half up to cents as ``decimal(10,2)``."""
    value = F.round(_col(c), 2).cast(CENTS)
    if default is None:
        return value
    return F.coalesce(value, F.lit(default).cast(CENTS))


def cents_to_dollars(c: str | Column) -> Column:
    """Integer cents to exact dollars."""
    return (_col(c).cast("decimal(38,0)") / 100).cast(TOTAL)


def whole_dollars(c: str | Column) -> Column:
    """A decimal amount cut toward zero to whole dollars."""
    return _col(c).cast("long").cast(TOTAL)


def pct(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator * 100`` as a double; 0 when the denominator is 0 or null."""
    num = _col(numerator).cast("double")
    den = _col(denominator).cast("double")
    return F.when(den.isNull() | (den == 0), F.lit(0.0)).otherwise(num / den * 100)


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator`` as a double; null when the denominator is 0 or null."""
    num = _col(numerator).cast("double")
    den = _col(denominator).cast("double")
    return F.when(den.isNull() | (den == 0), F.lit(None).cast("double")).otherwise(num / den)


def round_half_up(c: str | Column, places: int = 2) -> Column:
    """Round half away from zero (SQL ``ROUND``)."""
    return F.round(_col(c), places)


def round_half_even(c: str | Column, places: int = 2) -> Column:
    """Round half to even (banker's rounding)."""
    return F.bround(_col(c), places)
