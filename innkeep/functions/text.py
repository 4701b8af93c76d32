"""Text expressions for matching people and names across sources."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space of any kind, tabs included.
_EDGE_SPACE = r"^\s+|\s+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove leading and trailing white space, tabs included."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def normalise(c: str | Column) -> Column:
    """Lower-cased and stripped, for case- and padding-insensitive matching."""
    return F.lower(strip(c))


def blank(c: str | Column) -> Column:
    """True when null or empty after stripping."""
    v = strip(c)
    return v.isNull() | (v == "")
