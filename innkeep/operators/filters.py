"""The dashboard filter: an inclusive date range and an optional property list."""

from __future__ import annotations

import dataclasses
import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innkeep.functions.dates import to_key


@dataclasses.dataclass(frozen=True)
class ReportFilter:
    """Inclusive date range plus property names; an empty name list means all.

    Dates may be ``None``; callers resolve them to the revenue date bounds.
    """

    start_date: dt.date | str | None = None
    end_date: dt.date | str | None = None
    names: tuple[str, ...] = ()
    n: int = 10

    @property
    def start_key(self) -> int | None:
        return to_key(self.start_date)

    @property
    def end_key(self) -> int | None:
        return to_key(self.end_date)

    def with_dates(self, start, end) -> "ReportFilter":
        return dataclasses.replace(self, start_date=start, end_date=end)


def in_date_range(key_col: str | Column, start_key: int | None, end_key: int | None) -> Column:
    """Inclusive ``yyyyMMdd`` key range; an open end does not filter."""
    k = F.col(key_col) if isinstance(key_col, str) else key_col
    if start_key is not None and end_key is not None:
        return k.between(F.lit(start_key), F.lit(end_key))
    if start_key is not None:
        return k >= F.lit(start_key)
    if end_key is not None:
        return k <= F.lit(end_key)
    return F.lit(True)


def in_names(name_col: str | Column, names: Sequence[str]) -> Column:
    """Membership in the chosen names; all rows when none are chosen."""
    c = F.col(name_col) if isinstance(name_col, str) else name_col
    if not names:
        return F.lit(True)
    return c.isin(list(names))


def filter_dates(df: DataFrame, key_col: str, start_key: int | None, end_key: int | None) -> DataFrame:
    return df.where(in_date_range(key_col, start_key, end_key))
