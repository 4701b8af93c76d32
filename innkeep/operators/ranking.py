"""Top-n selection with deterministic tie-breaking.

``orderBy(...).limit(n)`` plans as a per-partition top-n followed by a merge
of at most n rows per partition, so no task ever holds more than n rows per
input partition. Numbering the chosen rows afterwards runs over n rows only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bounds of the dashboard's "top N" control.
MIN_TOP_N = 5
MAX_TOP_N = 30


def check_top_n(n: int, low: int = MIN_TOP_N, high: int = MAX_TOP_N) -> int:
    if not isinstance(n, int) or n < low or n > high:
        raise ValueError(f"n must be an integer from {low} to {high}, got {n!r}")
    return n


def top_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows by ``order``; ``order`` must break every tie."""
    return df.orderBy(*order).limit(n)


def with_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number rows 1..k by ``order``. Only for small, already-limited frames."""
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_groups(df: DataFrame, group_cols: Sequence[str], totals: DataFrame, order: Sequence[Column],
               n: int) -> DataFrame:
    """Keep every row of ``df`` whose group is among the ``n`` best of ``totals``.

    ``totals`` holds one row per group. The chosen keys are at most ``n`` rows,
    so Spark joins them back as it sees fit.
    """
    chosen = top_n(totals, order, n).select(*group_cols)
    return df.join(chosen, list(group_cols), "left_semi")
