"""Column expressions shared by every job; all run inside Spark's code generation."""

from innkeep.functions.dates import (
    CALENDAR_END, CALENDAR_START, date_key, day_type, is_weekend, key_month, key_to_date,
    key_year, midnight, period, to_key,
)
from innkeep.functions.money import (
    CENTS, TOTAL, as_total, cents_to_dollars, pct, ratio, round_half_even, round_half_up,
    to_cents, total, whole_dollars,
)
from innkeep.functions.text import blank, normalise, strip

__all__ = [
    "CALENDAR_END", "CALENDAR_START", "CENTS", "TOTAL", "as_total", "blank", "cents_to_dollars",
    "date_key", "day_type", "is_weekend", "key_month", "key_to_date", "key_year", "midnight",
    "normalise", "pct", "period", "ratio", "round_half_even", "round_half_up", "strip",
    "to_cents", "to_key", "total", "whole_dollars",
]
