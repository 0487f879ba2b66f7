"""Column expressions and window specifications shared by the operators."""

from riskline.functions.dates import day_number, parse_iso_date
from riskline.functions.sliding import Trailing, with_totals, without_totals
from riskline.functions.windows import (
    by_key,
    calendar_order,
    trailing_days,
    trailing_rows,
    running_total,
)

__all__ = [
    "Trailing",
    "by_key",
    "calendar_order",
    "day_number",
    "parse_iso_date",
    "running_total",
    "trailing_days",
    "trailing_rows",
    "with_totals",
    "without_totals",
]
