"""Window specifications.

``trailing_rows(n)`` is the last ``n`` rows up to and including the current
one; ``trailing_days(n)`` is every row dated from ``n`` days before the
current row to the current row, both ends included. Both order by the integer
``day`` column, so windows over the same key share one exchange and one sort.
"""

from __future__ import annotations

from pyspark.sql import Window, WindowSpec

from riskline.functions.dates import DAY


def by_key(*keys: str) -> WindowSpec:
    """Rows of one key (a ticker, a pair) in date order."""
    return Window.partitionBy(*keys).orderBy(DAY)


def trailing_rows(n: int, *keys: str) -> WindowSpec:
    return by_key(*(keys or ("ticker",))).rowsBetween(-(n - 1), Window.currentRow)


def trailing_days(n: int, *keys: str) -> WindowSpec:
    return by_key(*(keys or ("ticker",))).rangeBetween(-n, Window.currentRow)


def running_total(*keys: str) -> WindowSpec:
    return by_key(*(keys or ("ticker",))).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def calendar_order() -> WindowSpec:
    """The macro calendar in date order, as one sequence.

    Only used on the wide macro calendar, which has at most one row per
    calendar day (about 370 rows a year), so one ordered partition is small
    whatever the size of the price data.
    """
    return Window.orderBy(DAY)
