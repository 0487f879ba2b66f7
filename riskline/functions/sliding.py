"""Trailing means, deviations and covariances in constant work per row.

Spark evaluates a sliding frame anew for every row, which reads each value once
for every frame that holds it. Here the sum over a frame is the difference of two
running sums: the one up to the current row, and the one up to the last row
before the frame. Running sums cost one addition per row whatever the frame's length.

Differences of floating-point sums lose digits and would turn the zero deviation of
a constant series into a small positive one. So values are counted in units of 1e-15
as whole numbers, and sums of values and of their products are exact. A frame whose products add
up to 1,000 or more is out of their range and gives NULL, as does one with a value
that isn't finite; for daily log returns that takes a price that grows a billionfold in a day.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from riskline.functions.windows import by_key

#: Values are counted in these units, up to ``LARGEST``.
UNIT = 1e-15
LARGEST = 1000
# The digits are chosen so that Spark computes ``_spread`` without rounding.
VALUE = "decimal(18,0)"
PRODUCT = "decimal(33,0)"
PRODUCT_TOTAL = "decimal(37,0)"
COUNT = "decimal(4,0)"


class Trailing(NamedTuple):
    """The last ``rows`` rows with the current one, or the last ``days`` days and the current one.

    Its statistics are sample statistics. They read the totals that ``with_totals`` adds for the columns
    they name. Rows without a value are skipped; two columns must both have one or neither.
    """
    rows: int | None = None
    days: int | None = None

    def before(self, order: WindowSpec) -> WindowSpec:
        """All rows that come before the frame."""
        start = Window.unboundedPreceding
        return order.rowsBetween(start, -self.rows) if self.rows else order.rangeBetween(start, -self.days - 1)

    def _sum(self, *columns: str) -> Column:
        until, before = F.col(_name("sum", *columns)), F.col(_name("sum", *columns, frame=self))
        return until - F.coalesce(before, F.lit(0).cast("decimal(1,0)" if len(columns) > 1 else "bigint"))

    def _spread(self, a: str, b: str) -> Column:
        """``n * sum(ab) - sum(a) * sum(b)``: exact, and only then a double."""
        sums = self._sum(a).try_cast(VALUE) * self._sum(b).try_cast(VALUE)
        products = self.count(a).try_cast(COUNT) * self._sum(a, b).try_cast(PRODUCT)
        return (products - sums).cast("double") * UNIT**2

    def count(self, value: str) -> Column:
        return F.col(_name("count", value)) - F.col(_name("count", value, frame=self))

    def mean(self, value: str) -> Column:
        known = self._sum(value, value).try_cast(PRODUCT).isNotNull()
        return F.when(known, F.try_divide(self._sum(value) * F.lit(UNIT), self.count(value)))

    def covariance(self, a: str, b: str) -> Column:
        """NULL for fewer than two rows."""
        n = self.count(a).cast("double")
        return F.when(n > 1, self._spread(a, b) / (n * (n - 1)))

    def deviation(self, value: str) -> Column:
        return F.sqrt(self.covariance(value, value))

    def correlation(self, a: str, b: str) -> Column:
        """NULL for fewer than two rows or if either column is constant."""
        return F.try_divide(self._spread(a, b), F.sqrt(self._spread(a, a)) * F.sqrt(self._spread(b, b)))


def _name(kind: str, *columns: str, frame: Trailing | None = None) -> str:
    return "_total " + " ".join([kind, *sorted(columns), *map(str, frame or ())])


def with_totals(df: DataFrame, keys: Iterable[str], frames: Iterable[Trailing], columns: Iterable[str],
                pairs: Iterable[tuple[str, str]] = ()) -> DataFrame:
    """Add the running totals from which the frames compute statistics of columns and of pairs of columns.

    ``without_totals`` drops them again. All totals come from one window operator.
    """
    columns, order = list(columns), by_key(*keys)
    pairs = [*zip(columns, columns, strict=True), *pairs]
    # A value that is too large or not finite takes every frame that holds it out of range.
    df = df.withColumns({_name("exact", c): F.when(F.abs(c) < LARGEST, F.round(F.col(c) / UNIT)).when(
        F.col(c).isNotNull(), LARGEST / UNIT - 1000).cast("bigint") for c in columns})
    df = df.withColumns({_name("exact", a, b): F.col(_name("exact", a)).cast(VALUE) * F.col(_name("exact", b)).cast(VALUE)
                         for a, b in pairs})
    until = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = {}
    for frame, window in [(None, until), *((f, f.before(order)) for f in frames)]:
        totals |= {_name("count", c, frame=frame): F.count(c).over(window) for c in columns}
        totals |= {_name("sum", c, frame=frame): F.sum(_name("exact", c)).over(window) for c in columns}
        totals |= {_name("sum", *p, frame=frame): F.sum(_name("exact", *p)).over(window).try_cast(PRODUCT_TOTAL) for p in pairs}
    return df.withColumns(totals)


def without_totals(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("_total ")])
