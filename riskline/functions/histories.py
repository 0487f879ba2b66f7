"""Trailing figures of whole histories, computed in numpy.

A ticker's history has at most one row per calendar day, so a task can hold it. All figures that a job
needs are added while the history is there, so that rows go to Python once. Statistics come from
exact running sums, as in ``sliding``: values are whole numbers of ``UNIT``, and products of two have three
parts of ``BITS`` bits, the last with the sign and the rest.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from riskline.functions.dates import DAY
from riskline.functions.sliding import LARGEST, UNIT

BITS = 30
LOW = (1 << BITS) - 1


class Figures(NamedTuple):
    """Columns with their types, and what adds them to a history in date order; it may drop rows."""
    columns: Mapping[str, T.DataType]
    add: Callable[[pa.Table], pa.Table]


def extend_histories(df: DataFrame, *figures: Figures) -> DataFrame:
    """Add figures to every ticker's history, each of which can read those before it.

    All columns of ``df`` pass through Python, so select those that are needed before.
    """
    schema = T.StructType([*df.schema, *(T.StructField(*column) for f in figures for column in f.columns.items())])

    def extend(history: pa.Table) -> pa.Table:
        day = history[DAY].to_numpy()
        if (day[1:] < day[:-1]).any():
            history = history.sort_by(DAY)
        for f in figures:
            history = f.add(history)
        return history

    return df.groupBy("ticker").applyInArrow(extend, schema)


def append(history: pa.Table, columns: Mapping[str, np.ndarray | pa.Array]) -> pa.Table:
    """The history with more columns, in which NaN stands for NULL."""
    for name, values in columns.items():
        history = history.append_column(name, pa.array(values, from_pandas=True))
    return history


class Frames(NamedTuple):
    """For each row, the places of the first row of its frame and of the one after the last."""
    first: np.ndarray
    end: np.ndarray

    @classmethod
    def last_rows(cls, size: int, rows: int) -> Frames:
        end = np.arange(1, size + 1)
        return cls(np.maximum(end - rows, 0), end)

    @classmethod
    def last_days(cls, day: np.ndarray, days: int) -> Frames:
        return cls(np.searchsorted(day, day - days), np.searchsorted(day, day, "right"))

    def total(self, values: np.ndarray) -> np.ndarray:
        """The sums over the frames of whole numbers, along the last axis."""
        running = np.zeros((*values.shape[:-1], values.shape[-1] + 1), np.int64)
        np.cumsum(values, axis=-1, out=running[..., 1:])
        return running[..., self.end] - running[..., self.first]


class Values(NamedTuple):
    """A column as whole numbers; ``known`` where it has a value and ``size`` how large that is."""
    units: np.ndarray
    known: np.ndarray
    size: np.ndarray

    @classmethod
    def of(cls, column: pa.ChunkedArray, where: np.ndarray | bool = True) -> Values:
        """Values that aren't finite count as too large."""
        known, x = column.is_valid().to_numpy() & where, column.to_numpy()
        fits = known & (np.abs(x) < LARGEST)
        units = np.where(fits, x, 0.0) / UNIT
        whole = np.trunc(units)
        whole += np.where(np.abs(units - whole) >= 0.5, np.sign(units), 0.0)  # halves go away from zero, as in Spark
        return cls(whole.astype(np.int64), known, np.where(fits, np.abs(x), np.where(known, np.inf, 0.0)))


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The parts of the products of whole numbers below 2**60, lowest first."""
    (a_high, a_low), (b_high, b_low) = (a >> BITS, a & LOW), (b >> BITS, b & LOW)
    low = a_low * b_low
    middle = a_high * b_low + a_low * b_high + (low >> BITS)
    return np.stack([low & LOW, middle & LOW, a_high * b_high + (middle >> BITS)])


def mean_and_covariance(frames: Frames, a: Values, b: Values) -> tuple[np.ndarray, np.ndarray]:
    """The mean of ``a`` and the sample covariance of two columns that have values in the same rows.

    NaN for too few rows, and for frames whose products are out of range.
    """
    with np.errstate(all="ignore"):
        n, total = frames.total(a.known.astype(np.int64)), frames.total(a.units)
        large = a.known & ~((a.size * b.size < LARGEST) & np.isfinite(a.size) & np.isfinite(b.size))
        products = frames.total(product(np.where(large, 0, a.units), np.where(large, 0, b.units)))
        fits = (frames.total(large.astype(np.int64)) == 0) & (
            np.abs(products[2].astype(float)) < LARGEST / UNIT**2 / 4.0**BITS)
        # n * sum(ab) - sum(a) * sum(b) is exact up to here, so that a constant column has no deviation at all.
        low, middle, high = n * products - product(total, frames.total(b.units))
        middle += low >> BITS
        high, rest = high + (middle >> BITS), ((middle & LOW) << BITS) + (low & LOW)
        spread = np.where(high == -1, (rest - (1 << 2 * BITS)).astype(float), high * 4.0**BITS + rest)
        n = n.astype(float)
        return (np.where(fits & (n > 0), total * UNIT / n, np.nan),
                np.where(fits & (n > 1), spread * UNIT**2 / (n * (n - 1)), np.nan))
