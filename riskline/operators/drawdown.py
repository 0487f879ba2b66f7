"""Drawdown from the trailing peak close.

Frames here count price rows (first days and NULL closes included), unlike
the return windows, so drawdown is computed on the staged panel before rows
without a return are dropped.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskline import settings
from riskline.functions.histories import Figures, Frames, append, extend_histories
from riskline.functions.windows import trailing_rows
from riskline.operators.prices import with_day

DRAWDOWN_COLUMNS = ("date", "ticker", "drawdown_pct", "days_underwater_1yr")
WORST_DRAWDOWN_COLUMNS = ("date", "ticker", "max_drawdown_1yr")


def drawdown_figures(rows: int = settings.DRAWDOWN_ROWS) -> Figures:
    """``rolling_peak``, ``drawdown_pct`` and ``days_underwater_1yr`` of a history."""

    def add(history: pa.Table) -> pa.Table:
        known, close = history["close"].is_valid().to_numpy(), history["close"].to_numpy()
        padded = np.concatenate([np.full(rows - 1, -np.inf), np.where(known, close, -np.inf)])
        peak = sliding_window_view(padded, rows).max(axis=1)
        frames = Frames.last_rows(len(close), rows)
        priced = frames.total(known.astype(np.int64)) > 0
        with np.errstate(all="ignore"):
            fall = (close - peak) / peak
        has_fall = known & (peak != 0)
        underwater = frames.total((has_fall & (fall < 0)).astype(np.int64))
        return append(history, {"rolling_peak": pa.array(peak, mask=~priced), "drawdown_pct": pa.array(fall, mask=~has_fall),
                                "days_underwater_1yr": underwater})

    return Figures({"rolling_peak": T.DoubleType(), "drawdown_pct": T.DoubleType(), "days_underwater_1yr": T.LongType()}, add)


def drawdown_columns(prices: DataFrame, rows: int = settings.DRAWDOWN_ROWS) -> DataFrame:
    """Add ``rolling_peak``, ``drawdown_pct`` and ``days_underwater_1yr``.

    ``drawdown_pct = (close - peak) / peak`` with the peak the greatest close
    of the last ``rows`` price rows; NULL on a NULL close or a zero peak.
    Days underwater counts the frame's rows with a negative drawdown (a
    count, not a streak).
    """
    return extend_histories(with_day(prices), drawdown_figures(rows))


def drawdown(prices: DataFrame, rows: int = settings.DRAWDOWN_ROWS) -> DataFrame:
    """Drawdown and days underwater per ticker and price day."""
    needed = with_day(prices).select("date", "ticker", "day", "close")
    return drawdown_columns(needed, rows).select(*DRAWDOWN_COLUMNS)


def worst_drawdown_columns(dd: DataFrame, rows: int = settings.DRAWDOWN_ROWS) -> DataFrame:
    """Add ``max_drawdown_1yr``: the deepest drawdown of the last ``rows`` rows."""
    df = with_day(dd)
    return df.withColumn("max_drawdown_1yr", F.min("drawdown_pct").over(trailing_rows(rows, "ticker")))


def worst_drawdown_1yr(dd: DataFrame, rows: int = settings.DRAWDOWN_ROWS) -> DataFrame:
    """Rolling maximum drawdown per ticker and day."""
    return worst_drawdown_columns(dd, rows).select(*WORST_DRAWDOWN_COLUMNS)


DRAWDOWN_SQL = """
dd_peak AS (
  SELECT date, ticker, close,
         max(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 251 PRECEDING AND CURRENT ROW) AS peak
  FROM staged
),
dd_pct AS (
  SELECT date, ticker, (close - peak) / nullif(peak, 0) AS drawdown_pct FROM dd_peak
),
drawdown AS (
  SELECT date, ticker, drawdown_pct,
         CAST(sum(CASE WHEN drawdown_pct < 0 THEN 1 ELSE 0 END)
              OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 251 PRECEDING AND CURRENT ROW) AS BIGINT)
           AS days_underwater_1yr
  FROM dd_pct
)"""

WORST_DRAWDOWN_SQL = """
worst_drawdown AS (
  SELECT date, ticker,
         min(drawdown_pct) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 251 PRECEDING AND CURRENT ROW)
           AS max_drawdown_1yr
  FROM drawdown
)"""
