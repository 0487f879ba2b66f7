"""The staged price panel and daily log returns."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskline import settings
from riskline.functions.dates import DAY, day_number
from riskline.functions.windows import by_key

STG_PRICES_COLUMNS = ("date", "ticker", "sector", "close", "volume", "log_return")
DAILY_RETURNS_COLUMNS = ("date", "ticker", "sector", "log_return")


def with_day(df: DataFrame) -> DataFrame:
    return df if DAY in df.columns else df.withColumn(DAY, day_number("date"))


def map_sector(df: DataFrame, instruments: DataFrame) -> DataFrame:
    """Attach each ticker's sector, ``Unknown`` when it has none.

    The instruments table has one row per ticker, so the left join never
    multiplies rows; the planner broadcasts it when small and otherwise
    joins on the ``ticker`` partitioning the panel already has.
    """
    sectors = instruments.select("ticker", F.col("sector").alias("_sector"))
    return df.join(sectors, "ticker", "left").withColumn(
        "sector", F.coalesce(F.col("_sector"), F.lit(settings.UNKNOWN_SECTOR))
    ).drop("_sector")


def log_returns(df: DataFrame) -> DataFrame:
    """``ln(close / previous close)`` per ticker, NULL unless both are positive.

    The previous close is the ticker's row with the greatest earlier date,
    so a missing date does not break the chain and one bad close removes two
    returns.
    """
    df = with_day(df)
    prev = F.lag("close").over(by_key("ticker"))
    ok = (F.col("close") > 0) & (prev > 0)
    return df.withColumn("log_return", F.when(ok, F.log(F.col("close") / prev)))


def stg_prices(curated: DataFrame, instruments: DataFrame) -> DataFrame:
    """Staged panel: curated closes with sector labels and log returns.

    Keeps the integer ``day`` column for later windows; select
    ``STG_PRICES_COLUMNS`` for the published table.
    """
    staged = log_returns(map_sector(with_day(curated), instruments))
    return staged.select(*STG_PRICES_COLUMNS, DAY)


def daily_returns(staged: DataFrame) -> DataFrame:
    """Staged rows that have a return."""
    cols = [*DAILY_RETURNS_COLUMNS] + ([DAY] if DAY in staged.columns else [])
    return staged.where(F.col("log_return").isNotNull()).select(*cols)


def default_universe(instruments: DataFrame) -> DataFrame:
    """The market and sector symbols: every ticker whose role is not equity."""
    return instruments.where(F.col("role") != settings.ROLE_EQUITY).select("ticker")


def universe_rows(prices: DataFrame, instruments: DataFrame,
                  tickers: Sequence[str] | DataFrame | None = None,
                  start: date | str = "2020-01-01",
                  end: date | str | None = "2025-12-31") -> DataFrame:
    """Price rows of a symbol list from ``start`` up to, not including, ``end``.

    ``tickers`` is a list of symbols, a one-column DataFrame of them, or
    ``None`` for the non-equity universe. Curation works within a ticker and
    date, so landed rows can be filtered before it with the same result.
    """
    rows = prices.where(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        rows = rows.where(F.col("date") < F.lit(end).cast("date"))
    if tickers is None:
        tickers = default_universe(instruments)
    if isinstance(tickers, DataFrame):
        rows = rows.join(tickers.select("ticker").distinct(), "ticker", "left_semi")
    else:
        rows = rows.where(F.col("ticker").isin(list(tickers)))
    return rows


def select_universe(curated: DataFrame, instruments: DataFrame,
                    tickers: Sequence[str] | DataFrame | None = None,
                    start: date | str = "2020-01-01",
                    end: date | str | None = "2025-12-31") -> DataFrame:
    """Stage a symbol list and date range as if only that slice had landed.

    The date filter is applied before the return window, so each ticker's
    first kept row has no return.
    """
    return stg_prices(universe_rows(curated, instruments, tickers, start, end), instruments)


STAGED_PRICES_SQL = """
staged AS (
  SELECT c.date, c.ticker, coalesce(i.sector, 'Unknown') AS sector, c.close, c.volume,
         CASE WHEN c.close > 0 AND lag(c.close) OVER w > 0
              THEN ln(c.close / lag(c.close) OVER w) END AS log_return
  FROM curated c LEFT JOIN instruments i ON i.ticker = c.ticker
  WINDOW w AS (PARTITION BY c.ticker ORDER BY c.date)
),
returns AS (
  SELECT date, ticker, sector, log_return FROM staged WHERE log_return IS NOT NULL
)"""
