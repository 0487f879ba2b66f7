"""Rolling means, volatilities and downside deviation over return rows."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskline import settings
from riskline.functions.histories import Figures, Frames, Values, append, extend_histories, mean_and_covariance
from riskline.functions.windows import running_total
from riskline.operators.prices import with_day

ROLLING_STATS_COLUMNS = (
    "date", "ticker", "sector", "log_return",
    "mean_21d", "std_21d", "mean_63d", "std_63d", "mean_252d", "std_252d",
    "downside_return", "downside_std_252d",
)
ANNUALIZED_COLUMNS = ("date", "ticker", "annual_return", "annual_volatility")
CUMULATIVE_COLUMNS = ("date", "ticker", "cumulative_return")


def rolling_figures(rows: Sequence[int] = settings.ROLLING_ROWS, downside_rows: int = settings.RATIO_ROWS) -> Figures:
    """The statistics of ``rolling_stats`` of a history."""
    names = ["downside_return", *(f"{kind}_{n}d" for n in rows for kind in ("mean", "std")), f"downside_std_{downside_rows}d"]

    def add(history: pa.Table) -> pa.Table:
        column = history["log_return"]
        loss = column.to_numpy() < 0
        returns, losses = Values.of(column), Values.of(column, where=loss)
        found = [np.where(loss, column.to_numpy(), np.nan)]
        for n in rows:
            mean, variance = mean_and_covariance(Frames.last_rows(len(loss), n), returns, returns)
            found += [mean, np.sqrt(variance)]
        found.append(np.sqrt(mean_and_covariance(Frames.last_rows(len(loss), downside_rows), losses, losses)[1]))
        return append(history, dict(zip(names, found, strict=True)))

    return Figures(dict.fromkeys(names, T.DoubleType()), add)


def rolling_stats(returns: DataFrame, rows: Sequence[int] = settings.ROLLING_ROWS,
                  downside_rows: int = settings.RATIO_ROWS) -> DataFrame:
    """Trailing means and sample deviations over the last n return rows.

    Frames count rows, not calendar days, and are partial at the start of a
    ticker's history. The return counts as ``downside_return`` when it is a loss.
    Work per row is constant whatever the frames' length.
    """
    return extend_histories(with_day(returns), rolling_figures(rows, downside_rows))


def annualize(mean: str = "mean_252d", std: str = "std_252d",
              periods: int = settings.PERIODS_PER_YEAR) -> list:
    """Annual return ``periods * mean`` and volatility ``sqrt(periods) * std``."""
    return [
        (F.lit(float(periods)) * F.col(mean)).alias("annual_return"),
        (F.sqrt(F.lit(float(periods))) * F.col(std)).alias("annual_volatility"),
    ]


def annualized_stats(stats: DataFrame) -> DataFrame:
    """Annualised mean return and volatility from the 252-row statistics."""
    return stats.select("date", "ticker", *annualize())


def cumulative_returns(returns: DataFrame) -> DataFrame:
    """Compounded return since a ticker's first return: ``exp(sum r) - 1``."""
    df = with_day(returns)
    total = F.sum("log_return").over(running_total("ticker"))
    return df.select("date", "ticker", (F.exp(total) - F.lit(1.0)).alias("cumulative_return"))


ROLLING_STATS_SQL = """
rolling_stats AS (
  SELECT date, ticker, sector, log_return,
         avg(log_return) OVER w21 AS mean_21d, stddev_samp(log_return) OVER w21 AS std_21d,
         avg(log_return) OVER w63 AS mean_63d, stddev_samp(log_return) OVER w63 AS std_63d,
         avg(log_return) OVER w252 AS mean_252d, stddev_samp(log_return) OVER w252 AS std_252d,
         CASE WHEN log_return < 0 THEN log_return END AS downside_return,
         stddev_samp(CASE WHEN log_return < 0 THEN log_return END) OVER w252 AS downside_std_252d
  FROM returns
  WINDOW w21 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW),
         w63 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 62 PRECEDING AND CURRENT ROW),
         w252 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 251 PRECEDING AND CURRENT ROW)
)"""

