"""Sharpe, Sortino and beta against the benchmark.

The risk-free rate and the benchmark return are per-date series: grouping
by date leaves at most one row per calendar day, so they are broadcast to
the ticker-partitioned panel and the join never shuffles the panel.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskline import settings
from riskline.functions.histories import Figures, Frames, Values, append, extend_histories, mean_and_covariance
from riskline.operators.prices import with_day

RISK_RATIOS_COLUMNS = ("date", "ticker", "sharpe_1yr", "sortino_1yr", "beta_1yr")
ROLLING_BETA_COLUMNS = ("date", "ticker", "beta_1yr", "pairs")


def role_tickers(instruments: DataFrame, role: str) -> DataFrame:
    return instruments.where(F.col("role") == role).select("ticker")


def risk_free_rate(staged: DataFrame, instruments: DataFrame,
                   role: str = settings.ROLE_RISK_FREE) -> DataFrame:
    """``date, rf_annual``: the risk-free symbol's close over 100.

    Reads prices rather than returns, so zero and negative yields count.
    One row per date.
    """
    rf = staged.join(F.broadcast(role_tickers(instruments, role)), "ticker", "left_semi")
    return rf.groupBy("date").agg((F.max("close") / F.lit(100.0)).alias("rf_annual"))


def benchmark_returns(returns: DataFrame, instruments: DataFrame,
                      role: str = settings.ROLE_BENCHMARK) -> DataFrame:
    """``date, bench_return``: the benchmark symbol's log return, one row per date."""
    b = returns.join(F.broadcast(role_tickers(instruments, role)), "ticker", "left_semi")
    return b.groupBy("date").agg(F.max("log_return").alias("bench_return"))


def attach_by_date(df: DataFrame, per_date: DataFrame) -> DataFrame:
    """Left-join a one-row-per-date series onto a panel.

    The series has at most one row per calendar day, a bound independent of
    the number of symbols, so broadcasting it is safe and keeps the panel's
    ticker partitioning and sort order.
    """
    return df.join(F.broadcast(per_date), "date", "left")


def beta_figures(days: int = settings.BETA_DAYS) -> Figures:
    """``beta_1yr`` and ``pairs`` of a history."""

    def add(history: pa.Table) -> pa.Table:
        both = history["log_return"].is_valid().to_numpy() & history["bench_return"].is_valid().to_numpy()
        own, bench = (Values.of(history[c], where=both) for c in ("log_return", "bench_return"))
        frames = Frames.last_days(history["day"].to_numpy(), days)
        variance = mean_and_covariance(frames, bench, bench)[1]
        beta = mean_and_covariance(frames, own, bench)[1] / np.where(variance == 0, np.nan, variance)
        return append(history, {"beta_1yr": beta, "pairs": frames.total(both.astype(np.int64))})

    return Figures({"beta_1yr": T.DoubleType(), "pairs": T.LongType()}, add)


def beta_columns(returns_with_bench: DataFrame, days: int = settings.BETA_DAYS) -> DataFrame:
    """Add ``beta_1yr`` and ``pairs`` over the trailing ``days`` calendar days.

    Beta is the sample covariance of the return with the benchmark over the
    sample variance of the benchmark, both over rows that have a benchmark
    return; NULL under two such rows or at zero variance.
    """
    return extend_histories(with_day(returns_with_bench), beta_figures(days))


def rolling_beta(returns: DataFrame, bench: DataFrame, days: int = settings.BETA_DAYS) -> DataFrame:
    """One-year beta for every return row, before any deviation filter."""
    return beta_columns(attach_by_date(returns, bench), days).select(*ROLLING_BETA_COLUMNS)


def ratio_columns(df: DataFrame, periods: int = settings.PERIODS_PER_YEAR) -> DataFrame:
    """Add ``sharpe_1yr`` and ``sortino_1yr`` from the 252-row statistics.

    The numerator is ``periods * mean_252d - rf_annual``; the divisors are
    ``sqrt(periods)`` times the 252-row deviation and downside deviation.
    """
    numerator = F.lit(float(periods)) * F.col("mean_252d") - F.coalesce(F.col("rf_annual"), F.lit(0.0))
    root = F.lit(math.sqrt(periods))
    return df.withColumn("sharpe_1yr", F.try_divide(numerator, root * F.col("std_252d"))).withColumn(
        "sortino_1yr", F.try_divide(numerator, root * F.col("downside_std_252d"))
    )


def require_volatility(df: DataFrame) -> DataFrame:
    """Keep rows whose deviation and downside deviation are both positive."""
    return df.where((F.col("std_252d") > 0) & (F.col("downside_std_252d") > 0))


def risk_ratios(stats: DataFrame, rf: DataFrame, bench: DataFrame,
                days: int = settings.BETA_DAYS) -> DataFrame:
    """Sharpe, Sortino and beta per ticker and day, where both deviations are positive.

    Beta is computed over every return row first and the deviation filter
    applies only afterwards, so beta's window sees the rows the filter
    drops.
    """
    df = beta_columns(attach_by_date(attach_by_date(stats, rf), bench), days)
    return require_volatility(ratio_columns(df)).select(*RISK_RATIOS_COLUMNS)


RISK_FREE_SQL = """
rf AS (
  SELECT s.date, max(s.close) / 100.0 AS rf_annual FROM staged s
  WHERE s.ticker IN (SELECT ticker FROM instruments WHERE role = 'risk_free') GROUP BY s.date
),
bench AS (
  SELECT r.date, max(r.log_return) AS bench_return FROM returns r
  WHERE r.ticker IN (SELECT ticker FROM instruments WHERE role = 'benchmark') GROUP BY r.date
)"""

ROLLING_BETA_SQL = """
beta_pairs AS (
  SELECT t.ticker, t.date, p.log_return AS r, b.bench_return AS bm
  FROM returns t
  JOIN returns p ON p.ticker = t.ticker AND p.date BETWEEN t.date - 365 AND t.date
  LEFT JOIN bench b ON b.date = p.date
),
rolling_beta AS (
  SELECT date, ticker,
         covar_samp(r, bm) / nullif(var_samp(CASE WHEN r IS NOT NULL THEN bm END), 0) AS beta_1yr,
         CAST(count(bm) AS BIGINT) AS pairs
  FROM beta_pairs GROUP BY ticker, date
)"""

RISK_RATIOS_SQL = """
risk_ratios AS (
  SELECT s.date, s.ticker,
         (252 * s.mean_252d - coalesce(rf.rf_annual, 0)) / nullif(sqrt(252) * s.std_252d, 0) AS sharpe_1yr,
         (252 * s.mean_252d - coalesce(rf.rf_annual, 0)) / nullif(sqrt(252) * s.downside_std_252d, 0) AS sortino_1yr,
         rb.beta_1yr
  FROM rolling_stats s
  LEFT JOIN rf ON rf.date = s.date
  JOIN rolling_beta rb ON rb.ticker = s.ticker AND rb.date = s.date
  WHERE s.std_252d > 0 AND s.downside_std_252d > 0
)"""
