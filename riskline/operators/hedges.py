"""How closely stocks follow a fund, and how much of the fund hedges them, for a chosen list of pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskline import settings
from riskline.functions.sliding import Trailing, with_totals
from riskline.operators.prices import with_day


def sector_fund_pairs(instruments: DataFrame) -> DataFrame:
    """Every equity with each fund of its own sector, as ``ticker`` and ``fund``."""
    funds = instruments.where(F.col("role") == settings.ROLE_SECTOR).select("sector", F.col("ticker").alias("fund"))
    return instruments.where(F.col("role") == settings.ROLE_EQUITY).select("sector", "ticker").join(
        funds, "sector").select("ticker", "fund")


def rolling_hedges(returns: DataFrame, fund_returns: DataFrame, pairs: DataFrame,
                   days: int = settings.CORRELATION_DAYS) -> DataFrame:
    """Trailing correlation and hedge ratio of each listed pair on each day on which both have a return.

    ``pairs`` holds any symbols as ``ticker`` and ``fund``; a pair listed twice counts once. Only
    listed pairs are formed: each return meets the funds of its ticker's pairs on its own
    day. The hedge ratio is the covariance over the fund's variance. Days whose window has a
    constant side are left out.
    """
    fund = fund_returns.select("date", F.col("ticker").alias("fund"), F.col("log_return").alias("fund_return"))
    rows = (returns.select("date", "ticker", F.col("log_return").alias("own_return"))
            .join(pairs.select("ticker", "fund").distinct(), "ticker").join(fund, ["fund", "date"]))
    frame, both = Trailing(days=days), ("own_return", "fund_return")
    correlation = frame.correlation(*both)
    return with_totals(with_day(rows), ["ticker", "fund"], [frame], both, [both]).where(correlation.isNotNull()).select(
        "date", "ticker", "fund", F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation)).alias("correlation_63d"),
        (frame.covariance(*both) / frame.covariance("fund_return", "fund_return")).alias("hedge_ratio"))


SECTOR_HEDGES_SQL = """
hedge_days AS (
  SELECT own.date, own.ticker, fund.ticker AS fund, own.log_return AS own_return, fund.log_return AS fund_return
  FROM (SELECT DISTINCT e.ticker, f.ticker AS fund FROM instruments e JOIN instruments f ON e.sector = f.sector
        WHERE e.role = 'equity' AND f.role = 'sector') pairs
  JOIN returns own ON own.ticker = pairs.ticker
  JOIN returns fund ON fund.ticker = pairs.fund AND fund.date = own.date
),
sector_hedges AS (
  SELECT t.date, t.ticker, t.fund,
         covar_samp(p.own_return, p.fund_return) / (stddev_samp(p.own_return) * stddev_samp(p.fund_return)) AS correlation_63d,
         covar_samp(p.own_return, p.fund_return) / var_samp(p.fund_return) AS hedge_ratio
  FROM hedge_days t JOIN hedge_days p
    ON p.ticker = t.ticker AND p.fund = t.fund AND p.date BETWEEN t.date - 90 AND t.date
  GROUP BY t.date, t.ticker, t.fund
  HAVING count(DISTINCT p.own_return) > 1 AND count(DISTINCT p.fund_return) > 1
)"""
