"""The macro overlay, the latest-day summary and the analysis reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskline import settings

OVERLAY_COLUMNS = (
    "date", "ticker", "sector", "var_95", "var_99", "cvar_95", "sharpe_1yr", "sortino_1yr",
    "beta_1yr", "drawdown_pct", "days_underwater_1yr", "fed_funds_rate", "cpi_level", "cpi_yoy",
    "vix_level", "yield_curve_10y_2y", "high_yield_spread", "regime_label",
)
OVERLAY_MACRO_COLUMNS = (
    "fed_funds_rate", "cpi_level", "cpi_yoy", "vix_level", "yield_curve_10y_2y",
    "high_yield_spread", "regime_label",
)
SUMMARY_COLUMNS = (
    "ticker", "sector", "current_var_95", "current_sharpe", "current_beta",
    "current_drawdown", "current_regime",
)


def regime_by_date(regimes: DataFrame) -> DataFrame:
    """The overlay's macro columns keyed by date (one row per calendar date)."""
    return regimes.select("date", *OVERLAY_MACRO_COLUMNS)


def macro_overlay(returns: DataFrame, tail: DataFrame, ratios: DataFrame, dd: DataFrame,
                  regimes: DataFrame) -> DataFrame:
    """Every return row with its tail risk, ratios, drawdown and regime.

    This is the general form for separately stored marts: three left joins
    on ``(ticker, date)`` and a broadcast join of the one-row-per-date macro
    table. When the marts are computed in the same job, the fused panel in
    ``riskline.plans.panel`` produces the same rows with no join at all.
    """
    df = returns.select("date", "ticker", "sector")
    df = df.join(tail.select("date", "ticker", "var_95", "var_99", "cvar_95"), ["ticker", "date"], "left")
    df = df.join(ratios.select("date", "ticker", "sharpe_1yr", "sortino_1yr", "beta_1yr"),
                 ["ticker", "date"], "left")
    df = df.join(dd.select("date", "ticker", "drawdown_pct", "days_underwater_1yr"), ["ticker", "date"], "left")
    df = df.join(F.broadcast(regime_by_date(regimes)), "date", "left")
    return df.select(*OVERLAY_COLUMNS)


def latest_date(df: DataFrame) -> DataFrame:
    """One row holding the greatest date of ``df``."""
    return df.agg(F.max("date").alias("date"))


def sector_summary(overlay: DataFrame, instruments: DataFrame, last_date: DataFrame | None = None,
                   exclude_roles: Sequence[str] = settings.MARKET_ROLES) -> DataFrame:
    """Latest-day risk figures of every non-market ticker priced on the last date.

    The last date is taken over all tickers, market symbols included, before
    the exclusion, so a stale ticker disappears. ``last_date`` may be given
    as a one-row frame computed from a cheaper source with the same dates.
    Tickers without an instruments row stay.
    """
    last = latest_date(overlay) if last_date is None else last_date
    rows = overlay.join(F.broadcast(last), "date", "left_semi")
    market = instruments.where(F.col("role").isin(list(exclude_roles))).select("ticker")
    rows = rows.join(F.broadcast(market), "ticker", "left_anti")
    return rows.select(
        "ticker", "sector",
        F.col("var_95").alias("current_var_95"),
        F.col("sharpe_1yr").alias("current_sharpe"),
        F.col("beta_1yr").alias("current_beta"),
        F.col("drawdown_pct").alias("current_drawdown"),
        F.col("regime_label").alias("current_regime"),
    )


def regime_counts(overlay: DataFrame) -> DataFrame:
    """Ticker-days per regime label, most frequent first."""
    return (
        overlay.where(F.col("regime_label").isNotNull())
        .groupBy("regime_label").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), "regime_label")
    )


def metric_by_regime(overlay: DataFrame, metric: str = "sharpe_1yr", name: str = "mean_sharpe") -> DataFrame:
    """Mean of a metric per regime and ticker, over rows with a label."""
    return overlay.where(F.col("regime_label").isNotNull()).groupBy("regime_label", "ticker").agg(
        F.avg(metric).alias(name)
    )


def var_by_regime(overlay: DataFrame) -> DataFrame:
    """Row count, mean 95% VaR and mean drawdown per regime and ticker."""
    return overlay.where(F.col("regime_label").isNotNull()).groupBy("regime_label", "ticker").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("var_95").alias("mean_var_95"),
        F.avg("drawdown_pct").alias("mean_drawdown"),
    )


def date_coverage(marts: Mapping[str, DataFrame]) -> DataFrame:
    """First and last date of each mart, NULL for an empty one."""
    parts = [
        df.agg(F.min("date").alias("min_date"), F.max("date").alias("max_date")).select(
            F.lit(name).alias("table"), "min_date", "max_date"
        )
        for name, df in marts.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def slice_series(df: DataFrame, tickers: Sequence[str] | DataFrame, start=None, end=None) -> DataFrame:
    """Rows of the given symbols inside a closed date range."""
    if isinstance(tickers, DataFrame):
        out = df.join(tickers.select("ticker").distinct(), "ticker", "left_semi")
    else:
        out = df.where(F.col("ticker").isin(list(tickers)))
    if start is not None:
        out = out.where(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        out = out.where(F.col("date") <= F.lit(end).cast("date"))
    return out.select(*df.columns)


def order_by_date(df: DataFrame, keys: Sequence[str] = (), within_partitions: bool = False) -> DataFrame:
    """Ascending date order, globally or within each key (for output only).

    A global order is a range-partitioned sort; ``within_partitions`` sorts
    each partition instead (no shuffle), which is enough when the frame is
    already partitioned by the keys, as the per-ticker tables are.
    """
    cols = [*keys, "date"]
    return df.sortWithinPartitions(*cols) if within_partitions else df.orderBy(*cols)


MACRO_OVERLAY_SQL = """
macro_overlay AS (
  SELECT r.date, r.ticker, r.sector, v.var_95, v.var_99, v.cvar_95, k.sharpe_1yr, k.sortino_1yr,
         k.beta_1yr, d.drawdown_pct, d.days_underwater_1yr, m.fed_funds_rate, m.cpi_level, m.cpi_yoy,
         m.vix_level, m.yield_curve_10y_2y, m.high_yield_spread, m.regime_label
  FROM returns r
  LEFT JOIN var_cvar v ON v.ticker = r.ticker AND v.date = r.date
  LEFT JOIN risk_ratios k ON k.ticker = r.ticker AND k.date = r.date
  LEFT JOIN drawdown d ON d.ticker = r.ticker AND d.date = r.date
  LEFT JOIN macro_regimes m ON m.date = r.date
)"""

SECTOR_SUMMARY_SQL = """
sector_summary AS (
  SELECT o.ticker, o.sector, o.var_95 AS current_var_95, o.sharpe_1yr AS current_sharpe,
         o.beta_1yr AS current_beta, o.drawdown_pct AS current_drawdown, o.regime_label AS current_regime
  FROM macro_overlay o
  WHERE o.date = (SELECT max(date) FROM macro_overlay)
    AND o.ticker NOT IN (SELECT ticker FROM instruments WHERE role IN ('benchmark', 'treasury', 'risk_free'))
)"""
