"""Runnable jobs: one function per published table, check or report.

Every job takes a Spark session and the folder holding the input tables
and returns a lazy DataFrame with the job's published columns. Jobs that
write files take an output folder; without one they write under the
session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline import settings
from riskline.operators import (
    correlation, curate, drawdown, hedges, macro, portfolio, prices, quality, regimes, reports, rolling, stress, tail,
)
from riskline.operators.curate import CURATED_COLUMNS
from riskline.plans import publish, restated
from riskline.plans.models import RiskModels
from riskline.session import scratch_path
from riskline.sources import files, landing, quarantine
from riskline.sources.tables import Tables


def models(spark: SparkSession, root: str) -> RiskModels:
    return RiskModels(Tables(spark, root))


# Landing and curation.

def land_price_files(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).landed_prices


def land_macro_files(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).landed_macro


def normalize_headers(spark: SparkSession, root: str) -> DataFrame:
    return landing.normalize_headers(Tables(spark, root).landings)


def landing_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return landing.landing_reconciliation(t.landings, t.bars)


def upsert_prices(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).curated.select(*CURATED_COLUMNS)


# Raw-data checks.

def missing_close_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.missing_close_check(models(spark, root).landed_prices)


def latest_date_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.latest_date_check(models(spark, root).landed_prices)


def ticker_count_check(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return quality.ticker_count_check(m.landed_prices, m.tables.instruments)


def series_count_check(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return quality.series_count_check(m.landed_macro, m.tables.macro_series)


def approx_ticker_count(spark: SparkSession, root: str) -> DataFrame:
    return quality.approx_ticker_count(models(spark, root).landed_prices)


def price_key_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return quality.price_key_duplicates(models(spark, root).landed_prices)


def quality_gate(spark: SparkSession, root: str, enforce: bool = True) -> DataFrame:
    """The four-row gate report; with ``enforce`` a failing check raises after the report is written."""
    return models(spark, root).gate(enforce=enforce, report_path=scratch_path(spark, "quality-gate"))


def quality_gate_report(spark: SparkSession, root: str) -> DataFrame:
    """The gate's four-row report without stopping the run (lazy, never raises)."""
    m = models(spark, root)
    return quality.gate_report(m.landed_prices, m.landed_macro, m.tables.instruments, m.tables.macro_series)


# Staging and intermediate tables.

def stg_prices(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).staged.select(*prices.STG_PRICES_COLUMNS)


def daily_returns(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).returns.select(*prices.DAILY_RETURNS_COLUMNS)


def select_universe(spark: SparkSession, root: str, tickers=None, start="2020-01-01",
                    end="2025-12-31") -> DataFrame:
    m = models(spark, root)
    rows = prices.universe_rows(m.landed_prices, m.tables.instruments, tickers, start, end)
    out = prices.stg_prices(curate.upsert_prices(rows), m.tables.instruments)
    return out.select(*prices.STG_PRICES_COLUMNS)


def rolling_stats(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).rolling.select(*rolling.ROLLING_STATS_COLUMNS)


def annualized_stats(spark: SparkSession, root: str) -> DataFrame:
    return rolling.annualized_stats(models(spark, root).rolling)


def cumulative_returns(spark: SparkSession, root: str) -> DataFrame:
    return rolling.cumulative_returns(models(spark, root).returns)


def stg_macro(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).stg_macro.orderBy("date")


def macro_regimes(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).regimes


def policy_rate_change(spark: SparkSession, root: str) -> DataFrame:
    return macro.policy_rate_change(models(spark, root).stg_macro)


def macro_regimes_filled(spark: SparkSession, root: str) -> DataFrame:
    return macro.macro_regimes_filled(models(spark, root).stg_macro)


# Marts.

def var_cvar(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).var_cvar


def approx_var(spark: SparkSession, root: str) -> DataFrame:
    return tail.approx_var(models(spark, root).returns)


def risk_ratios(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).risk_ratios


def rolling_beta(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    from riskline.operators.ratios import rolling_beta as beta
    return beta(m.returns, m.benchmark)


def drawdown_mart(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).drawdown


def worst_drawdown_1yr(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return drawdown.worst_drawdown_1yr(drawdown.drawdown_columns(m.staged))


def sector_correlation(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).correlation


def pair_return_panel(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return correlation.pair_return_panel(m.sector_returns, m.tables.instruments)


def pair_correlation_series(spark: SparkSession, root: str, etf_1: str = settings.CORRELATION_PAIR[0],
                            etf_2: str = settings.CORRELATION_PAIR[1], start=None, end=None) -> DataFrame:
    """One pair's rolling correlation."""
    m = models(spark, root)
    return correlation.pair_correlation_series(m.sector_returns, m.tables.instruments, etf_1, etf_2, start, end)


def correlation_spikes(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    """Days where a sector pair's rolling correlation jumps by at least ``threshold``."""
    return correlation.correlation_spikes(models(spark, root).correlation, threshold)


def mean_correlation_by_date(spark: SparkSession, root: str) -> DataFrame:
    return correlation.mean_correlation_by_date(models(spark, root).correlation)


def period_correlation(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return correlation.period_correlation(m.correlation, m.tables.episodes)


def sector_hedges(spark: SparkSession, root: str, pairs: DataFrame | None = None) -> DataFrame:
    """How closely each stock follows a fund; by default every stock with the fund of its sector."""
    m = models(spark, root)
    pairs = hedges.sector_fund_pairs(m.tables.instruments) if pairs is None else pairs
    funds = m.only(pairs.select(F.col("fund").alias("ticker")))
    return hedges.rolling_hedges(m.returns, funds.returns, pairs)


def macro_overlay(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).overlay


def sector_summary(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).summary


def latest_risk_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Each ticker's latest risk figures on its own last return date."""
    return models(spark, root).latest_snapshot


# Reports over the marts.

def slice_series(spark: SparkSession, root: str, tickers=None, start=None, end=None) -> DataFrame:
    """Tail-risk series of a symbol list; by default the benchmark."""
    m = models(spark, root)
    if tickers is None:
        tickers = m.tables.instruments.where(F.col("role") == settings.ROLE_BENCHMARK).select("ticker")
    if not isinstance(tickers, DataFrame):
        tickers = spark.createDataFrame([(t,) for t in tickers], "ticker string")
    return reports.slice_series(m.only(tickers).var_cvar, tickers, start, end)


def regime_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.regime_counts(models(spark, root).overlay)


def metric_by_regime(spark: SparkSession, root: str) -> DataFrame:
    return reports.metric_by_regime(models(spark, root).overlay)


def var_by_regime(spark: SparkSession, root: str) -> DataFrame:
    return reports.var_by_regime(models(spark, root).overlay)


def shared_models(spark: SparkSession, root: str, with_rolling: bool = True) -> RiskModels:
    """Models for jobs that read several marts: every price row is stored once
    with all its figures, and every mart is derived from that table. Jobs that read
    only marts can do without the rolling statistics."""
    found = RiskModels(Tables(spark, root), with_rolling=with_rolling)
    found.store("price_panel")
    return found


def date_coverage(spark: SparkSession, root: str) -> DataFrame:
    m = shared_models(spark, root, with_rolling=False)
    return reports.date_coverage({
        "mart_var_cvar": m.var_cvar,
        "mart_risk_ratios": m.risk_ratios,
        "mart_drawdown": m.drawdown,
        "mart_correlation": m.correlation,
        "mart_macro_overlay": m.overlay,
    })


def underwater_spells(spark: SparkSession, root: str) -> DataFrame:
    return stress.underwater_spells(models(spark, root).drawdown)


def episode_stress_report(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return stress.episode_stress_report(m.staged, m.tables.episodes)


def var_backtest(spark: SparkSession, root: str) -> DataFrame:
    return stress.var_backtest(models(spark, root).returns)


def diversification_ratio(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return portfolio.diversification_ratio(m.returns, m.tables.instruments)


def regime_spells(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return regimes.regime_spells(macro.macro_regimes_filled(m.stg_macro), m.benchmark)


def restated_risk(spark: SparkSession, root: str, cutoff=None) -> DataFrame:
    return restated.restated_risk(models(spark, root), cutoff)


# Model checks.

def overlay_missing_regime(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return quality.overlay_missing_regime(m.returns, m.regimes)


def summary_unique_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.summary_unique_check(models(spark, root).summary)


def regime_values_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.regime_values_check(models(spark, root).regimes)


def beta_range_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.beta_range_check(models(spark, root).risk_ratios)


def ratios_defined_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.ratios_defined_check(models(spark, root).risk_ratios)


def var_sign_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.var_sign_check(models(spark, root).var_cvar)


def benchmark_beta_check(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    benchmark = m.tables.instruments.where(F.col("role") == settings.ROLE_BENCHMARK)
    return quality.benchmark_beta_check(m.only(benchmark).risk_ratios, m.tables.instruments)


def mart_tests(spark: SparkSession, root: str) -> DataFrame:
    """Failing rows of every model test; the rolling statistics are tested, but no later step reads them."""
    m = RiskModels(Tables(spark, root), with_rolling=True)
    m.store("price_panel", tests_only=rolling.rolling_figures().columns)
    return m.run_tests()


# Files and named tables.

def publish_models(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Make every model readable by its name; one row per model."""
    return publish.publish_models(models(spark, root), shared_models(spark, root),
                                  warehouse or scratch_path(spark, "published"))


def save_macro_series(spark: SparkSession, root: str, series_ids=settings.MACRO_SERIES_IDS, start="2020-01-01",
                      out: str | None = None) -> DataFrame:
    """Write chosen macro series as CSV, one folder each, and read them back."""
    return files.write_macro_series(models(spark, root).landed_macro, series_ids, start,
                                    out or scratch_path(spark, "macro-files"))



def quarantine_prices(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Part the landed prices into a clean and a quarantine table; returns the latter."""
    m = models(spark, root)
    return quarantine.quarantine_prices(m.landed_prices, m.tables.instruments, out or scratch_path(spark, "quarantine"))


def write_series_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or scratch_path(spark, "series-files")
    return files.write_series_files(models(spark, root).landed_prices, out)


def export_marts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or scratch_path(spark, "exports")
    return files.export_marts(shared_models(spark, root, with_rolling=False).marts(), out)


def read_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export the tail-risk mart and read it back with its schema."""
    import os
    out = out or scratch_path(spark, "exports")
    files.export_marts({"mart_var_cvar": models(spark, root).var_cvar}, out)
    return files.read_export(spark, os.path.join(out, "mart_var_cvar"), files.MART_SCHEMAS["mart_var_cvar"])


def export_profile(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export the six marts, then profile the written folders in export order."""
    out = out or scratch_path(spark, "exports")
    files.export_marts(shared_models(spark, root, with_rolling=False).marts(), out)
    return files.export_profile(spark, out, settings.MART_NAMES)


# Scheduled refresh.

def daily_refresh(spark: SparkSession, root: str, warehouse: str | None = None, enforce: bool = True) -> DataFrame:
    """The whole refresh; one row per exported mart, none when the enforced gate fails."""
    from riskline.plans.refresh import daily_refresh as run
    return run(spark, root, warehouse=warehouse, enforce=enforce)


def refresh_without_stopping(spark: SparkSession, root: str) -> DataFrame:
    """The whole refresh, in which failed gate checks are only reported."""
    return daily_refresh(spark, root, enforce=False)
