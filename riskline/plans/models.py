"""The model graph of a daily refresh, built lazily over the input tables.

``RiskModels`` names every staging, intermediate and mart table of the
refresh as a lazy DataFrame. Nothing runs until a table is written or
collected, and tables that share inputs share plan fragments, which Spark
reuses (identical shuffles are read, not recomputed).
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskline import settings
from riskline.functions.dates import DAY
from riskline.operators import correlation, curate, drawdown, macro, prices, quality, ratios, reports, rolling, tail
from riskline.operators.model_tests import Measured, measure, report, without_saving
from riskline.operators.ratios import RISK_RATIOS_COLUMNS, ROLLING_BETA_COLUMNS, attach_by_date
from riskline.plans.panel import (
    latest_slice, overlay_from_panel, pin_partitions, price_panel, ratio_panel, return_rows, risk_panel,
)
from riskline.session import scratch_path
from riskline.sources import landing
from riskline.sources.tables import Tables


PANEL_HELPER_COLUMNS = ("rolling_peak", "rf_annual", "bench_return")


#: Models whose rows are in a stored one, each with the condition that picks them.
HOLDS = {
    "price_panel": {"stg_prices": "true", **dict.fromkeys(("daily_returns", "rolling_stats", "var_cvar"), "log_return IS NOT NULL"),
                    "risk_ratios": "passes_volatility", "macro_overlay": "log_return IS NOT NULL"},
}


class RiskModels:
    """Lazy staging, intermediate and mart tables over one set of inputs."""

    def __init__(self, tables: Tables, given: dict[str, DataFrame] | None = None, with_rolling: bool = False):
        """``given`` supplies stored tables by model name (``landed_prices``,
        ``landed_macro``, ``curated``,
        ``staged``, ``stg_macro``, ``returns``, ``rolling``, ``regimes``) in place of
        recomputing them from the raw inputs. ``with_rolling`` makes the price panel hold
        the rolling statistics too, which no mart shows."""
        self.tables = tables
        self.spark = tables.spark
        self._given = dict(given or {})
        self.with_rolling = with_rolling
        self.failures: dict[tuple[str, str], int] = {}

    def _stored(self, name: str) -> DataFrame | None:
        return self._given.get(name)

    # Landing and curation.
    @cached_property
    def landed_prices(self) -> DataFrame:
        given = self._stored("landed_prices")
        return given if given is not None else landing.land_price_files(self.tables.bars, self.tables.landings)

    @cached_property
    def landed_macro(self) -> DataFrame:
        given = self._stored("landed_macro")
        return given if given is not None else landing.land_macro_files(self.tables.macro_obs)

    @cached_property
    def curated(self) -> DataFrame:
        if self._stored("curated") is not None:
            return self._stored("curated")
        return curate.upsert_prices(self.landed_prices, partition=lambda df: pin_partitions(df, "ticker", source=self.tables.bars))

    # Staging and intermediate.
    @cached_property
    def staged(self) -> DataFrame:
        given = self._stored("staged")
        return given if given is not None else prices.stg_prices(self.curated, self.tables.instruments)

    @cached_property
    def returns(self) -> DataFrame:
        given = self._stored("returns")
        return given if given is not None else prices.daily_returns(self.staged)

    @cached_property
    def rolling(self) -> DataFrame:
        given = self._stored("rolling")
        if given is not None:
            return given
        if "panel" in self._given and set(rolling.ROLLING_STATS_COLUMNS) <= set(self.panel.columns):
            return self.panel.select(*rolling.ROLLING_STATS_COLUMNS)
        return rolling.rolling_stats(self.returns)

    @cached_property
    def stg_macro(self) -> DataFrame:
        given = self._stored("stg_macro")
        return given if given is not None else macro.stg_macro(self.landed_macro, self.tables.macro_series)

    @cached_property
    def regimes(self) -> DataFrame:
        given = self._stored("regimes")
        return given if given is not None else macro.macro_regimes(self.stg_macro)

    # Per-date side series of the panel.
    def role_prices(self, role: str) -> DataFrame:
        """Staged rows of the tickers with one role, curated from their own rows only.

        Filtering the rows to the role's tickers before anything else is done with them
        keeps these side series from landing and re-shuffling the whole price table.
        """
        tickers = F.broadcast(ratios.role_tickers(self.tables.instruments, role))
        if self._stored("staged") is not None:
            return self.staged.join(tickers, "ticker", "left_semi")
        if self._stored("curated") is not None:
            curated = self.curated.join(tickers, "ticker", "left_semi")
        elif self._stored("landed_prices") is not None:
            curated = curate.upsert_prices(self.landed_prices.join(tickers, "ticker", "left_semi"))
        else:
            bars = self.tables.bars.join(tickers.toDF("_of_role"), landing.clean_ticker() == F.col("_of_role"), "left_semi")
            curated = curate.upsert_prices(landing.land_price_files(bars, self.tables.landings))
        return prices.stg_prices(curated, self.tables.instruments)

    def only(self, tickers: DataFrame) -> RiskModels:
        """The same models over the rows of some tickers, filtered before curation.

        The market-wide side series stay those of all tickers.
        """
        given = {**self._given, "landed_macro": self.landed_macro}
        for name in ("panel", "rolling", "returns", "staged", "curated", "landed_prices"):
            if name in given or name == "landed_prices":
                given[name] = getattr(self, name).join(tickers.select("ticker").distinct(), "ticker", "left_semi")
        part = RiskModels(self.tables, given, self.with_rolling)
        part.risk_free, part.benchmark = self.risk_free, self.benchmark
        return part

    @cached_property
    def sector_returns(self) -> DataFrame:
        """Returns of the sector funds, curated from their own rows only."""
        given = self._stored("returns")
        return given if given is not None else prices.daily_returns(self.role_prices(settings.ROLE_SECTOR))

    @cached_property
    def risk_free(self) -> DataFrame:
        return ratios.risk_free_rate(self.role_prices(settings.ROLE_RISK_FREE), self.tables.instruments)

    @cached_property
    def benchmark(self) -> DataFrame:
        bench = prices.daily_returns(self.role_prices(settings.ROLE_BENCHMARK))
        return ratios.benchmark_returns(bench, self.tables.instruments)

    # Marts.
    @cached_property
    def price_panel(self) -> DataFrame:
        """Every price row with all figures, from which the other tables by ticker are selections."""
        given = self._stored("price_panel")
        if given is not None:
            return given
        rows = settings.ROLLING_ROWS if self.with_rolling else (settings.RATIO_ROWS,)
        return price_panel(self.staged, self.risk_free, self.benchmark, tail.tail_figures(), rolling_rows=rows)

    @cached_property
    def panel(self) -> DataFrame:
        given = self._stored("panel")
        return given if given is not None else return_rows(self.price_panel)

    @cached_property
    def ratio_panel(self) -> DataFrame:
        """The panel for readers of ratios and beta: tail risk is left out unless it is stored anyway."""
        return self.panel if "panel" in self._given else ratio_panel(self.staged, self.risk_free, self.benchmark)

    @cached_property
    def var_cvar(self) -> DataFrame:
        if "panel" in self._given:
            return self.panel.select(*tail.VAR_CVAR_COLUMNS)
        return tail.var_cvar(self.returns)

    @cached_property
    def risk_ratios(self) -> DataFrame:
        return self.ratio_panel.where(F.col("passes_volatility")).select(*RISK_RATIOS_COLUMNS)

    @cached_property
    def rolling_beta(self) -> DataFrame:
        return self.ratio_panel.select(*ROLLING_BETA_COLUMNS)

    @cached_property
    def drawdown(self) -> DataFrame:
        if "price_panel" in self._given:
            return self.price_panel.select(*drawdown.DRAWDOWN_COLUMNS)
        return drawdown.drawdown(self.staged)

    @cached_property
    def correlation(self) -> DataFrame:
        return correlation.sector_correlation(self.sector_returns, self.tables.instruments)

    @cached_property
    def overlay(self) -> DataFrame:
        return overlay_from_panel(self.panel, self.regimes)

    @cached_property
    def last_date(self) -> DataFrame:
        """One row: the greatest date with a return, the overlay's last date."""
        return reports.latest_date(self.returns)

    @cached_property
    def summary(self) -> DataFrame:
        """The latest-day summary, computed from the look-back slice of the last date only."""
        if "overlay" in self._given or "panel" in self._given:
            overlay = self.overlay
        else:
            sliced = latest_slice(self.staged, self.last_date)
            overlay = overlay_from_panel(risk_panel(sliced, self.risk_free, self.benchmark), self.regimes)
        return reports.sector_summary(overlay, self.tables.instruments, last_date=self.last_date)

    @cached_property
    def latest_snapshot(self) -> DataFrame:
        """Every ticker's most recent risk figures, on its own last return date.

        Unlike the sector summary (one global last date), a ticker whose data
        stopped early still appears, dated by its last return, which is what
        stale-ticker monitoring needs. Windows run over each ticker's bounded
        look-back slice only.
        """
        sliced = latest_slice(self.staged, None)
        overlay = overlay_from_panel(risk_panel(sliced, self.risk_free, self.benchmark), self.regimes)
        last = self.returns.groupBy("ticker").agg(F.max("date").alias("date"))
        rows = overlay.join(last, ["ticker", "date"], "left_semi")
        return rows.select(
            "ticker", "sector", F.col("date").alias("as_of"), "var_95", "cvar_95", "sharpe_1yr", "beta_1yr",
            "drawdown_pct", "regime_label",
        )

    def store(self, name: str, path: str | None = None, tests_only: Iterable[str] = ()) -> Measured:
        """Write a model that others derive from, and read it from there from now on.

        For jobs that read several marts at once: the model is computed once, later steps read
        only the columns they need, and a lost executor recomputes nothing upstream of it. The model
        tests of all tables that are a selection of its rows and columns are measured on the way.
        Columns ``tests_only`` are computed for these tests, but not written.
        """
        df = getattr(self, name)
        if name == "price_panel":
            # Helper columns no table reads are not worth writing, nor is what is stored already.
            stored = [*(() if self.with_rolling else rolling.rolling_figures().columns),
                      *(("close", "volume") if "staged" in self._given else ())]
            df = attach_by_date(df.drop(*PANEL_HELPER_COLUMNS, *stored), self.regimes.select("date", "regime_label"))
        path = path or scratch_path(self.spark, name)
        written = df.drop(*tests_only)
        measured = measure(df, HOLDS.get(name, {}), lambda table: table.select(*written.columns).write.mode("overwrite").parquet(path))
        self._given[name] = self.__dict__[name] = self.spark.read.schema(written.schema).parquet(path)
        if name == "price_panel":
            held = {"panel": return_rows(self.price_panel)}
            if "staged" not in self._given:
                held["staged"] = self.price_panel.select(*prices.STG_PRICES_COLUMNS, DAY)
            self._given |= held
            self.__dict__ |= held
        self.failures |= measured.failures
        return measured

    def run_tests(self) -> DataFrame:
        """Failing rows of every model test: those measured when a table was stored, and the rest now."""
        rest = {name: df for name, df in self.model_tables().items()
                if not any(target.startswith(f"{name}.") for _, target in self.failures)}
        for name, df in rest.items():
            self.failures |= measure(df, {name: "true"}, without_saving).failures
        return report(self.spark, self.failures)

    def marts(self) -> dict[str, DataFrame]:
        """The six published marts, by export name."""
        return {
            "mart_var_cvar": self.var_cvar,
            "mart_risk_ratios": self.risk_ratios,
            "mart_drawdown": self.drawdown,
            "mart_correlation": self.correlation,
            "mart_macro_overlay": self.overlay,
            "mart_sector_summary": self.summary,
        }

    def model_tables(self) -> dict[str, DataFrame]:
        """Every model table the model tests read, by model name."""
        return {
            "stg_prices": self.staged,
            "stg_macro": self.stg_macro,
            "daily_returns": self.returns,
            "rolling_stats": self.rolling,
            "macro_regimes": self.regimes,
            "var_cvar": self.var_cvar,
            "risk_ratios": self.risk_ratios,
            "sector_correlation": self.correlation,
            "macro_overlay": self.overlay,
            "sector_summary": self.summary,
        }

    def gate(self, enforce: bool = True, report_path: str | None = None) -> DataFrame:
        return quality.quality_gate(self.spark, self.landed_prices, self.landed_macro,
                                    self.tables.instruments, self.tables.macro_series,
                                    enforce=enforce, report_path=report_path)
