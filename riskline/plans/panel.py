"""The fused per-ticker risk panel.

Drawdown, rolling statistics, VaR and shortfall, beta and the ratios all
run on the same ``ticker`` partitioning and the same ``day`` ordering, so
they are added to each ticker's history in one go, after one shuffle of the
price rows, instead of as separate tables joined back on
``(ticker, date)``. The per-date risk-free and benchmark series are
broadcast into the panel, which keeps its partitioning and order.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskline import settings
from riskline.functions.dates import DAY
from riskline.functions.histories import Figures, extend_histories
from riskline.operators.drawdown import drawdown_figures
from riskline.operators.prices import with_day
from riskline.operators.ratios import attach_by_date, beta_figures, ratio_columns
from riskline.operators.reports import OVERLAY_COLUMNS, regime_by_date
from riskline.operators.rolling import rolling_figures
from riskline.operators.tail import tail_figures


TASKS_PER_CORE = 4
#: So many tasks share the rows that one task reads from the files.
TASKS_PER_READ = 8


def pin_partitions(df: DataFrame, *keys: str, source: DataFrame | None = None) -> DataFrame:
    """Hash-partition ``df`` on ``keys`` into a fixed number of parts.

    The risk windows are CPU-heavy relative to their shuffle bytes (each row
    re-reads up to a year of history), so the partition count is fixed
    rather than left to adaptive coalescing, which sizes partitions by
    bytes and would merge them into a few long tasks. The count is the
    session's shuffle setting, raised to ``TASKS_PER_CORE`` tasks per core
    so that uneven numbers of tickers per partition even out. It grows with the
    files of ``source``, which the rows come from, so that a part's size and the
    memory of its task stay bounded. Every later
    per-ticker window reuses this partitioning without another shuffle.
    """
    spark: SparkSession = df.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")),
            TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
            0 if source is None else TASKS_PER_READ * source.rdd.getNumPartitions())
    return df.repartition(n, *keys)


def of_returns(*figures: Figures) -> Figures:
    """Figures over the rows that have a return; in the others they are NULL."""

    def add(history: pa.Table) -> pa.Table:
        has_return = history["log_return"].is_valid()
        found = history.filter(has_return)
        for f in figures:
            found = f.add(found)
        return pa.concat_tables([found, history.filter(pc.invert(has_return))], promote_options="default")

    return Figures({name: kind for f in figures for name, kind in f.columns.items()}, add)


def risk_panel(staged: DataFrame, rf: DataFrame, bench: DataFrame) -> DataFrame:
    """Every return row with the columns of ``ratio_panel``, value at risk and shortfall."""
    return ratio_panel(staged, rf, bench, tail_figures())


def ratio_panel(staged: DataFrame, rf: DataFrame, bench: DataFrame, *more: Figures) -> DataFrame:
    """Every return row with drawdown, one-year statistics, beta and ratios, and ``more`` figures."""
    return return_rows(price_panel(staged, rf, bench, *more))


def return_rows(panel: DataFrame) -> DataFrame:
    return panel.where(F.col("log_return").isNotNull())


def price_panel(staged: DataFrame, rf: DataFrame, bench: DataFrame, *more: Figures,
                rolling_rows: Sequence[int] = (settings.RATIO_ROWS,)) -> DataFrame:
    """Every price row with drawdown and, where it has a return, rolling stats, beta, ratios and ``more`` figures.

    The rolling stats have frames of ``rolling_rows``; the ratios need only those of ``RATIO_ROWS``.

    ``staged`` is the staged price panel with its ``day`` column; ``rf`` and
    ``bench`` are the per-date risk-free rate and benchmark return. Drawdown
    frames count price rows; all other frames count return rows. The
    column ``passes_volatility`` marks the rows the ratio table keeps.
    """
    with_market = attach_by_date(attach_by_date(with_day(staged), rf), bench)
    ret = extend_histories(with_market, drawdown_figures(), of_returns(rolling_figures(rolling_rows), beta_figures(), *more))
    return ratio_columns(ret).withColumn(
        "passes_volatility", (F.col("std_252d") > 0) & (F.col("downside_std_252d") > 0)
    )


def overlay_from_panel(panel: DataFrame, regimes: DataFrame) -> DataFrame:
    """The macro overlay from the fused panel: ratios only where the ratio table has a row."""
    keep = F.coalesce(F.col("passes_volatility"), F.lit(False))
    df = panel.select(
        "date", "ticker", "sector", "var_95", "var_99", "cvar_95",
        F.when(keep, F.col("sharpe_1yr")).alias("sharpe_1yr"),
        F.when(keep, F.col("sortino_1yr")).alias("sortino_1yr"),
        F.when(keep, F.col("beta_1yr")).alias("beta_1yr"),
        "drawdown_pct", "days_underwater_1yr",
    )
    return attach_by_date(df, regime_by_date(regimes)).select(*OVERLAY_COLUMNS)


def latest_slice(staged: DataFrame, last_date: DataFrame | None, days: int = settings.TAIL_DAYS,
                 return_rows: int = settings.RATIO_ROWS, price_rows: int = settings.DRAWDOWN_ROWS) -> DataFrame:
    """The staged rows that the risk figures of the last date depend on.

    On the last date, VaR, shortfall and beta look back ``days`` calendar
    days, the ratios ``return_rows`` return rows, and days underwater
    ``price_rows`` price rows each of which looks back another
    ``price_rows`` rows for its peak. Keeping only rows inside those reaches
    lets the latest-day summary run its windows over a bounded slice per
    ticker instead of its whole history; values on the last date are
    unchanged. ``last_date`` is a one-row frame with column ``date``; with
    ``None`` each ticker's own last return date is used instead.
    """
    staged = with_day(staged)
    if last_date is None:
        own_last = F.max(F.when(F.col("log_return").isNotNull(), F.col(DAY))).over(Window.partitionBy("ticker"))
        staged = staged.withColumn("_last", own_last)
        last = F.col("_last")
    else:
        last = last_date.select(F.unix_date("date")).scalar()
    back = Window.partitionBy("ticker").orderBy(F.col(DAY).desc())
    price_rank = F.row_number().over(back)
    has_return = F.col("log_return").isNotNull().cast("int")
    return_rank = F.sum(has_return).over(back.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = staged.withColumn("_price_rank", price_rank).withColumn("_return_rank", return_rank)
    keep = ((F.col("_price_rank") <= 2 * price_rows - 1) | (F.col("_return_rank") <= return_rows)
            | (F.col(DAY) >= last - days))
    return ranked.where(keep).drop("_price_rank", "_return_rank", "_last")
