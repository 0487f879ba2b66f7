"""The wide macro calendar and macro-regime labels.

The calendar has one row per observed date (about 370 rows a year), so its
row-based lags run as one ordered window: its size is bounded by the number
of calendar days, not by the size of the price data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskline import settings
from riskline.functions.dates import DAY, day_number
from riskline.functions.windows import calendar_order

STG_MACRO_COLUMNS = ("date", *settings.MACRO_COLUMNS)
MACRO_REGIMES_COLUMNS = (
    "date", "fed_funds_rate", "cpi_level", "cpi_yoy", "vix_level",
    "yield_curve_10y_2y", "high_yield_spread", "recession_indicator", "regime_label",
)
POLICY_RATE_COLUMNS = ("date", "ff_change")


def stg_macro(landed_macro: DataFrame, macro_series: DataFrame,
              columns=settings.MACRO_COLUMNS) -> DataFrame:
    """One row per observed date with one column per catalogued series.

    Each column holds the greatest value of its series on that date. Series
    missing from the catalog, or catalogued without a column, add their
    dates but no column. The catalog is one row per series and is broadcast;
    the aggregate combines map-side, so only one partial row per date and
    partition is shuffled.
    """
    catalog = macro_series.select("series_id", "column_name")
    tagged = landed_macro.join(F.broadcast(catalog), "series_id", "left")
    aggs = [F.max(F.when(F.col("column_name") == c, F.col("value"))).alias(c) for c in columns]
    return tagged.groupBy("date").agg(*aggs).select("date", *columns)


def regime_label(cpi_yoy: Column, ff_change: Column, vix: Column, curve: Column,
                 recession: Column) -> Column:
    """The first regime whose rule holds; a comparison with NULL never holds."""
    return (
        F.when(recession == 1, F.lit(settings.REGIME_RECESSION))
        .when((cpi_yoy > settings.CPI_YOY_SHOCK) & (ff_change > 0), F.lit(settings.REGIME_INFLATION_SHOCK))
        .when((vix > settings.VIX_RISK_OFF) | (curve <= settings.CURVE_INVERTED), F.lit(settings.REGIME_RISK_OFF))
        .when((vix < settings.VIX_RISK_ON) & (curve > settings.CURVE_INVERTED), F.lit(settings.REGIME_RISK_ON))
        .otherwise(F.lit(settings.REGIME_NORMAL))
    )


def percent_change(current: Column, base: Column) -> Column:
    """``100 * (current - base) / base``, NULL on a NULL or zero base."""
    return F.try_divide(F.lit(100.0) * (current - base), base)


def _with_day(df: DataFrame) -> DataFrame:
    return df if DAY in df.columns else df.withColumn(DAY, day_number("date"))


def policy_rate_change(macro: DataFrame, lag: int = settings.RATE_LAG_ROWS) -> DataFrame:
    """Policy rate minus its value ``lag`` calendar rows earlier."""
    df = _with_day(macro)
    prev = F.lag("fed_funds_rate", lag).over(calendar_order())
    return df.select("date", (F.col("fed_funds_rate") - prev).alias("ff_change"))


def macro_regimes(macro: DataFrame, cpi_lag: int = settings.CPI_LAG_ROWS,
                  rate_lag: int = settings.RATE_LAG_ROWS) -> DataFrame:
    """Label every calendar date with a market regime.

    Lags count rows of the calendar, not days; nothing is filled forward, so
    a series without an observation on a date is NULL there.
    """
    df = _with_day(macro)
    w = calendar_order()
    cpi_base = F.lag("cpi_level", cpi_lag).over(w)
    ff_prev = F.lag("fed_funds_rate", rate_lag).over(w)
    df = df.withColumn("cpi_yoy", percent_change(F.col("cpi_level"), cpi_base)).withColumn(
        "_ff_change", F.col("fed_funds_rate") - ff_prev
    )
    label = regime_label(F.col("cpi_yoy"), F.col("_ff_change"), F.col("vix_level"),
                         F.col("yield_curve_10y_2y"), F.col("recession_indicator"))
    return df.withColumn("regime_label", label).select(*MACRO_REGIMES_COLUMNS)


def _as_of(calendar: DataFrame, column: str, probe: Column, name: str) -> DataFrame:
    """``date, name``: the last non-NULL ``column`` dated on or before ``probe``.

    Calendar rows and probe rows are interleaved in one ordered pass (probe
    rows sort after calendar rows of the same day), so a running
    ``last(..., ignorenulls)`` gives the as-of value with no range join.
    """
    obs = calendar.select(day_number("date").alias("_k"), F.lit(0).alias("_kind"),
                          F.col(column).alias("_v"), F.lit(None).cast("date").alias("_for"))
    probes = calendar.select(day_number(probe).alias("_k"), F.lit(1).alias("_kind"),
                             F.lit(None).cast("double").alias("_v"), F.col("date").alias("_for"))
    w = Window.orderBy("_k", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = obs.unionByName(probes).withColumn(name, F.last("_v", ignorenulls=True).over(w))
    return both.where(F.col("_kind") == 1).select(F.col("_for").alias("date"), name)


def macro_regimes_filled(macro: DataFrame) -> DataFrame:
    """Regime labels on a forward-filled calendar with calendar look-backs.

    Each series carries its last observation forward. Inflation compares
    CPI with its filled value one year earlier and the rate change uses the
    filled rate one month earlier, each taken on the latest calendar date on
    or before that day (February 29 maps to February 28).
    """
    df = _with_day(macro)
    run = Window.orderBy(DAY).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = df.select("date", *[F.last(c, ignorenulls=True).over(run).alias(c) for c in settings.MACRO_COLUMNS])
    year_ago = _as_of(macro, "cpi_level", F.add_months(F.col("date"), -12), "_cpi_base")
    month_ago = _as_of(macro, "fed_funds_rate", F.add_months(F.col("date"), -1), "_ff_base")
    out = filled.join(F.broadcast(year_ago), "date", "left").join(F.broadcast(month_ago), "date", "left")
    out = out.withColumn("cpi_yoy", percent_change(F.col("cpi_level"), F.col("_cpi_base")))
    ff_change = F.col("fed_funds_rate") - F.col("_ff_base")
    label = regime_label(F.col("cpi_yoy"), ff_change, F.col("vix_level"),
                         F.col("yield_curve_10y_2y"), F.col("recession_indicator"))
    return out.withColumn("regime_label", label).select(*MACRO_REGIMES_COLUMNS)


STG_MACRO_SQL = """
stg_macro AS (
  SELECT m.date,
         max(CASE WHEN s.column_name = 'fed_funds_rate' THEN m.value END) AS fed_funds_rate,
         max(CASE WHEN s.column_name = 'cpi_level' THEN m.value END) AS cpi_level,
         max(CASE WHEN s.column_name = 'vix_level' THEN m.value END) AS vix_level,
         max(CASE WHEN s.column_name = 'yield_curve_10y_2y' THEN m.value END) AS yield_curve_10y_2y,
         max(CASE WHEN s.column_name = 'high_yield_spread' THEN m.value END) AS high_yield_spread,
         max(CASE WHEN s.column_name = 'recession_indicator' THEN m.value END) AS recession_indicator
  FROM landed_macro m LEFT JOIN macro_series s ON s.series_id = m.series_id
  GROUP BY m.date
)"""

_LABEL_SQL = """CASE WHEN recession_indicator = 1 THEN 'Recession'
              WHEN cpi_yoy > 6 AND ff_change > 0 THEN 'Inflation Shock'
              WHEN vix_level > 30 OR yield_curve_10y_2y <= 0 THEN 'Risk-Off'
              WHEN vix_level < 20 AND yield_curve_10y_2y > 0 THEN 'Risk-On'
              ELSE 'Normal' END"""

MACRO_REGIMES_SQL = f"""
macro_lags AS (
  SELECT *, 100 * (cpi_level - lag(cpi_level, 252) OVER w) / nullif(lag(cpi_level, 252) OVER w, 0) AS cpi_yoy,
         fed_funds_rate - lag(fed_funds_rate, 21) OVER w AS ff_change
  FROM stg_macro WINDOW w AS (ORDER BY date)
),
macro_regimes AS (
  SELECT date, fed_funds_rate, cpi_level, cpi_yoy, vix_level, yield_curve_10y_2y, high_yield_spread,
         recession_indicator, {_LABEL_SQL} AS regime_label
  FROM macro_lags
)"""

MACRO_REGIMES_FILLED_SQL = f"""
filled AS (
  SELECT date,
         last_value(fed_funds_rate IGNORE NULLS) OVER w AS fed_funds_rate,
         last_value(cpi_level IGNORE NULLS) OVER w AS cpi_level,
         last_value(vix_level IGNORE NULLS) OVER w AS vix_level,
         last_value(yield_curve_10y_2y IGNORE NULLS) OVER w AS yield_curve_10y_2y,
         last_value(high_yield_spread IGNORE NULLS) OVER w AS high_yield_spread,
         last_value(recession_indicator IGNORE NULLS) OVER w AS recession_indicator
  FROM stg_macro WINDOW w AS (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
filled_lb AS (
  SELECT f.*,
         (SELECT c.cpi_level FROM filled c WHERE c.date <= CAST(f.date - INTERVAL 1 YEAR AS DATE)
          ORDER BY c.date DESC LIMIT 1) AS cpi_base,
         (SELECT c.fed_funds_rate FROM filled c WHERE c.date <= CAST(f.date - INTERVAL 1 MONTH AS DATE)
          ORDER BY c.date DESC LIMIT 1) AS ff_base
  FROM filled f
),
filled_lags AS (
  SELECT *, 100 * (cpi_level - cpi_base) / nullif(cpi_base, 0) AS cpi_yoy, fed_funds_rate - ff_base AS ff_change
  FROM filled_lb
),
macro_regimes_filled AS (
  SELECT date, fed_funds_rate, cpi_level, cpi_yoy, vix_level, yield_curve_10y_2y, high_yield_spread,
         recession_indicator, {_LABEL_SQL} AS regime_label
  FROM filled_lags
)"""
