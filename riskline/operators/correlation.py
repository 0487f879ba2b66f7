"""Rolling pairwise correlation of sector fund returns.

Sector funds are the tickers whose role is ``sector``. Pair-days come from
an equi-join of their returns on date; the correlation of each pair is a
``RANGE`` window over its own pair-days. Only pairs with ``etf_1 <= etf_2``
are computed and the other half of the matrix is mirrored from them, which
halves the window work and makes the matrix exactly symmetric.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskline import settings
from riskline.functions.sliding import Trailing, with_totals
from riskline.functions.windows import by_key
from riskline.operators.prices import with_day

PAIR_PANEL_COLUMNS = ("date", "etf_1", "etf_2", "ret_1", "ret_2")
CORRELATION_COLUMNS = ("date", "etf_1", "etf_2", "correlation_63d")
MEAN_CORRELATION_COLUMNS = ("date", "cells", "mean_all", "mean_off_diagonal")


def sector_returns(returns: DataFrame, instruments: DataFrame,
                   role: str = settings.ROLE_SECTOR) -> DataFrame:
    """Returns of the sector funds only."""
    funds = instruments.where(F.col("role") == role).select("ticker")
    return returns.join(F.broadcast(funds), "ticker", "left_semi").select("date", "ticker", "log_return")


def _pairs(sector: DataFrame, upper_only: bool) -> DataFrame:
    a = sector.select("date", F.col("ticker").alias("etf_1"), F.col("log_return").alias("ret_1"))
    b = sector.select("date", F.col("ticker").alias("etf_2"), F.col("log_return").alias("ret_2"))
    joined = a.join(b, "date")
    if upper_only:
        joined = joined.where(F.col("etf_1") <= F.col("etf_2"))
    return joined


def pair_return_panel(returns: DataFrame, instruments: DataFrame) -> DataFrame:
    """Same-day return pairs for every ordered pair of sector funds, diagonal included."""
    return _pairs(sector_returns(returns, instruments), upper_only=False).select(*PAIR_PANEL_COLUMNS)


def _correlate(pairs: DataFrame, days: int) -> DataFrame:
    frame = Trailing(days=days)
    df = with_totals(with_day(pairs), ["etf_1", "etf_2"], [frame], ["ret_1", "ret_2"], [("ret_1", "ret_2")])
    corr = frame.correlation("ret_1", "ret_2")
    return df.select("date", "etf_1", "etf_2", corr.alias("correlation_63d")).where(
        F.col("correlation_63d").isNotNull()
    )


def mirror_pairs(corr: DataFrame) -> DataFrame:
    """Expand upper-triangle rows to both orders; diagonal rows stay single."""
    fwd = F.struct(F.col("etf_1").alias("a"), F.col("etf_2").alias("b"))
    rev = F.struct(F.col("etf_2").alias("a"), F.col("etf_1").alias("b"))
    both = F.when(F.col("etf_1") == F.col("etf_2"), F.array(fwd)).otherwise(F.array(fwd, rev))
    return corr.select("date", F.explode(both).alias("p"), "correlation_63d").select(
        "date", F.col("p.a").alias("etf_1"), F.col("p.b").alias("etf_2"), "correlation_63d"
    )


def sector_correlation(returns: DataFrame, instruments: DataFrame,
                       days: int = settings.CORRELATION_DAYS) -> DataFrame:
    """Rolling ``days``-day Pearson correlation for every ordered sector pair.

    Rows whose correlation is undefined (fewer than two pair-days or a zero
    deviation) are left out.
    """
    upper = _pairs(sector_returns(returns, instruments), upper_only=True)
    return mirror_pairs(_correlate(upper, days))


def pair_correlation_series(returns: DataFrame, instruments: DataFrame, etf_1: str, etf_2: str,
                            start=None, end=None, days: int = settings.CORRELATION_DAYS) -> DataFrame:
    """Rolling correlation of one ordered pair over a closed date range.

    Only the two funds' returns are read and joined, instead of the whole
    matrix; the date range applies after the window so the look-back is
    whole. The pair is put in canonical order first, so swapping the two
    funds gives the same values.
    """
    lo, hi = sorted((etf_1, etf_2))
    sector = sector_returns(returns, instruments).where(F.col("ticker").isin(lo, hi))
    a = sector.where(F.col("ticker") == lo).select(
        "date", F.col("ticker").alias("etf_1"), F.col("log_return").alias("ret_1"))
    b = sector.where(F.col("ticker") == hi).select(
        "date", F.col("ticker").alias("etf_2"), F.col("log_return").alias("ret_2"))
    corr = _correlate(a.join(b, "date"), days)
    if start is not None:
        corr = corr.where(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        corr = corr.where(F.col("date") <= F.lit(end).cast("date"))
    return corr.select(
        "date", F.lit(etf_1).alias("etf_1"), F.lit(etf_2).alias("etf_2"), "correlation_63d"
    )


def mean_correlation_by_date(corr: DataFrame) -> DataFrame:
    """Daily mean correlation of the matrix, with and without the diagonal."""
    off = F.when(F.col("etf_1") != F.col("etf_2"), F.col("correlation_63d"))
    return corr.groupBy("date").agg(
        F.count(F.lit(1)).alias("cells"),
        F.avg("correlation_63d").alias("mean_all"),
        F.avg(off).alias("mean_off_diagonal"),
    )


SPIKE_COLUMNS = ("date", "etf_1", "etf_2", "correlation_63d", "previous_correlation", "change")


def correlation_spikes(corr: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Days where an unordered sector pair's correlation moves by at least ``threshold``.

    Each pair is taken once (``etf_1 < etf_2``; the matrix is symmetric and
    the diagonal is constant). The change is measured against the pair's
    previous correlation row; a pair's first row has no change. The lag
    runs on the pair partitioning, whose rows are bounded by the calendar.
    """
    df = with_day(corr.where(F.col("etf_1") < F.col("etf_2")))
    prev = F.lag("correlation_63d").over(by_key("etf_1", "etf_2"))
    out = df.withColumn("previous_correlation", prev).withColumn(
        "change", F.col("correlation_63d") - F.col("previous_correlation"))
    return out.where(F.abs(F.col("change")) >= threshold).select(*SPIKE_COLUMNS)


def episode_dates(episodes: DataFrame) -> DataFrame:
    """One row per (episode, date) inside each closed episode range.

    A range that ends before it starts holds no day; its episode keeps one row without a date.
    """
    days = F.when(F.col("start_date") <= F.col("end_date"), F.sequence("start_date", "end_date"))
    return episodes.select("episode", F.explode_outer(days).alias("date"))


def period_correlation(corr: DataFrame, episodes: DataFrame) -> DataFrame:
    """Mean correlation and cell count within each named period, ends included.

    Correlations are first reduced to one (sum, count) row per date, then
    equi-joined to the episodes' expanded dates, so no range or nested-loop
    join runs over the matrix rows. Overlapping periods each count a row.
    """
    per_day = corr.groupBy("date").agg(
        F.sum("correlation_63d").alias("_sum"), F.count("correlation_63d").alias("_n")
    )
    days = episode_dates(episodes)
    joined = days.join(per_day, "date", "left")
    agg = joined.groupBy("episode").agg(
        F.sum("_sum").alias("_sum"), F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n")
    )
    out = episodes.select("episode").join(agg, "episode", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return out.select("episode", F.try_divide(F.col("_sum"), n.cast("double")).alias("mean_correlation"),
                      n.alias("n"))


SECTOR_PAIRS_SQL = """
sector_returns AS (
  SELECT date, ticker, log_return FROM returns
  WHERE ticker IN (SELECT ticker FROM instruments WHERE role = 'sector')
),
pair_panel AS (
  SELECT a.date, a.ticker AS etf_1, b.ticker AS etf_2, a.log_return AS ret_1, b.log_return AS ret_2
  FROM sector_returns a JOIN sector_returns b ON a.date = b.date
)"""

SECTOR_CORRELATION_SQL = """
corr_groups AS (
  SELECT t.date, t.etf_1, t.etf_2,
         covar_samp(p.ret_1, p.ret_2) / nullif(stddev_samp(p.ret_1) * stddev_samp(p.ret_2), 0) AS c
  FROM pair_panel t JOIN pair_panel p
    ON p.etf_1 = t.etf_1 AND p.etf_2 = t.etf_2 AND p.date BETWEEN t.date - 90 AND t.date
  GROUP BY t.date, t.etf_1, t.etf_2
),
sector_correlation AS (
  SELECT date, etf_1, etf_2, c AS correlation_63d FROM corr_groups WHERE c IS NOT NULL AND NOT isnan(c)
)"""

CORRELATION_SPIKES_SQL = """
correlation_spikes AS (
  SELECT date, etf_1, etf_2, correlation_63d, previous_correlation, correlation_63d - previous_correlation AS change
  FROM (SELECT *, lag(correlation_63d) OVER (PARTITION BY etf_1, etf_2 ORDER BY date) AS previous_correlation
        FROM sector_correlation WHERE etf_1 < etf_2)
  WHERE abs(correlation_63d - previous_correlation) >= 0.3
)"""
