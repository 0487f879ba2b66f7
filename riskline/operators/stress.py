"""Stress reports over the published tables: spells under water, episodes and value-at-risk backtests."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskline.functions.windows import by_key, running_total
from riskline.operators.correlation import episode_dates
from riskline.operators.prices import with_day
from riskline.operators.tail import value_at_risk_columns

#: A likelihood ratio above this value rejects a breach rate at the 5% level (one degree of freedom).
BREACH_LIMIT = 3.841459


def underwater_spells(drawdowns: DataFrame) -> DataFrame:
    """Each ticker's unbroken spells below its peak, with depth, length and recovery date.

    Rows without a usable price (drawdown NULL or at most -1) neither break nor
    lengthen a spell. Rows of a spell share the number of recovered rows before them.
    """
    df = with_day(drawdowns.where(F.col("drawdown_pct") > -1))
    under = F.col("drawdown_pct") < 0
    df = df.withColumn("spell", F.sum(F.when(under, 0).otherwise(1)).over(running_total("ticker"))).withColumn(
        "following", F.lead("date").over(by_key("ticker")))
    return df.where(under).groupBy("ticker", "spell").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count("*").alias("days"),
        F.min("drawdown_pct").alias("depth"),
        F.min(F.struct("drawdown_pct", "date"))["date"].alias("trough_date"),
        F.max(F.struct("date", "following"))["following"].alias("recovered_on")).drop("spell")


def episode_stress_report(staged: DataFrame, episodes: DataFrame) -> DataFrame:
    """Growth, deepest fall, worst day and volatility of every ticker within each named episode.

    Only rows with a close above 0 count; overlapping episodes each count them.
    """
    rows = with_day(staged.where(F.col("close") > 0).join(episode_dates(episodes), "date"))
    peak = F.max("close").over(running_total("episode", "ticker"))
    return rows.withColumn("fall", (F.col("close") - peak) / peak).groupBy("episode", "ticker").agg(
        F.count("*").alias("days"), (F.max_by("close", "day") / F.min_by("close", "day")).alias("growth"),
        F.min("fall").alias("max_drawdown"), F.min("log_return").alias("worst_return"),
        (F.sqrt(F.lit(252.0)) * F.stddev_samp("log_return")).alias("annual_volatility"))


def breach_rate_fits(breaches: Column, days: Column, rate: float) -> Column:
    """Whether a number of breaches fits the stated rate, by the likelihood ratio of both rates."""
    def part(count: Column, expected: float) -> Column:
        return F.when(count > 0, count * (F.ln(count / days) - math.log(expected))).otherwise(0.0)
    return 2 * (part(breaches, rate) + part(days - breaches, 1 - rate)) <= BREACH_LIMIT


def var_backtest(returns: DataFrame) -> DataFrame:
    """How often each ticker's next return fell below its value at risk, and whether that fits the level.

    Every return but a ticker's first is held against the value of the row before it.
    """
    risk = value_at_risk_columns(returns, shortfall=False)
    before = by_key("ticker")
    risk = risk.withColumn("known_95", F.lag("var_95").over(before)).withColumn("known_99", F.lag("var_99").over(before))
    counts = risk.where(F.col("known_95").isNotNull()).groupBy("ticker").agg(
        F.count("*").alias("days"), F.count_if(F.col("log_return") < F.col("known_95")).alias("breaches_95"),
        F.count_if(F.col("log_return") < F.col("known_99")).alias("breaches_99"))
    return counts.select("*", breach_rate_fits(F.col("breaches_95"), F.col("days"), 0.05).alias("passed_95"),
                         breach_rate_fits(F.col("breaches_99"), F.col("days"), 0.01).alias("passed_99"))


UNDERWATER_SPELLS_SQL = """
SELECT ticker, min(date) AS start_date, max(date) AS end_date, count(*) AS days, min(drawdown_pct) AS depth,
       first(date ORDER BY drawdown_pct, date) AS trough_date, last(following ORDER BY date) AS recovered_on
FROM (SELECT *, n - row_number() OVER (PARTITION BY ticker, drawdown_pct < 0 ORDER BY date) AS spell
      FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date) AS n,
                   lead(date) OVER (PARTITION BY ticker ORDER BY date) AS following
            FROM drawdown WHERE drawdown_pct > -1))
WHERE drawdown_pct < 0 GROUP BY ticker, spell"""

EPISODE_STRESS_SQL = """
SELECT episode, ticker, count(*) AS days, last(close ORDER BY date) / first(close ORDER BY date) AS growth,
       min(close / peak - 1) AS max_drawdown, min(log_return) AS worst_return,
       sqrt(252) * stddev_samp(log_return) AS annual_volatility
FROM (SELECT e.episode, s.*, max(s.close) OVER (PARTITION BY e.episode, s.ticker ORDER BY s.date) AS peak
      FROM staged s JOIN episodes e ON s.date BETWEEN e.start_date AND e.end_date WHERE s.close > 0)
GROUP BY episode, ticker"""

VAR_BACKTEST_SQL = """
SELECT ticker, days, x95 AS breaches_95, x99 AS breaches_99,
       2 * (CASE WHEN x95 = 0 THEN 0 ELSE x95 * ln(x95 / days / 0.05) END
            + CASE WHEN x95 = days THEN 0 ELSE (days - x95) * ln((1 - x95 / days) / 0.95) END) <= 3.841459 AS passed_95,
       2 * (CASE WHEN x99 = 0 THEN 0 ELSE x99 * ln(x99 / days / 0.01) END
            + CASE WHEN x99 = days THEN 0 ELSE (days - x99) * ln((1 - x99 / days) / 0.99) END) <= 3.841459 AS passed_99
FROM (SELECT ticker, count(*) AS days, count(*) FILTER (log_return < v95) AS x95, count(*) FILTER (log_return < v99) AS x99
      FROM (SELECT r.ticker, r.log_return, lag(v.var_95) OVER w AS v95, lag(v.var_99) OVER w AS v99
            FROM returns r JOIN var_cvar v ON v.ticker = r.ticker AND v.date = r.date
            WINDOW w AS (PARTITION BY r.ticker ORDER BY r.date))
      WHERE v95 IS NOT NULL GROUP BY ticker)"""
