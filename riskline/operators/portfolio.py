"""Risk of equally weighted portfolios against that of their members."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskline import settings
from riskline.operators.tail import value_at_risk_columns


def diversification_ratio(returns: DataFrame, instruments: DataFrame,
                          roles: tuple[str, ...] = (settings.ROLE_SECTOR, settings.ROLE_EQUITY)) -> DataFrame:
    """Value at risk of each role's portfolio, over the mean of its members', for every day.

    All tickers of a role with a return on a day share that day's portfolio
    equally. A ratio near 1 means that diversification no longer helps. The ratio
    is NULL where no member has a loss to measure.
    """
    members = instruments.where(F.col("role").isin(*roles)).select("ticker", "role").distinct()
    risk = value_at_risk_columns(returns, shortfall=False).join(members, "ticker")
    days = risk.groupBy("role", "date").agg(
        F.count("*").alias("members"), F.ln(F.avg(F.exp("log_return"))).alias("log_return"),
        F.avg("var_95").alias("mean_var_95"))
    own = value_at_risk_columns(days.withColumnRenamed("role", "ticker"), shortfall=False)
    return own.select("date", F.col("ticker").alias("role"), "members", F.col("var_95").alias("portfolio_var_95"),
                      "mean_var_95", F.try_divide("var_95", "mean_var_95").alias("var_ratio"))


DIVERSIFICATION_SQL = """
SELECT d.date, d.role, d.members, least(quantile_cont(p.r, 0.05), 0) AS portfolio_var_95, d.mean_var_95,
       least(quantile_cont(p.r, 0.05), 0) / nullif(d.mean_var_95, 0) AS var_ratio
FROM (SELECT i.role, v.date, count(*) AS members, avg(v.var_95) AS mean_var_95
      FROM var_cvar v JOIN (SELECT DISTINCT ticker, role FROM instruments) i USING (ticker)
      WHERE i.role IN ('sector', 'equity') GROUP BY i.role, v.date) d
JOIN (SELECT i.role, r.date, ln(avg(exp(r.log_return))) AS r
      FROM returns r JOIN (SELECT DISTINCT ticker, role FROM instruments) i USING (ticker) GROUP BY i.role, r.date) p
  ON p.role = d.role AND p.date BETWEEN d.date - 365 AND d.date
GROUP BY d.date, d.role, d.members, d.mean_var_95"""
