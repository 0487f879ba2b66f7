"""Published risk figures that later prices changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskline.plans.models import RiskModels

TOLERANCE = 1e-9


def first_midnight(landed: DataFrame) -> str | None:
    """The midnight after the first landing; None for an empty table."""
    return landed.agg((F.date_trunc("day", F.min("loaded_at")) + F.expr("INTERVAL 1 DAY")).cast("string")).first()[0]


def restated_risk(models: RiskModels, cutoff: dt.datetime | str | None = None) -> DataFrame:
    """Value at risk from the rows landed before ``cutoff`` against that from all rows, where they differ.

    ``cutoff`` is a time on the session's clock, whatever time zone the machine is in. By
    default it is the midnight after the first landing. Only tickers
    with rows landed since then can change, so the others are left out before
    any price is curated.
    """
    landed = models.landed_prices
    cutoff = cutoff or first_midnight(landed)
    early = F.coalesce(F.col("loaded_at") < F.lit(cutoff and str(cutoff)).cast("timestamp_ntz"), F.lit(False))
    touched = landed.join(landed.where(~early).select("ticker").distinct(), "ticker", "left_semi").select(landed.columns)

    def risk(rows: DataFrame, side: str) -> DataFrame:
        found = RiskModels(models.tables, {"landed_prices": rows}).var_cvar
        return found.select("ticker", "date", F.col("var_95").alias(f"var_95_{side}"), F.col("var_99").alias(f"var_99_{side}"))

    both = risk(touched.where(early), "before").join(risk(touched, "after"), ["ticker", "date"], "full")
    change = (F.when(F.col("var_95_before").isNull(), "added").when(F.col("var_95_after").isNull(), "removed")
              .when((F.abs(F.col("var_95_before") - F.col("var_95_after")) > TOLERANCE)
                    | (F.abs(F.col("var_99_before") - F.col("var_99_after")) > TOLERANCE), "revised"))
    return both.withColumn("change", change).where("change IS NOT NULL").select(
        "ticker", "date", "change", "var_95_before", "var_95_after", "var_99_before", "var_99_after")


#: To be filled with the statements of the risk figures before the cutoff and of all rows.
RESTATED_RISK_SQL = """
SELECT coalesce(b.ticker, a.ticker) AS ticker, coalesce(b.date, a.date) AS date,
       CASE WHEN b.ticker IS NULL THEN 'added' WHEN a.ticker IS NULL THEN 'removed' ELSE 'revised' END AS change,
       b.var_95 AS var_95_before, a.var_95 AS var_95_after, b.var_99 AS var_99_before, a.var_99 AS var_99_after
FROM ({before}) b FULL JOIN ({after}) a ON a.ticker = b.ticker AND a.date = b.date
WHERE a.ticker IS NULL OR b.ticker IS NULL OR abs(a.var_95 - b.var_95) > 1e-9 OR abs(a.var_99 - b.var_99) > 1e-9"""

LANDED_BEFORE_SQL = """
landed AS (
  SELECT * FROM every_landed
  WHERE loaded_at < (SELECT date_trunc('day', min(loaded_at)) + INTERVAL 1 DAY FROM every_landed)
)"""
