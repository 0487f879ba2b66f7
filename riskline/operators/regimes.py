"""Shifts of the macro regime."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskline.functions.windows import calendar_order
from riskline.operators.prices import with_day


def regime_spells(regimes: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each unbroken spell of one regime, the regime before it and the benchmark's growth in it.

    A date missing from the calendar does not end a spell. ``benchmark`` holds one
    ``bench_return`` per date; returns on any day from a spell's first to its last
    date count. Windows run over the calendar only, one row per date.
    """
    order = calendar_order()
    days = with_day(regimes.select("date", "regime_label"))
    before = F.lag("regime_label").over(order)
    days = days.withColumn("previous", before).withColumn(
        "starts", F.when(F.col("previous") == F.col("regime_label"), 0).otherwise(1))
    spells = days.withColumn("spell", F.sum("starts").over(order)).groupBy("spell").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.first("regime_label").alias("regime_label"),
        F.count("*").alias("days"), F.max(F.when(F.col("starts") == 1, F.col("previous"))).alias("previous_regime"))
    growth = (spells.select("spell", F.explode(F.sequence("start_date", "end_date")).alias("date"))
              .join(benchmark, "date").groupBy("spell").agg(F.exp(F.sum("bench_return")).alias("growth")))
    return spells.join(growth, "spell", "left").select(
        "start_date", "end_date", "regime_label", "days", "previous_regime",
        F.coalesce("growth", F.lit(1.0)).alias("benchmark_growth"))


REGIME_SPELLS_SQL = """
SELECT s.start_date, s.end_date, s.regime_label, s.days,
       lag(s.regime_label) OVER (ORDER BY s.start_date) AS previous_regime,
       coalesce((SELECT exp(sum(r.log_return)) FROM returns r
                 WHERE r.ticker IN (SELECT ticker FROM instruments WHERE role = 'benchmark')
                   AND r.date BETWEEN s.start_date AND s.end_date), 1) AS benchmark_growth
FROM (SELECT min(date) AS start_date, max(date) AS end_date, regime_label, count(*) AS days
      FROM (SELECT date, regime_label, row_number() OVER (ORDER BY date)
                   - row_number() OVER (PARTITION BY regime_label ORDER BY date) AS island
            FROM macro_regimes_filled)
      GROUP BY regime_label, island) s"""
