"""Figures of whole histories: one pass for all of them, and their values against Spark's sliding frames."""

import math
import random

import pyarrow as pa
from pyspark.sql import Window
from pyspark.sql import functions as F

from riskline.functions.histories import Values
from riskline.operators.drawdown import drawdown_columns
from riskline.operators.rolling import rolling_stats
from riskline.plans.panel import risk_panel


def close_to(a, b):
    return a is b is None or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-15)


def test_panel_adds_all_figures_in_one_pass_without_sliding_frames(spark, capsys):
    staged = spark.createDataFrame([], "date date, ticker string, sector string, close double, volume bigint, log_return double")
    risk_panel(staged, spark.createDataFrame([], "date date, rf_annual double"),
               spark.createDataFrame([], "date date, bench_return double")).explain()
    plan = capsys.readouterr().out
    assert plan.count("FlatMapGroupsInArrow") == 1
    assert "Window" not in plan


def test_drawdown_and_statistics_equal_sliding_frames(spark):
    rng = random.Random(5)
    rows = [(t, day, rng.choice([None, 0.0, *[rng.uniform(1, 9) for _ in range(8)]]), rng.choice([None, rng.gauss(0, 0.02)]))
            for t in "ab" for day in rng.sample(range(900), 300)]
    df = spark.createDataFrame(rows, "ticker string, day int, close double, log_return double")
    df = df.withColumn("date", F.date_from_unix_date("day"))
    w = Window.partitionBy("ticker").orderBy("day").rowsBetween(-20, 0)
    fall = F.try_divide(F.col("close") - F.col("rolling_peak"), F.col("rolling_peak"))
    plain = (df.withColumn("rolling_peak", F.max("close").over(w)).withColumn("drawdown_pct", fall)
             .withColumn("days_underwater_1yr", F.sum((F.coalesce("drawdown_pct", F.lit(0)) < 0).cast("int")).over(w))
             .withColumn("mean_21d", F.avg("log_return").over(w)).withColumn("std_21d", F.stddev_samp("log_return").over(w)))
    got = {(r.ticker, r.day): r for r in drawdown_columns(df, rows=21).collect()}
    stats = {(r.ticker, r.day): r for r in rolling_stats(df).collect()}
    for r in plain.collect():
        own, stat = got[r.ticker, r.day], stats[r.ticker, r.day]
        assert own.days_underwater_1yr == r.days_underwater_1yr
        assert close_to(own.drawdown_pct, r.drawdown_pct) and close_to(own.rolling_peak, r.rolling_peak)
        assert close_to(stat.mean_21d, r.mean_21d) and close_to(stat.std_21d, r.std_21d)


def test_halves_of_a_unit_are_rounded_away_from_zero():
    units = [0.5, 1.5, 2.5, -0.5, -2.5, 0.25]
    assert Values.of(pa.chunked_array([[u * 1e-15 for u in units]])).units.tolist() == [1, 2, 3, -1, -3, 0]
