"""Trailing statistics from running sums against Spark's own sliding frames."""

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from riskline.functions.sliding import Trailing, with_totals, without_totals


def statistics(df, frame):
    totals = with_totals(df, ["key"], [frame], ["x", "y"], [("x", "y")])
    return without_totals(totals.withColumns({
        "n": frame.count("x"), "mean": frame.mean("x"), "deviation": frame.deviation("x"),
        "covariance": frame.covariance("x", "y"), "correlation": frame.correlation("x", "y")}))


@pytest.mark.parametrize("frame", [Trailing(rows=5), Trailing(rows=1), Trailing(days=9)])
def test_statistics_equal_sliding_frames(spark, frame):
    rng = random.Random(3)
    rows = [(k, day, *((None, None) if rng.random() < 0.2 else (rng.gauss(0, 0.02), rng.gauss(0.001, 1e-6))))
            for k in "abc" for day in sorted(rng.sample(range(-50, 400), 120))]
    df = spark.createDataFrame(rows, "key string, day int, x double, y double")
    order = Window.partitionBy("key").orderBy("day")
    w = order.rowsBetween(1 - frame.rows, 0) if frame.rows else order.rangeBetween(-frame.days, 0)
    got = statistics(df, frame).withColumns({
        "n_": F.count("x").over(w), "mean_": F.avg("x").over(w), "deviation_": F.stddev_samp("x").over(w),
        "covariance_": F.covar_samp("x", "y").over(w)}).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.n == r.n_
        for name in ("mean", "deviation", "covariance"):
            plain = r[name + "_"]
            assert r[name] is None if plain is None else math.isclose(r[name], plain, rel_tol=1e-7, abs_tol=1e-16)


def test_constant_series_have_no_deviation_at_all(spark):
    values = [0.5, -0.25] + [0.1 + 0.2] * 400 + [1 / 3] * 300
    df = spark.createDataFrame([("a", i, v, i % 7 / 10) for i, v in enumerate(values)], "key string, day int, x double, y double")
    got = {r.day: r for r in statistics(df, Trailing(rows=252)).collect()}
    for day in range(253, 702):
        constant = day <= 401 or day >= 653
        assert (got[day].deviation == 0.0) == constant
        assert (got[day].correlation is None) == constant


def test_values_without_an_exact_form_give_null_as_long_as_a_frame_holds_them(spark):
    odd = [float("nan"), float("inf"), 1e300, 40.0]
    for value in odd:
        rows = [("a", i, value if i == 3 else 0.01 * i, 1.0) for i in range(10)]
        got = statistics(spark.createDataFrame(rows, "key string, day int, x double, y double"), Trailing(rows=3)).collect()
        assert [r.day for r in got if r.mean is None] == [3, 4, 5]
        assert [r.day for r in got if r.deviation is None] == [0, 3, 4, 5]
