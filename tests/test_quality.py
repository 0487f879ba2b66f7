"""Each check catches its seeded fault and passes clean input."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from riskline.operators import quality

D = dt.date(2024, 1, 2)
LANDED = "date date, close double, ticker string"


def landed(spark, rows):
    return spark.createDataFrame(rows, LANDED)


def test_missing_close_counts_repeats(spark):
    df = landed(spark, [(D, None, "A"), (D, None, "A"), (D, 1.0, "B")])
    r = quality.missing_close_check(df).first()
    assert (r["n"], r["passed"]) == (2, False)
    assert quality.missing_close_check(landed(spark, [(D, 1.0, "A")])).first()["passed"]


def test_ticker_count_is_exact_and_case_sensitive(spark):
    inst = spark.createDataFrame([("A",), ("B",)], "ticker string")
    r = quality.ticker_count_check(landed(spark, [(D, 1.0, "A"), (D, 1.0, "a"), (D, 1.0, "B")]), inst).first()
    assert (r["n"], r["expected"], r["passed"]) == (3, 2, False)
    r = quality.ticker_count_check(landed(spark, [(D, 1.0, "A"), (D, 1.0, None)]), inst, expected=1).first()
    assert (r["n"], r["expected"], r["passed"]) == (1, 1, True)


def test_gate_reports_then_raises_once(spark, scratch):
    prices = landed(spark, [(D, None, "A")])
    macro = spark.createDataFrame([(D, 1.0, "DFF", "x")], "date date, value double, series_id string, series_name string")
    inst = spark.createDataFrame([("A",), ("B",)], "ticker string")
    cat = spark.createDataFrame([("DFF",), ("CPI",)], "series_id string")
    report = f"{scratch}/gate"
    with pytest.raises(quality.QualityGateError, match="missing_close, ticker_count, series_count"):
        quality.quality_gate(spark, prices, macro, inst, cat, enforce=True, report_path=report)
    written = {r["check"]: r for r in spark.read.json(report).collect()}
    assert written["latest_date"]["observed"] == "2024-01-02" and written["latest_date"]["passed"]
    assert [written[c]["passed"] for c in ("missing_close", "ticker_count", "series_count")] == [False] * 3
    out = quality.quality_gate(spark, prices, macro, inst, cat, enforce=False)
    assert out.count() == 4


def test_model_checks(spark):
    keys = spark.createDataFrame([(None, "A"), ("X", "B"), ("X", "C")], "ticker string, sector string")
    assert quality.summary_unique_check(keys).collect()[0]["n"] == 2
    labels = spark.createDataFrame([("Normal",), ("normal",), (None,)], "regime_label string")
    assert [r["regime_label"] for r in quality.regime_values_check(labels).collect()] == ["normal"]
    betas = spark.createDataFrame([(-3.0,), (5.0,), (5.01,), (None,)], "beta_1yr double")
    assert [r["beta_1yr"] for r in quality.beta_range_check(betas).collect()] == [5.01]
    ratios = spark.createDataFrame([(None, 1.0), (1.0, 1.0)], "sharpe_1yr double, sortino_1yr double")
    assert quality.ratios_defined_check(ratios).count() == 1
    tail = spark.createDataFrame([(D, "A", -0.1, 0.01), (D, "B", -0.1, -0.2)],
                                 "date date, ticker string, var_95 double, var_99 double")
    assert quality.var_sign_check(tail).count() == 1


def test_price_key_duplicates(spark):
    df = landed(spark, [(D, 1.0, "A"), (D, 1.0, "A"), (D, 2.0, "B"), (D, 3.0, "B"), (D, None, "C"),
                        (D, None, "C"), (None, 1.0, "A"), (None, 1.0, "A")])
    got = {r["ticker"]: (r["n"], r["distinct_closes"]) for r in quality.price_key_duplicates(df).collect()}
    assert got == {"A": (2, 1), "B": (2, 2), "C": (2, 0)}


def test_approx_ticker_count_within_five_percent(spark):
    df = spark.range(5000).select(F.concat(F.lit("T"), F.col("id") % 1200).alias("ticker"))
    est = quality.approx_ticker_count(df).first()["approx_tickers"]
    assert abs(est - 1200) <= 0.05 * 1200
