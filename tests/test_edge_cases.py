"""Frame edges and corner cases of the risk operators."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from riskline.operators.correlation import sector_correlation
from riskline.operators.drawdown import drawdown
from riskline.operators.macro import macro_regimes, regime_label, stg_macro
from riskline.operators.prices import daily_returns, stg_prices
from riskline.operators.ratios import benchmark_returns, risk_free_rate, risk_ratios, rolling_beta
from riskline.operators.rolling import rolling_stats
from tests.helpers import collect_by, curated, day, instruments, series

INST = [("AAA", "Technology", "sector"), ("BBB", "Energy", "sector"), ("BMK", "Benchmark", "benchmark"),
        ("RF", "Risk Free", "risk_free")]


def staged_of(spark, rows, inst=INST):
    return stg_prices(curated(spark, rows), instruments(spark, inst))


def test_bad_close_removes_two_returns(spark):
    st = collect_by(staged_of(spark, series("AAA", [10.0, 0.0, 10.0, 11.0])), "date")
    assert [st[day(i)]["log_return"] is None for i in range(4)] == [True, True, True, False]


def test_missing_date_does_not_break_the_chain(spark):
    rows = [("AAA", day(0), 10.0), ("AAA", day(5), 11.0)]
    st = collect_by(staged_of(spark, rows), "date")
    assert st[day(5)]["log_return"] == pytest.approx(0.0953101798)


def test_unknown_ticker_gets_unknown_sector(spark):
    st = staged_of(spark, series("ZZZ", [1.0, 2.0]))
    assert {r["sector"] for r in st.collect()} == {"Unknown"}


def test_peak_leaves_window_on_row_253(spark):
    closes = [200.0] + [100.0] * 252
    d = collect_by(drawdown(staged_of(spark, series("AAA", closes))), "date")
    assert d[day(251)]["drawdown_pct"] == pytest.approx(-0.5)
    assert d[day(252)]["drawdown_pct"] == pytest.approx(0.0)


def test_beta_of_double_returns_is_two(spark):
    bench = [100.0 * (1 + 0.01 * ((i % 5) - 2)) for i in range(40)]
    twice = [100.0]
    for i in range(1, 40):
        twice.append(twice[-1] * (bench[i] / bench[i - 1]) ** 2)
    rows = series("BMK", bench) + series("AAA", twice)
    st = staged_of(spark, rows)
    ret = daily_returns(st)
    b = collect_by(rolling_beta(ret, benchmark_returns(ret, instruments(spark, INST))), "ticker", "date")
    assert b[("AAA", day(39))]["beta_1yr"] == pytest.approx(2.0, rel=1e-9)
    assert b[("BMK", day(39))]["beta_1yr"] == pytest.approx(1.0, rel=1e-12)
    assert b[("AAA", day(1))]["beta_1yr"] is None and b[("AAA", day(1))]["pairs"] == 1


def test_missing_risk_free_rate_counts_as_zero(spark):
    inst = instruments(spark, INST)
    rows = series("AAA", [100.0, 101.0, 99.0, 98.0, 103.0]) + [("RF", day(4), 5.0)]
    st = staged_of(spark, rows)
    rf = collect_by(risk_free_rate(st, inst), "date")
    assert rf == {day(4): {"date": day(4), "rf_annual": 0.05}}


def _macro(spark, rows):
    schema = "date date, value double, series_id string, series_name string"
    cat = spark.createDataFrame(
        [("DFF", "fed_funds_rate"), ("CPIAUCSL", "cpi_level"), ("VIXCLS", "vix_level"),
         ("T10Y2Y", "yield_curve_10y_2y"), ("BAMLH0A0HYM2", "high_yield_spread"),
         ("USREC", "recession_indicator"), ("QREG001", None)],
        "series_id string, column_name string")
    return stg_macro(spark.createDataFrame(rows, schema), cat)


def test_pivot_takes_the_larger_value_and_unlisted_series_add_dates(spark):
    rows = [(day(0), 1.0, "DFF", "x"), (day(0), 2.0, "DFF", "x"), (day(1), 7.0, "QREG001", "y")]
    m = collect_by(_macro(spark, rows), "date")
    assert m[day(0)]["fed_funds_rate"] == 2.0
    assert day(1) in m and m[day(1)]["fed_funds_rate"] is None


@pytest.mark.parametrize("vix,curve,rec,label", [
    (20.0, 0.5, None, "Normal"), (30.0, 0.5, None, "Normal"), (None, 0.0, None, "Risk-Off"),
    (40.0, 0.5, 1.0, "Recession"), (15.0, 0.5, None, "Risk-On"), (None, None, None, "Normal"),
])
def test_regime_rules(spark, vix, curve, rec, label):
    df = spark.createDataFrame([(vix, curve, rec)], "vix double, curve double, rec double")
    lab = regime_label(F.lit(None).cast("double"), F.lit(None).cast("double"), F.col("vix"), F.col("curve"),
                       F.col("rec"))
    assert df.select(lab.alias("l")).first()["l"] == label


def test_cpi_yoy_is_null_with_daily_rates_and_monthly_cpi(spark):
    start = dt.date(2020, 1, 1)
    rows = []
    for i in range(800):
        d = start + dt.timedelta(days=i)
        rows.append((d, 1.0, "DFF", "x"))
        if d.day == 1:
            rows.append((d, 100.0 + i, "CPIAUCSL", "c"))
    r = macro_regimes(_macro(spark, rows))
    assert r.where(F.col("cpi_yoy").isNotNull()).count() == 0


def test_correlation_spikes_take_each_pair_once(spark):
    from riskline.operators.correlation import correlation_spikes
    rows = [(day(0), "A", "B", 0.1), (day(1), "A", "B", 0.5), (day(2), "A", "B", 0.45),
            (day(0), "B", "A", 0.1), (day(1), "B", "A", 0.5), (day(1), "A", "A", 1.0)]
    corr = spark.createDataFrame(rows, "date date, etf_1 string, etf_2 string, correlation_63d double")
    got = correlation_spikes(corr, threshold=0.3).collect()
    assert [(r["date"], r["etf_1"], r["etf_2"]) for r in got] == [(day(1), "A", "B")]
    assert got[0]["change"] == pytest.approx(0.4)


def test_order_by_date(spark):
    from riskline.operators.reports import order_by_date
    df = spark.createDataFrame([("B", day(1)), ("A", day(2)), ("A", day(0))], "ticker string, date date")
    assert [r["date"] for r in order_by_date(df).collect()] == [day(0), day(1), day(2)]
    assert [(r["ticker"], r["date"]) for r in order_by_date(df.coalesce(1), ["ticker"], True).collect()] == [
        ("A", day(0)), ("A", day(2)), ("B", day(1))]
