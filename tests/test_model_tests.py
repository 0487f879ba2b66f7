"""Model tests that are measured while a table is written."""

import datetime as dt

import pytest

from riskline.operators.model_tests import mart_tests, measure
from riskline.plans.refresh import DailyRefresh

D = dt.date(2024, 1, 2)


def test_every_test_of_a_model_is_reported(spark):
    df = spark.createDataFrame([(D, "A", None)], "date date, ticker string, regime_label string")
    got = {(r["test"], r["target"]): r["failures"] for r in mart_tests({
        "macro_overlay": df, "stg_prices": df.select("date", "ticker"), "stg_macro": df.limit(0)}).collect()}
    assert got == {("not_null", "macro_overlay.regime_label"): 1, ("not_null", "stg_prices.date"): 0,
                   ("not_null", "stg_prices.ticker"): 0, ("not_null", "stg_macro.date"): 0}


def test_a_repeated_ticker_fails_once(spark):
    tickers = spark.createDataFrame([(t,) for t in ["A", "B", "B", "C", "C", "C", None, None]], "ticker string")
    got = {r["test"]: r["failures"] for r in mart_tests({"sector_summary": tickers}).collect()}
    assert got == {"not_null": 2, "unique": 2}


def test_failures_come_from_the_write(spark, scratch):
    rows = [(D, "A", -0.1, 0.2, 5.5, 1.0, None, True), (None, "B", -0.1, -0.2, -3.0, 1.0, 1.0, True), (D, "C", 0.1, 0.0, 9.0, None, 1.0, False)]
    df = spark.createDataFrame(rows, "date date, ticker string, var_95 double, var_99 double, beta_1yr double, "
                                     "sharpe_1yr double, sortino_1yr double, kept boolean")
    jobs = []

    def save(table):
        jobs.append(table.columns)
        table.write.parquet(f"{scratch}/t")

    found = measure(df, {"var_cvar": "true", "risk_ratios": "kept"}, save)
    assert jobs == [df.columns] and spark.read.parquet(f"{scratch}/t").count() == 3
    assert found.rows == {"var_cvar": 3, "risk_ratios": 2}
    assert found.failures == {
        ("not_null", "var_cvar.date"): 1, ("not_null", "var_cvar.ticker"): 0, ("var_negative", "var_cvar.var_95"): 2,
        ("not_null", "risk_ratios.date"): 1, ("not_null", "risk_ratios.ticker"): 0, ("beta_range", "risk_ratios.beta_1yr"): 1,
        ("ratios_defined", "risk_ratios.sharpe_1yr"): 1}


def test_a_failed_write_raises(spark, scratch):
    df = spark.createDataFrame([(D, "A")], "date date, ticker string")
    df.write.parquet(f"{scratch}/t")
    with pytest.raises(Exception, match="(?i)exists"):
        measure(df, {"stg_prices": "true"}, lambda table: table.write.parquet(f"{scratch}/t"))


def test_the_refresh_stores_the_tests_of_every_layer(spark, data_root, scratch):
    assert DailyRefresh(spark, f"{data_root}/sf0.001", f"{scratch}/wh", f"{scratch}/exp", enforce=False).run().count() == 6
    found = {layer: {r["target"].split(".")[0] for r in spark.read.parquet(f"{scratch}/wh/model_tests/{layer}").collect()}
             for layer in ("staging", "intermediate", "marts")}
    assert found == {"staging": {"stg_prices", "stg_macro"}, "intermediate": {"daily_returns", "rolling_stats", "macro_regimes"},
                     "marts": {"var_cvar", "risk_ratios", "sector_correlation", "macro_overlay", "sector_summary"}}
