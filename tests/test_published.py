"""Published models, feed folders, macro files and the reports on regimes, portfolios and restatements."""

import datetime as dt
import os
import time

import duckdb
import pytest

from riskline import jobs, plain_sql
from riskline.plans.restated import first_midnight
from riskline.operators.regimes import regime_spells


@pytest.mark.parametrize("name", ["diversification_ratio", "regime_spells", "restated_risk", "save_macro_series",
                                  "sector_hedges"])
def test_reports_match_their_sql(spark, data_root, name):
    folder = os.path.join(data_root, "odd")
    db = duckdb.connect()
    for table in ("bars", "landings", "instruments", "macro_obs", "macro_series"):
        db.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    found = [tuple(r) for r in getattr(jobs, name)(spark, folder).collect()]
    wanted = db.execute(getattr(plain_sql, name.upper())).fetchall()
    assert len(found) == len(wanted) > 0

    def key(row):
        return [str(x) for x in row if not isinstance(x, float)] + [f"{x:.6f}" for x in row if isinstance(x, float)]

    for got, want in zip(sorted(found, key=key), sorted(wanted, key=key), strict=True):
        for a, b in zip(got, want, strict=True):
            assert a == (pytest.approx(b, rel=1e-9, abs=1e-12) if isinstance(b, float) else b)


def test_spells_bridge_missing_dates_and_compound_the_benchmark(spark):
    day = [dt.date(2024, 1, i + 1) for i in range(6)]
    regimes = spark.createDataFrame([(day[0], "Normal"), (day[2], "Normal"), (day[3], "Risk-On"), (day[5], "Normal")],
                                    "date date, regime_label string")
    bench = spark.createDataFrame([(day[1], 0.0), (day[3], 0.0), (day[4], 0.0)], "date date, bench_return double")
    found = sorted(map(tuple, regime_spells(regimes, bench).collect()))
    assert found == [(day[0], day[2], "Normal", 2, None, 1.0), (day[3], day[3], "Risk-On", 1, "Normal", 1.0),
                     (day[5], day[5], "Normal", 1, "Risk-On", 1.0)]


def test_models_are_readable_by_name_and_republished_in_full(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    first = {tuple(r) for r in jobs.publish_models(spark, folder, scratch).collect()}
    assert {tuple(r) for r in jobs.publish_models(spark, folder, scratch).collect()} == first
    assert len(first) == 11 and {kind for _, kind, _ in first} == {"view", "table"}
    assert spark.sql("SELECT count(*) FROM mart_var_cvar").first()[0] == jobs.var_cvar(spark, folder).count()


def test_the_first_midnight_does_not_depend_on_the_machine(spark, monkeypatch):
    landed = spark.sql("SELECT timestamp_ntz'2024-03-05 07:30:00' AS loaded_at")
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        assert first_midnight(landed) == "2024-03-06 00:00:00"
    finally:
        monkeypatch.undo()
        time.tzset()
