"""Stress reports and the quarantine, on rows worked out by hand and against plain SQL."""

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from riskline import jobs, plain_sql
from riskline.operators.stress import breach_rate_fits, underwater_spells


def test_spells_skip_unusable_rows_and_end_at_the_recovery(spark):
    falls = [0.0, -0.1, None, -0.3, -1.0, -0.3, 0.0, -0.2]
    rows = [(dt.date(2024, 1, i + 1), "AAA", x) for i, x in enumerate(falls)]
    found = underwater_spells(spark.createDataFrame(rows, "date date, ticker string, drawdown_pct double"))
    day = [r[0] for r in rows]
    assert sorted(map(tuple, found.collect())) == [
        ("AAA", day[1], day[5], 3, -0.3, day[3], day[6]), ("AAA", day[7], day[7], 1, -0.2, day[7], None)]


def test_too_few_and_too_many_breaches_fail(spark):
    rows = spark.createDataFrame([(0, 250), (12, 250), (40, 250), (3, 3)], "x long, n long")
    fits = rows.select(breach_rate_fits(F.col("x"), F.col("n"), 0.05)).collect()
    assert [r[0] for r in fits] == [False, True, False, False]


@pytest.mark.parametrize("name", ["underwater_spells", "episode_stress_report", "var_backtest", "quarantine_prices"])
def test_reports_match_their_sql(spark, data_root, name):
    folder = os.path.join(data_root, "odd")
    db = duckdb.connect()
    for table in ("bars", "landings", "instruments", "episodes"):
        db.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    found = [tuple(r) for r in getattr(jobs, name)(spark, folder).collect()]
    wanted = db.execute(getattr(plain_sql, name.upper())).fetchall()
    assert len(found) == len(wanted) > 0
    for got, want in zip(sorted(found, key=str), sorted(wanted, key=str), strict=True):
        for a, b in zip(got, want, strict=True):
            assert a == (pytest.approx(b, rel=1e-9, abs=1e-12) if isinstance(b, float) else b)
