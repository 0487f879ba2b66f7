"""Laws of the marts, checked on the dirty sample tables and the small scale."""

import os

import pytest
from pyspark.sql import functions as F

from riskline.operators.correlation import sector_correlation
from riskline.plans.models import RiskModels
from riskline.sources.tables import Tables


@pytest.fixture(scope="module")
def odd(spark, data_root):
    return RiskModels(Tables(spark, os.path.join(data_root, "odd")))


def test_var_ordering_and_cvar_bound(odd):
    v = odd.var_cvar
    assert v.where(~((F.col("var_99") <= F.col("var_95")) & (F.col("var_95") <= 0))).count() == 0
    assert v.where(F.col("cvar_95") > F.col("var_95") + 1e-15).count() == 0
    assert v.where(F.col("cvar_99") > F.col("var_99") + 1e-15).count() == 0


def test_benchmark_beta_is_one(odd):
    bench = odd.tables.instruments.where(F.col("role") == "benchmark").select("ticker")
    b = odd.risk_ratios.join(bench, "ticker", "left_semi").agg(F.avg("beta_1yr")).first()[0]
    assert b == pytest.approx(1.0, abs=1e-9)


def test_correlation_symmetric_with_unit_diagonal(odd):
    c = odd.correlation.alias("a").join(
        odd.correlation.alias("b"),
        (F.col("a.date") == F.col("b.date")) & (F.col("a.etf_1") == F.col("b.etf_2"))
        & (F.col("a.etf_2") == F.col("b.etf_1")), "left")
    assert c.where(F.col("b.correlation_63d").isNull()).count() == 0
    assert c.where(F.col("a.correlation_63d") != F.col("b.correlation_63d")).count() == 0
    diag = odd.correlation.where(F.col("etf_1") == F.col("etf_2"))
    assert diag.where(F.abs(F.col("correlation_63d") - 1) > 1e-9).count() == 0
    assert odd.correlation.where(F.abs(F.col("correlation_63d")) > 1 + 1e-9).count() == 0


def test_drawdown_in_range_for_positive_closes(odd):
    d = odd.drawdown.join(odd.staged.where(F.col("close") > 0).select("ticker", "date"), ["ticker", "date"])
    assert d.where((F.col("drawdown_pct") <= -1) | (F.col("drawdown_pct") > 0)).count() == 0


def test_curated_has_unique_keys_and_newest_values(odd):
    cur = odd.curated
    assert cur.groupBy("ticker", "date").count().where("count > 1").count() == 0
    newest = odd.landed_prices.where(F.col("date").isNotNull()).groupBy("ticker", "date").agg(
        F.max("loaded_at").alias("m"))
    assert cur.join(newest, ["ticker", "date"]).where(F.col("loaded_at") != F.col("m")).count() == 0


def test_incremental_extension_equals_full_rebuild(odd, scratch):
    from riskline.plans.incremental import extend_var_cvar, var_cvar_after
    cut = odd.returns.agg(F.date_sub(F.max("date"), 400).alias("c")).first()["c"]
    after = var_cvar_after(odd.returns, cut)
    full = odd.var_cvar.where(F.col("date") > cut)
    assert after.exceptAll(full).count() == 0 and full.exceptAll(after).count() == 0
    path = f"{scratch}/mart"
    odd.var_cvar.where(F.col("date") <= cut).write.parquet(path)
    appended = extend_var_cvar(odd.returns, path, cut)
    assert appended.count() == full.count()
    stored = odd.returns.sparkSession.read.parquet(path)
    assert stored.exceptAll(odd.var_cvar).count() == 0 and odd.var_cvar.exceptAll(stored).count() == 0


def test_select_universe_restarts_returns_at_the_window(odd):
    from riskline.operators.prices import select_universe
    first = odd.returns.agg(F.min("date")).first()[0]
    start = F.date_add(F.lit(first), 30)
    start_value = odd.returns.select(start.alias("s")).first()["s"]
    out = select_universe(odd.curated, odd.tables.instruments, ["SXMT", "RFX"], start_value, None)
    firsts = out.groupBy("ticker").agg(F.min("date").alias("d"))
    head = out.join(firsts, (out.ticker == firsts.ticker) & (out.date == firsts.d), "left_semi")
    assert head.where(F.col("log_return").isNotNull()).count() == 0
    assert {r["ticker"] for r in out.select("ticker").distinct().collect()} <= {"SXMT", "RFX"}


def test_latest_snapshot_equals_overlay_on_each_last_date(odd):
    snap = odd.latest_snapshot
    last = odd.returns.groupBy("ticker").agg(F.max("date").alias("date"))
    brute = odd.overlay.join(last, ["ticker", "date"], "left_semi").select(
        "ticker", "sector", F.col("date").alias("as_of"), "var_95", "cvar_95", "sharpe_1yr", "beta_1yr",
        "drawdown_pct", "regime_label")
    assert snap.count() == last.count()
    assert snap.exceptAll(brute).count() == 0 and brute.exceptAll(snap).count() == 0
