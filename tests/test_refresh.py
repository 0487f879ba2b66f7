"""The daily refresh: an enforced gate stops it; an interrupted run resumes to the same tables."""

import os

from riskline.plans.models import RiskModels
from riskline.plans.refresh import DailyRefresh, path_exists
from riskline.sources.tables import Tables


def test_enforced_gate_stops_before_building(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.001")
    out = DailyRefresh(spark, root, f"{scratch}/wh", f"{scratch}/exp", enforce=True).run()
    assert out.count() == 0
    assert path_exists(spark, f"{scratch}/wh/quality_gate")
    assert not path_exists(spark, f"{scratch}/wh/curated_prices")
    assert not path_exists(spark, f"{scratch}/exp")


def test_interrupted_refresh_resumes_to_the_same_tables(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.001")
    wh, exp = f"{scratch}/wh", f"{scratch}/exp"
    first = DailyRefresh(spark, root, wh, exp, enforce=False, stop_after="intermediate").run()
    assert first.count() == 0 and not path_exists(spark, f"{wh}/mart_var_cvar")
    staged_files = sorted(os.listdir(f"{wh}/stg_prices"))
    counts = {r["table"]: r["rows"] for r in DailyRefresh(spark, root, wh, exp, enforce=False).run(resume=True).collect()}
    assert sorted(os.listdir(f"{wh}/stg_prices")) == staged_files
    # The trailing statistics have a table of their own.
    assert "mean_63d" not in spark.read.parquet(f"{wh}/risk_panel").columns
    marts = RiskModels(Tables(spark, root)).marts()
    assert counts == {name: df.count() for name, df in marts.items()}
    stored = spark.read.parquet(f"{wh}/mart_var_cvar")
    direct = marts["mart_var_cvar"]
    assert stored.exceptAll(direct).count() == 0 and direct.exceptAll(stored).count() == 0
    # A later run replaces the tables of this one without reading them.
    assert {r["table"]: r["rows"] for r in DailyRefresh(spark, root, wh, exp, enforce=False).run().collect()} == counts


def test_resuming_after_a_failed_gate_runs_the_gate_again(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.001")
    wh, exp = f"{scratch}/wh", f"{scratch}/exp"
    assert DailyRefresh(spark, root, wh, exp, enforce=False).run().count() == 6
    assert DailyRefresh(spark, root, wh, exp, enforce=True).run().count() == 0
    assert DailyRefresh(spark, root, wh, exp, enforce=True).run(resume=True).count() == 0
