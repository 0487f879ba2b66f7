"""Tables that several jobs share: stored once, in parts that stay small."""

import os

import pytest

from riskline import jobs
from riskline.operators.drawdown import drawdown
from riskline.operators.rolling import ROLLING_STATS_COLUMNS, rolling_figures
from riskline.plans import publish
from riskline.plans.models import RiskModels
from riskline.plans.panel import TASKS_PER_READ, pin_partitions
from riskline.sources.tables import Tables


@pytest.fixture(scope="module")
def shared(spark, data_root):
    return jobs.shared_models(spark, os.path.join(data_root, "sf0.001"))


def test_drawdown_is_read_from_the_stored_price_rows(shared, capsys):
    shared.drawdown.explain()
    assert "FlatMapGroupsInArrow" not in capsys.readouterr().out
    fresh = drawdown(jobs.models(shared.spark, shared.tables.root).staged)
    assert sorted(map(str, shared.drawdown.collect())) == sorted(map(str, fresh.collect()))


def test_marts_do_without_the_rolling_statistics(shared, capsys):
    jobs.metric_by_regime(shared.spark, shared.tables.root).explain()
    plan = capsys.readouterr().out
    assert "std_252d" in plan and "std_63d" not in plan
    marts = jobs.shared_models(shared.spark, shared.tables.root, with_rolling=False)
    assert "std_252d" not in marts.price_panel.columns
    for name in ("risk_ratios", "overlay", "rolling"):
        columns = getattr(shared, name).columns
        own, full = (sorted(map(str, getattr(m, name).select(*columns).collect())) for m in (marts, shared))
        assert own == full and own


def test_columns_that_only_tests_read_are_not_written(shared):
    m = RiskModels(shared.tables, with_rolling=True)
    m.store("price_panel", tests_only=rolling_figures().columns)
    assert not set(rolling_figures().columns) & set(m.price_panel.columns)
    assert ("not_null", "rolling_stats.date") in m.failures and m.failures == shared.failures
    assert m.rolling.select(*ROLLING_STATS_COLUMNS).count() == shared.rolling.count() > 0


def test_published_views_are_counted_in_stored_rows(shared, tmp_path, monkeypatch):
    lazy, read = jobs.models(shared.spark, shared.tables.root), []
    table = type(shared.spark).table
    monkeypatch.setattr(type(shared.spark), "table", lambda self, name: read.append(name) or table(self, name))
    rows = {r.model: r.rows for r in publish.publish_models(lazy, shared, str(tmp_path)).collect()}
    assert "int_rolling_stats" not in read
    monkeypatch.undo()
    assert all(rows[name] == shared.spark.table(name).count() for name in rows)


def test_parts_by_ticker_grow_with_the_files_read(spark, data_root):
    bars = Tables(spark, os.path.join(data_root, "sf0.001")).bars
    many = bars.repartition(40)
    assert pin_partitions(bars, "ticker", source=many).rdd.getNumPartitions() == 40 * TASKS_PER_READ
