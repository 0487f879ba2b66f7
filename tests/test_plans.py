"""Plan shape: no Python UDFs, no Cartesian products, one shuffle for the per-ticker work."""

import os
import re

import pytest

from riskline.plans.models import RiskModels
from riskline.sources.tables import Tables


@pytest.fixture(scope="module")
def small(spark, data_root):
    return RiskModels(Tables(spark, os.path.join(data_root, "sf0.001")))


def plan_of(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["var_cvar", "risk_ratios", "drawdown", "correlation", "overlay", "summary",
                                  "regimes"])
def test_no_python_or_cartesian(small, name):
    plan = plan_of(getattr(small, name))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_var_cvar_has_no_join_and_one_price_shuffle(small):
    plan = plan_of(small.var_cvar)
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
    # Copies collapse map-side on (ticker, date, loaded_at); then one shuffle by ticker
    # serves curation, returns and the tail window.
    assert len(re.findall(r"Exchange hashpartitioning\(ticker#\d+, \d+\)", plan)) == 1
    assert len(re.findall(r"Exchange hashpartitioning\(ticker#\d+, date#\d+, loaded_at#\d+", plan)) == 1


def test_overlay_shuffles_prices_once(small):
    plan = plan_of(small.overlay)
    # The main panel and the two per-role side series each curate their own rows; the main
    # price table itself is hash-partitioned by ticker exactly once.
    assert plan.count("REPARTITION_BY_NUM") == 1
