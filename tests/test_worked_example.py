"""One symbol on six consecutive days, with no risk-free rows (rate 0).

Expected values were computed by hand from the metric definitions with
NumPy and Python's ``statistics`` module.
"""

import pytest

from riskline.operators.drawdown import drawdown
from riskline.operators.prices import daily_returns, stg_prices
from riskline.operators.ratios import benchmark_returns, risk_free_rate, risk_ratios
from riskline.operators.rolling import rolling_stats
from tests.helpers import collect_by, curated, day, instruments, series

CLOSES = [100.0, 110.0, 99.0, 99.0, 94.05, 120.0]

EXPECTED = {
    # day: log_return, std_252d, downside_std_252d, var_95, var_99, cvar_95, drawdown, underwater
    1: (None, None, None, None, None, None, 0.0, 0),
    2: (0.095310, None, None, 0.0, 0.0, None, 0.0, 0),
    3: (-0.105361, 0.141896, None, -0.095327, -0.103354, -0.105361, -0.1, 1),
    4: (0.0, 0.100377, None, -0.094824, -0.103253, -0.105361, -0.1, 2),
    5: (-0.051293, 0.085391, 0.038231, -0.097250, -0.103738, -0.105361, -0.145, 3),
    6: (0.243665, 0.137423, 0.038231, -0.094547, -0.103198, -0.105361, 0.0, 3),
}
RATIOS = {5: (-2.850987, -6.367819), 6: (4.212198, 15.140814)}


def approx(x):
    return pytest.approx(x, abs=5e-7)


@pytest.fixture(scope="module")
def tables(spark):
    inst = instruments(spark, [("AAA", "Technology", "sector"), ("BMK", "Benchmark", "benchmark"),
                               ("RF", "Risk Free", "risk_free")])
    staged = stg_prices(curated(spark, series("AAA", CLOSES)), inst)
    return inst, staged


def test_returns_and_deviations(tables):
    inst, staged = tables
    st = collect_by(rolling_stats(daily_returns(staged)), "date")
    rows = collect_by(staged, "date")
    for i, (r, std, dstd, *_rest) in EXPECTED.items():
        got = rows[day(i - 1)]
        assert got["log_return"] == (None if r is None else approx(r))
        if r is None:
            assert day(i - 1) not in st
            continue
        s = st[day(i - 1)]
        assert s["std_252d"] == (None if std is None else approx(std))
        assert s["downside_std_252d"] == (None if dstd is None else approx(dstd))


def test_drawdown(tables):
    _, staged = tables
    d = collect_by(drawdown(staged), "date")
    for i, exp in EXPECTED.items():
        assert d[day(i - 1)]["drawdown_pct"] == approx(exp[6])
        assert d[day(i - 1)]["days_underwater_1yr"] == exp[7]


def test_ratios_only_where_both_deviations_positive(tables):
    inst, staged = tables
    ret = daily_returns(staged)
    out = collect_by(risk_ratios(rolling_stats(ret), risk_free_rate(staged, inst),
                                 benchmark_returns(ret, inst)), "date")
    assert set(out) == {day(4), day(5)}
    for i, (sharpe, sortino) in RATIOS.items():
        assert out[day(i - 1)]["sharpe_1yr"] == approx(sharpe)
        assert out[day(i - 1)]["sortino_1yr"] == approx(sortino)
        assert out[day(i - 1)]["beta_1yr"] is None
