"""Plain-SQL statements of what each job returns.

Each constant is one standard SQL query over the raw input tables
(``bars``, ``landings``, ``instruments``, ``macro_obs``, ``macro_series``,
``episodes``) registered as views, and is named after the job in
``riskline.jobs`` it describes. Trailing windows are written as range
self-joins with grouping, independently of the DataFrame code's window
frames, so the tests that run them against a SQL engine check the window
rewrite as well as the arithmetic.
"""

from __future__ import annotations

from riskline.operators.correlation import CORRELATION_SPIKES_SQL, SECTOR_CORRELATION_SQL, SECTOR_PAIRS_SQL
from riskline.operators.curate import CURATED_PRICES_SQL
from riskline.operators.drawdown import DRAWDOWN_SQL, WORST_DRAWDOWN_SQL
from riskline.operators.hedges import SECTOR_HEDGES_SQL
from riskline.operators.macro import MACRO_REGIMES_FILLED_SQL, MACRO_REGIMES_SQL, STG_MACRO_SQL
from riskline.operators.prices import STAGED_PRICES_SQL
from riskline.operators.portfolio import DIVERSIFICATION_SQL
from riskline.operators.quality import GATE_REPORT_SQL, PRICE_KEY_DUPLICATES_SQL
from riskline.operators.ratios import RISK_FREE_SQL, RISK_RATIOS_SQL, ROLLING_BETA_SQL
from riskline.operators.regimes import REGIME_SPELLS_SQL
from riskline.operators.reports import MACRO_OVERLAY_SQL, SECTOR_SUMMARY_SQL
from riskline.operators.rolling import ROLLING_STATS_SQL
from riskline.operators.stress import EPISODE_STRESS_SQL, UNDERWATER_SPELLS_SQL, VAR_BACKTEST_SQL
from riskline.operators.tail import VAR_CVAR_FROM_RETURNS_SQL
from riskline.plans.restated import LANDED_BEFORE_SQL, RESTATED_RISK_SQL
from riskline.sources.landing import (
    LAND_MACRO_FILES_SQL,
    LAND_PRICE_FILES_SQL,
    LANDED_MACRO_SQL,
    LANDED_PRICES_SQL,
    LANDING_RECONCILIATION_SQL,
    NORMALIZE_HEADERS_SQL,
)
from riskline.sources.quarantine import QUARANTINE_SQL
from riskline.sqltext import compose

_PRICES = (LANDED_PRICES_SQL, CURATED_PRICES_SQL, STAGED_PRICES_SQL)
_MACRO = (LANDED_MACRO_SQL, STG_MACRO_SQL, MACRO_REGIMES_SQL)
_RATIOS = (*_PRICES, ROLLING_STATS_SQL, RISK_FREE_SQL, ROLLING_BETA_SQL, RISK_RATIOS_SQL)
_OVERLAY = (*_RATIOS, VAR_CVAR_FROM_RETURNS_SQL, DRAWDOWN_SQL, *_MACRO[1:], MACRO_OVERLAY_SQL)
_OVERLAY = (LANDED_MACRO_SQL, *_OVERLAY)
_CORRELATION = (*_PRICES, SECTOR_PAIRS_SQL, SECTOR_CORRELATION_SQL)

LAND_PRICE_FILES = LAND_PRICE_FILES_SQL
LAND_MACRO_FILES = LAND_MACRO_FILES_SQL
NORMALIZE_HEADERS = NORMALIZE_HEADERS_SQL
LANDING_RECONCILIATION = LANDING_RECONCILIATION_SQL

UPSERT_PRICES = compose(LANDED_PRICES_SQL, CURATED_PRICES_SQL, select="SELECT * FROM curated")
STG_PRICES = compose(*_PRICES, select="SELECT * FROM staged")
DAILY_RETURNS = compose(*_PRICES, select="SELECT * FROM returns")
ROLLING_STATS = compose(*_PRICES, ROLLING_STATS_SQL, select="SELECT * FROM rolling_stats")
ANNUALIZED_STATS = compose(*_PRICES, ROLLING_STATS_SQL, select=(
    "SELECT date, ticker, 252 * mean_252d AS annual_return, sqrt(252) * std_252d AS annual_volatility "
    "FROM rolling_stats"))
CUMULATIVE_RETURNS = compose(*_PRICES, select=(
    "SELECT date, ticker, exp(sum(log_return) OVER (PARTITION BY ticker ORDER BY date "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) - 1 AS cumulative_return FROM returns"))
SELECT_UNIVERSE = compose(LANDED_PRICES_SQL, CURATED_PRICES_SQL, select="""
SELECT c.date, c.ticker, coalesce(i.sector, 'Unknown') AS sector, c.close, c.volume,
       CASE WHEN c.close > 0 AND lag(c.close) OVER w > 0 THEN ln(c.close / lag(c.close) OVER w) END AS log_return
FROM curated c LEFT JOIN instruments i ON i.ticker = c.ticker
WHERE c.ticker IN (SELECT ticker FROM instruments WHERE role <> 'equity')
  AND c.date >= DATE '2020-01-01' AND c.date < DATE '2025-12-31'
WINDOW w AS (PARTITION BY c.ticker ORDER BY c.date)""")

STG_MACRO = compose(*_MACRO[:2], select="SELECT * FROM stg_macro ORDER BY date")
MACRO_REGIMES = compose(*_MACRO, select="SELECT * FROM macro_regimes")
POLICY_RATE_CHANGE = compose(*_MACRO[:2], select=(
    "SELECT date, fed_funds_rate - lag(fed_funds_rate, 21) OVER (ORDER BY date) AS ff_change FROM stg_macro"))
MACRO_REGIMES_FILLED = compose(*_MACRO[:2], MACRO_REGIMES_FILLED_SQL, select="SELECT * FROM macro_regimes_filled")

VAR_CVAR = compose(*_PRICES, VAR_CVAR_FROM_RETURNS_SQL, select="SELECT * FROM var_cvar")
ROLLING_BETA = compose(*_PRICES, RISK_FREE_SQL, ROLLING_BETA_SQL, select="SELECT * FROM rolling_beta")
RISK_RATIOS = compose(*_RATIOS, select="SELECT * FROM risk_ratios")
DRAWDOWN = compose(*_PRICES, DRAWDOWN_SQL, select="SELECT * FROM drawdown")
WORST_DRAWDOWN_1YR = compose(*_PRICES, DRAWDOWN_SQL, WORST_DRAWDOWN_SQL, select="SELECT * FROM worst_drawdown")
PAIR_RETURN_PANEL = compose(*_PRICES, SECTOR_PAIRS_SQL, select="SELECT * FROM pair_panel")
SECTOR_CORRELATION = compose(*_CORRELATION, select="SELECT * FROM sector_correlation")
MEAN_CORRELATION_BY_DATE = compose(*_CORRELATION, select="""
SELECT date, count(*) AS cells, avg(correlation_63d) AS mean_all,
       avg(CASE WHEN etf_1 <> etf_2 THEN correlation_63d END) AS mean_off_diagonal
FROM sector_correlation GROUP BY date""")
PERIOD_CORRELATION = compose(*_CORRELATION, select="""
SELECT e.episode, avg(c.correlation_63d) AS mean_correlation, count(c.correlation_63d) AS n
FROM episodes e LEFT JOIN sector_correlation c ON c.date BETWEEN e.start_date AND e.end_date
GROUP BY e.episode""")
PAIR_CORRELATION_SERIES = compose(*_CORRELATION, select="""
SELECT * FROM sector_correlation WHERE etf_1 = 'SXTK' AND etf_2 = 'SXFN'""")

MACRO_OVERLAY = compose(*_OVERLAY, select="SELECT * FROM macro_overlay")
SECTOR_SUMMARY = compose(*_OVERLAY, SECTOR_SUMMARY_SQL, select="SELECT * FROM sector_summary")
REGIME_COUNTS = compose(*_OVERLAY, select=(
    "SELECT regime_label, count(*) AS n FROM macro_overlay WHERE regime_label IS NOT NULL "
    "GROUP BY regime_label ORDER BY n DESC"))
METRIC_BY_REGIME = compose(*_OVERLAY, select=(
    "SELECT regime_label, ticker, avg(sharpe_1yr) AS mean_sharpe FROM macro_overlay "
    "WHERE regime_label IS NOT NULL GROUP BY regime_label, ticker"))
VAR_BY_REGIME = compose(*_OVERLAY, select=(
    "SELECT regime_label, ticker, count(*) AS n, avg(var_95) AS mean_var_95, avg(drawdown_pct) AS mean_drawdown "
    "FROM macro_overlay WHERE regime_label IS NOT NULL GROUP BY regime_label, ticker"))
OVERLAY_MISSING_REGIME = compose(*_OVERLAY, select=(
    "SELECT date, ticker FROM macro_overlay WHERE regime_label IS NULL"))
DATE_COVERAGE = compose(*_OVERLAY, SECTOR_PAIRS_SQL, SECTOR_CORRELATION_SQL, select="""
SELECT 'mart_var_cvar' AS "table", min(date) AS min_date, max(date) AS max_date FROM var_cvar
UNION ALL SELECT 'mart_risk_ratios', min(date), max(date) FROM risk_ratios
UNION ALL SELECT 'mart_drawdown', min(date), max(date) FROM drawdown
UNION ALL SELECT 'mart_correlation', min(date), max(date) FROM sector_correlation
UNION ALL SELECT 'mart_macro_overlay', min(date), max(date) FROM macro_overlay""")
SLICE_SERIES = compose(*_PRICES, VAR_CVAR_FROM_RETURNS_SQL, select=(
    "SELECT * FROM var_cvar WHERE ticker IN (SELECT ticker FROM instruments WHERE role = 'benchmark')"))

MISSING_CLOSE_CHECK = compose(LANDED_PRICES_SQL, select=(
    "SELECT count(*) FILTER (WHERE close IS NULL) AS n, count(*) FILTER (WHERE close IS NULL) = 0 AS passed "
    "FROM landed"))
LATEST_DATE_CHECK = compose(LANDED_PRICES_SQL, select="SELECT max(date) AS max_date FROM landed")
TICKER_COUNT_CHECK = compose(LANDED_PRICES_SQL, select=(
    "SELECT count(DISTINCT ticker) AS n, (SELECT count(*) FROM instruments) AS expected, "
    "count(DISTINCT ticker) = (SELECT count(*) FROM instruments) AS passed FROM landed"))
SERIES_COUNT_CHECK = compose(LANDED_MACRO_SQL, select=(
    "SELECT count(DISTINCT series_id) AS n, (SELECT count(*) FROM macro_series) AS expected, "
    "count(DISTINCT series_id) = (SELECT count(*) FROM macro_series) AS passed FROM landed_macro"))
PRICE_KEY_DUPLICATES = compose(LANDED_PRICES_SQL, PRICE_KEY_DUPLICATES_SQL, select="SELECT * FROM price_key_duplicates")
QUALITY_GATE = compose(LANDED_PRICES_SQL, LANDED_MACRO_SQL, GATE_REPORT_SQL, select="SELECT * FROM gate")
SUMMARY_UNIQUE_CHECK = compose(*_OVERLAY, SECTOR_SUMMARY_SQL, select=(
    "SELECT ticker, count(*) AS n FROM sector_summary WHERE ticker IS NOT NULL GROUP BY ticker HAVING count(*) > 1"))
REGIME_VALUES_CHECK = compose(*_MACRO, select="""
SELECT regime_label, count(*) AS n FROM macro_regimes
WHERE regime_label IS NOT NULL
  AND regime_label NOT IN ('Recession', 'Inflation Shock', 'Risk-Off', 'Risk-On', 'Normal')
GROUP BY regime_label""")
BETA_RANGE_CHECK = compose(*_RATIOS, select="SELECT * FROM risk_ratios WHERE beta_1yr < -3 OR beta_1yr > 5")
RATIOS_DEFINED_CHECK = compose(*_RATIOS, select=(
    "SELECT * FROM risk_ratios WHERE sharpe_1yr IS NULL OR sortino_1yr IS NULL"))
VAR_SIGN_CHECK = compose(*_PRICES, VAR_CVAR_FROM_RETURNS_SQL, select=(
    "SELECT date, ticker, var_95, var_99 FROM var_cvar WHERE var_95 > 0 OR var_99 > 0"))
BENCHMARK_BETA_CHECK = compose(*_RATIOS, select=(
    "SELECT avg(beta_1yr) AS mean_beta FROM risk_ratios "
    "WHERE ticker IN (SELECT ticker FROM instruments WHERE role = 'benchmark')"))
LATEST_RISK_SNAPSHOT = compose(*_OVERLAY, select="""
SELECT o.ticker, o.sector, o.date AS as_of, o.var_95, o.cvar_95, o.sharpe_1yr, o.beta_1yr, o.drawdown_pct,
       o.regime_label
FROM macro_overlay o
WHERE o.date = (SELECT max(r.date) FROM returns r WHERE r.ticker = o.ticker)""")
CORRELATION_SPIKES = compose(*_CORRELATION, CORRELATION_SPIKES_SQL, select="SELECT * FROM correlation_spikes")

UNDERWATER_SPELLS = compose(*_PRICES, DRAWDOWN_SQL, select=UNDERWATER_SPELLS_SQL)
EPISODE_STRESS_REPORT = compose(*_PRICES, select=EPISODE_STRESS_SQL)
VAR_BACKTEST = compose(*_PRICES, VAR_CVAR_FROM_RETURNS_SQL, select=VAR_BACKTEST_SQL)
QUARANTINE_PRICES = compose(LANDED_PRICES_SQL, select=QUARANTINE_SQL)

DIVERSIFICATION_RATIO = compose(*_PRICES, VAR_CVAR_FROM_RETURNS_SQL, select=DIVERSIFICATION_SQL)
REGIME_SPELLS = compose(*_PRICES, *_MACRO[:2], MACRO_REGIMES_FILLED_SQL, select=REGIME_SPELLS_SQL)
RESTATED_RISK = RESTATED_RISK_SQL.format(after=VAR_CVAR, before=compose(
    LANDED_PRICES_SQL.replace("landed AS", "every_landed AS", 1), LANDED_BEFORE_SQL, *_PRICES[1:],
    VAR_CVAR_FROM_RETURNS_SQL, select="SELECT * FROM var_cvar"))
SAVE_MACRO_SERIES = compose(LANDED_MACRO_SQL, select="""
SELECT * FROM landed_macro WHERE date >= DATE '2020-01-01'
  AND series_id IN ('DFF', 'CPIAUCSL', 'VIXCLS', 'T10Y2Y', 'BAMLH0A0HYM2', 'USREC')""")
SECTOR_HEDGES = compose(*_PRICES, SECTOR_HEDGES_SQL, select="SELECT * FROM sector_hedges")
