"""Default parameters of the risk jobs.

Every operator takes these as keyword arguments; the values here are the
defaults a daily refresh uses.
"""

from __future__ import annotations

# Trading-day conventions.
PERIODS_PER_YEAR = 252

# Rolling windows counted in return rows.
ROLLING_ROWS = (21, 63, 252)
RATIO_ROWS = 252
DRAWDOWN_ROWS = 252

# Trailing windows counted in calendar days, both ends included.
TAIL_DAYS = 365
BETA_DAYS = 365
CORRELATION_DAYS = 90

# Tail probabilities of value at risk: 95% and 99% confidence.
TAIL_95 = 0.05
TAIL_99 = 0.01

# Macro calendar lags, in rows of the combined calendar.
CPI_LAG_ROWS = 252
RATE_LAG_ROWS = 21

# Instrument roles in the instruments table.
ROLE_SECTOR = "sector"
ROLE_BENCHMARK = "benchmark"
ROLE_TREASURY = "treasury"
ROLE_RISK_FREE = "risk_free"
ROLE_EQUITY = "equity"
MARKET_ROLES = (ROLE_BENCHMARK, ROLE_TREASURY, ROLE_RISK_FREE)

UNKNOWN_SECTOR = "Unknown"

# The technology and the financials fund, whose correlation is shown unless others are asked for.
CORRELATION_PAIR = ("SXTK", "SXFN")

# Regime labels, in the order the rules are tried.
REGIME_RECESSION = "Recession"
REGIME_INFLATION_SHOCK = "Inflation Shock"
REGIME_RISK_OFF = "Risk-Off"
REGIME_RISK_ON = "Risk-On"
REGIME_NORMAL = "Normal"
REGIME_LABELS = (
    REGIME_RECESSION,
    REGIME_INFLATION_SHOCK,
    REGIME_RISK_OFF,
    REGIME_RISK_ON,
    REGIME_NORMAL,
)

# Regime thresholds.
CPI_YOY_SHOCK = 6.0
VIX_RISK_OFF = 30.0
VIX_RISK_ON = 20.0
CURVE_INVERTED = 0.0

# Plausible range of a one-year beta for the model test.
BETA_LOW = -3.0
BETA_HIGH = 5.0

# Wide macro columns, in output order.
MACRO_COLUMNS = (
    "fed_funds_rate",
    "cpi_level",
    "vix_level",
    "yield_curve_10y_2y",
    "high_yield_spread",
    "recession_indicator",
)

# Series that the macro feed is made of.
MACRO_SERIES_IDS = ("DFF", "CPIAUCSL", "VIXCLS", "T10Y2Y", "BAMLH0A0HYM2", "USREC")

# The six published marts, in export order.
MART_NAMES = (
    "mart_var_cvar",
    "mart_risk_ratios",
    "mart_drawdown",
    "mart_correlation",
    "mart_macro_overlay",
    "mart_sector_summary",
)
