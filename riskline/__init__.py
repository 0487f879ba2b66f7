"""riskline: market-risk analytics on Spark DataFrames.

The package turns landed daily price bars and macroeconomic observations into
risk tables: log returns, rolling volatility, value at risk and expected
shortfall, Sharpe and Sortino ratios, beta, drawdowns, rolling sector
correlations and macro-regime labels, together with data-quality checks,
CSV exports, a scheduled refresh and streaming variants.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark's own joins, windows and aggregates, so Catalyst plans the whole chain.
"""

__version__ = "0.1.0"
