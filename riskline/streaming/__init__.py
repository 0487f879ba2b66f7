"""Structured Streaming variants of the refresh: prices, returns, tail risk, regimes, gate."""
