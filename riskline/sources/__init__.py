"""Sources and sinks: landed feed tables, CSV files and stored tables."""

from riskline.sources.landing import (
    land_macro_files,
    land_price_files,
    landing_reconciliation,
    normalize_headers,
)
from riskline.sources.tables import Tables

__all__ = [
    "Tables",
    "land_macro_files",
    "land_price_files",
    "landing_reconciliation",
    "normalize_headers",
]
