"""Setting unusable landed price rows aside, so that they do not stop a gated refresh."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUARANTINE_COLUMNS = ("ticker", "date", "close", "source_file", "loaded_at", "reasons")


def with_reasons(landed: DataFrame, instruments: DataFrame) -> DataFrame:
    """Landed rows with ``reasons``: why a row is unusable, empty for usable ones."""
    known = instruments.select("ticker", F.lit(True).alias("known")).distinct()
    reasons = F.array_compact(F.array(
        F.when(F.col("date").isNull(), "missing_date"), F.when(F.col("close").isNull(), "missing_close"),
        F.when(F.col("known").isNull(), "unknown_ticker")))
    return landed.join(known, "ticker", "left").withColumn("reasons", reasons).select(*landed.columns, "reasons")


def quarantine_prices(landed: DataFrame, instruments: DataFrame, folder: str) -> DataFrame:
    """Write bad rows to ``folder/quarantine`` and all others to ``folder/clean``; return the bad ones.

    ``folder`` must be new. Repeated rows stay, each on its side.
    """
    judged = with_reasons(landed, instruments)
    bad = F.size("reasons") > 0
    judged.where(bad).select(*QUARANTINE_COLUMNS).write.parquet(os.path.join(folder, "quarantine"))
    judged.where(~bad).select(*landed.columns).write.parquet(os.path.join(folder, "clean"))
    return landed.sparkSession.read.parquet(os.path.join(folder, "quarantine"))


QUARANTINE_SQL = """
SELECT l.ticker, l.date, l.close, l.source_file, l.loaded_at,
       list_filter([CASE WHEN l.date IS NULL THEN 'missing_date' END, CASE WHEN l.close IS NULL THEN 'missing_close' END,
                    CASE WHEN l.ticker NOT IN (SELECT ticker FROM instruments) THEN 'unknown_ticker' END],
                   lambda x: x IS NOT NULL) AS reasons
FROM landed l
WHERE l.date IS NULL OR l.close IS NULL OR l.ticker NOT IN (SELECT ticker FROM instruments)"""
