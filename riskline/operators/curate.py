"""Curating landed price rows into one current row per ticker and date.

Landed rows hold exact repeats, late files that fill gaps and correction
files with revised closes. The curated value of a key comes from its most
recently loaded rows; among rows loaded at the same instant each field takes
its greatest non-NULL value. That rule is associative and idempotent, so
merging a stored curated table with new landings gives the same result as
curating everything at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskline.functions.dates import DAY, day_number

CURATED_COLUMNS = (
    "ticker", "date", "open", "high", "low", "close", "adj_close", "volume", "loaded_at",
)
VALUE_COLUMNS = ("open", "high", "low", "close", "adj_close", "volume")


def collapse_copies(landed: DataFrame) -> DataFrame:
    """One row per (ticker, date, loaded_at): each field's greatest non-NULL value.

    Rows landed at the same instant for the same key are reduced with a
    hash aggregate whose partial step runs before the shuffle, so exact
    repeats and copies collapse on the map side however many there are of
    one key. This is the first half of the curation rule.
    """
    rows = landed.where(F.col("date").isNotNull())
    return rows.groupBy("ticker", "date", "loaded_at").agg(*[F.max(c).alias(c) for c in VALUE_COLUMNS])


def newest_load(loads: DataFrame) -> DataFrame:
    """Keep each (ticker, date)'s newest load; the second half of the curation rule.

    Runs as a window over same-day peers of a ticker, on the ticker
    partitioning that every later per-ticker window reuses. After
    ``collapse_copies`` a key holds one row per distinct load, so a ticker's
    partition is bounded by its calendar times its few deliveries.
    """
    rows = loads if DAY in loads.columns else loads.withColumn(DAY, day_number("date"))
    peers = Window.partitionBy("ticker").orderBy(DAY).rangeBetween(Window.currentRow, Window.currentRow)
    newest = rows.withColumn("_newest", F.max("loaded_at").over(peers))
    return newest.where(F.col("loaded_at") == F.col("_newest")).select(*CURATED_COLUMNS, DAY)


def upsert_prices(landed: DataFrame, partition=None) -> DataFrame:
    """One current row per (ticker, date) from landed or stored price rows.

    ``partition`` optionally re-partitions the collapsed loads by ticker
    (for example to pin the partition count); by default Spark inserts the
    ticker shuffle the window needs.
    """
    loads = collapse_copies(landed)
    if partition is not None:
        loads = partition(loads)
    return newest_load(loads)


def merge_prices(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """Merge new landed rows into a stored curated table.

    New keys are inserted, values from newer landings replace older ones and
    rerunning with the same or older landings changes nothing.
    """
    cols = list(CURATED_COLUMNS)
    return upsert_prices(stored.select(*cols).unionByName(landed.select(*cols)))


CURATED_PRICES_SQL = """
latest AS (
  SELECT *, max(loaded_at) OVER (PARTITION BY ticker, date) AS newest
  FROM landed WHERE date IS NOT NULL
),
curated AS (
  SELECT ticker, date, max(open) AS open, max(high) AS high, max(low) AS low,
         max(close) AS close, max(adj_close) AS adj_close, max(volume) AS volume,
         max(loaded_at) AS loaded_at
  FROM latest WHERE loaded_at = newest GROUP BY ticker, date
)"""
