"""Landing raw feed rows into the raw price and macro tables.

Price bars arrive as one file per symbol (a full history, then late and
correction files); macro observations as one file per series. The landing
step keeps only rows of successfully loaded files, aligns columns by name,
parses dates and stamps clean tickers. Nothing is deduplicated here: repeats
and revisions are resolved later by the curation merge.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskline.functions.dates import parse_iso_date

log = logging.getLogger(__name__)

RAW_PRICE_COLUMNS = (
    "date", "open", "high", "low", "close", "adj_close", "volume",
    "ticker", "source_file", "loaded_at",
)
RAW_MACRO_COLUMNS = ("date", "value", "series_id", "series_name")


def loaded_files(landings: DataFrame, kind: str = "prices") -> DataFrame:
    """File names of landings of one kind that loaded successfully."""
    return (
        landings.where((F.col("kind") == kind) & (F.col("status") == "loaded"))
        .select(F.col("file_name").alias("source_file"))
    )


def clean_ticker(col: str = "ticker"):
    """The symbol with every ``^`` removed; case and spaces are kept."""
    return F.replace(F.col(col), F.lit("^"))


def land_price_files(bars: DataFrame, landings: DataFrame) -> DataFrame:
    """Rows of loaded price files as the raw price table.

    Rows from failed or empty files, or from files with no landing record,
    are left out. The semi-join's file list is small (one row per file), so
    adaptive execution broadcasts it when it fits and falls back to a
    shuffle join when it does not.
    """
    files = loaded_files(landings, "prices")
    kept = bars.join(files, "source_file", "left_semi")
    return kept.select(
        parse_iso_date("date").alias("date"),
        F.col("open").cast("double"),
        F.col("high").cast("double"),
        F.col("low").cast("double"),
        F.col("close").cast("double"),
        F.col("adj_close").cast("double"),
        F.col("volume").cast("bigint"),
        clean_ticker("ticker").alias("ticker"),
        F.col("source_file"),
        F.col("loaded_at"),
    )


def land_macro_files(macro_obs: DataFrame) -> DataFrame:
    """Macro observations that carry a value, as the raw macro table.

    NULL and NaN values are dropped; repeated rows, revised values and
    series missing from the catalog stay.
    """
    value = F.col("value").cast("double")
    return macro_obs.where(value.isNotNull() & ~F.isnan(value)).select(
        parse_iso_date("date").alias("date"),
        value.alias("value"),
        F.col("series_id"),
        F.col("series_name"),
    )


def has_loaded_files(landings: DataFrame, kind: str = "prices") -> bool:
    """Whether any file of this kind loaded; reads one row of the catalog."""
    return bool(loaded_files(landings, kind).limit(1).count())


def normalize_header_names(header):
    """Normalised column names of a header text, as an array column.

    The first line gives the names. A three-line header whose second line
    starts with ``Ticker`` and third with ``Date`` (a two-level layout) takes
    its first name from the third line instead. Names are trimmed,
    lower-cased and spaces become ``_``; ``index`` becomes ``date`` when no
    name is ``date``.
    """
    lines = F.split(header, r"\r?\n")
    first = F.split(F.get(lines, 0), ",")
    two_level = (
        (F.size(lines) == 3)
        & F.startswith(F.get(lines, 1), F.lit("Ticker"))
        & F.startswith(F.get(lines, 2), F.lit("Date"))
    )
    third_first = F.get(F.split(F.get(lines, 2), ","), 0)
    names = F.when(
        two_level,
        F.concat(F.array(third_first), F.slice(first, 2, F.greatest(F.size(first) - 1, F.lit(0)))),
    ).otherwise(first)
    cleaned = F.transform(
        names,
        lambda x: F.replace(F.lower(F.regexp_replace(x, r"^\s+|\s+$", "")), F.lit(" "), F.lit("_")),
    )
    return F.when(
        F.array_contains(cleaned, "date"), cleaned
    ).otherwise(F.transform(cleaned, lambda x: F.when(x == "index", F.lit("date")).otherwise(x)))


def normalize_headers(landings: DataFrame) -> DataFrame:
    """Normalised column names of every landed file that has a header."""
    return landings.where(F.col("header").isNotNull()).select(
        "file_name", normalize_header_names(F.col("header")).alias("columns")
    )


def landing_reconciliation(landings: DataFrame, bars: DataFrame) -> DataFrame:
    """Declared against landed row counts for every price file.

    Counts are aggregated per file before the join (one row per file), so
    only the small per-file totals move, never the bars themselves.
    """
    counts = bars.groupBy("source_file").agg(F.count(F.lit(1)).alias("landed"))
    files = landings.where(F.col("kind") == "prices").select(
        "file_name", "status", F.col("rows_declared").cast("bigint").alias("declared")
    )
    joined = files.join(counts, files.file_name == counts.source_file, "left")
    landed = F.coalesce(F.col("landed"), F.lit(0)).cast("bigint")
    return joined.select(
        "file_name", "status", "declared", landed.alias("landed"),
        (F.col("declared") == landed).alias("matches"),
    )


LANDED_PRICES_SQL = """
landed AS (
  SELECT TRY_CAST(substr(b.date, 1, 10) AS DATE) AS date, b.open, b.high, b.low, b.close,
         b.adj_close, b.volume, replace(b.ticker, '^', '') AS ticker, b.source_file, b.loaded_at
  FROM bars b
  WHERE b.source_file IN (SELECT file_name FROM landings WHERE kind = 'prices' AND status = 'loaded')
)"""

LANDED_MACRO_SQL = """
landed_macro AS (
  SELECT TRY_CAST(date AS DATE) AS date, value, series_id, series_name
  FROM macro_obs WHERE value IS NOT NULL AND NOT isnan(value)
)"""

LAND_PRICE_FILES_SQL = "WITH " + LANDED_PRICES_SQL + "\nSELECT * FROM landed"
LAND_MACRO_FILES_SQL = "WITH " + LANDED_MACRO_SQL + "\nSELECT * FROM landed_macro"

LANDING_RECONCILIATION_SQL = """
SELECT l.file_name, l.status, CAST(l.rows_declared AS BIGINT) AS declared,
       CAST(coalesce(c.n, 0) AS BIGINT) AS landed,
       CAST(l.rows_declared AS BIGINT) = CAST(coalesce(c.n, 0) AS BIGINT) AS matches
FROM landings l
LEFT JOIN (SELECT source_file, count(*) AS n FROM bars GROUP BY source_file) c
  ON c.source_file = l.file_name
WHERE l.kind = 'prices'
"""

NORMALIZE_HEADERS_SQL = """
WITH parts AS (
  SELECT file_name, string_split_regex(header, '\\r?\\n') AS lines FROM landings WHERE header IS NOT NULL
), firsts AS (
  SELECT file_name,
         CASE WHEN len(lines) = 3 AND starts_with(lines[2], 'Ticker') AND starts_with(lines[3], 'Date')
              THEN list_concat([string_split(lines[3], ',')[1]], string_split(lines[1], ',')[2:])
              ELSE string_split(lines[1], ',') END AS names
  FROM parts
), cleaned AS (
  SELECT file_name,
         list_transform(names, lambda x: replace(lower(regexp_replace(x, '^\\s+|\\s+$', '', 'g')), ' ', '_')) AS names
  FROM firsts
)
SELECT file_name,
       CASE WHEN list_contains(names, 'date') THEN names
            ELSE list_transform(names, lambda x: CASE WHEN x = 'index' THEN 'date' ELSE x END) END AS columns
FROM cleaned
"""
