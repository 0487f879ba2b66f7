"""Small input builders for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CURATED_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()), T.StructField("date", T.DateType()),
    T.StructField("open", T.DoubleType()), T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()), T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()), T.StructField("volume", T.LongType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])
INSTRUMENT_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()), T.StructField("sector", T.StringType()),
    T.StructField("role", T.StringType()),
])
LOADED = dt.datetime(2026, 1, 2, 6, 0, 0)


def day(i: int, start: dt.date = dt.date(2024, 1, 1)) -> dt.date:
    return start + dt.timedelta(days=i)


def curated(spark: SparkSession, rows: list[tuple[str, dt.date, float | None]]) -> DataFrame:
    """Curated price rows from (ticker, date, close)."""
    data = [(t, d, c, c, c, c, c, 1000, LOADED) for t, d, c in rows]
    return spark.createDataFrame(data, CURATED_SCHEMA)


def series(ticker: str, closes: list[float | None], start: dt.date = dt.date(2024, 1, 1),
           step: int = 1) -> list[tuple[str, dt.date, float | None]]:
    return [(ticker, start + dt.timedelta(days=i * step), c) for i, c in enumerate(closes)]


def instruments(spark: SparkSession, rows: list[tuple[str, str | None, str]]) -> DataFrame:
    return spark.createDataFrame(rows, INSTRUMENT_SCHEMA)


def collect_by(df: DataFrame, *keys: str) -> dict:
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r.asDict() for r in df.collect()}
