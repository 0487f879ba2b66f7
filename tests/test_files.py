"""CSV sources and sinks: per-symbol files, mixed header layouts, export round trips."""

import datetime as dt
import os

from pyspark.sql import functions as F
from riskline.sources.landing import land_price_files, normalize_headers


def _write_text(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)


def test_normalize_headers(spark):
    landings = spark.createDataFrame([
        ("a", "Price,Adj Close,Close\nTicker,X,X\nDate,,"), ("b", "index, Open ,Close"), ("c", None),
        ("d", "index,date"),
    ], "file_name string, header string")
    got = {r["file_name"]: r["columns"] for r in normalize_headers(landings).collect()}
    assert got == {"a": ["date", "adj_close", "close"], "b": ["date", "open", "close"], "d": ["index", "date"]}


def test_landing_keeps_only_loaded_files_and_cleans_tickers(spark):
    bars = spark.createDataFrame([
        ("2024-01-02 00:00:00", 1.0, "^RFX", "f1"), ("2024-01-03", 2.0, "RFX", "f2"), ("bad", 3.0, "X", "f1"),
        ("2024-01-04", 4.0, "Y", "f3"),
    ], "date string, close double, ticker string, source_file string")
    bars = bars.select("*", *[F.lit(None).cast(t).alias(c) for c, t in (
        ("open", "double"), ("high", "double"), ("low", "double"), ("adj_close", "double"), ("volume", "bigint"),
        ("loaded_at", "timestamp_ntz"))])
    landings = spark.createDataFrame([("f1", "prices", "loaded"), ("f2", "prices", "loaded"),
                                      ("f3", "prices", "empty")], "file_name string, kind string, status string")
    rows = sorted((str(r["date"]), r["ticker"]) for r in land_price_files(bars, landings).collect())
    assert rows == [("2024-01-02", "RFX"), ("2024-01-03", "RFX"), ("None", "X")]


def test_landing_reconciliation_counts_failed_files_as_zero(spark):
    from riskline.sources.landing import landing_reconciliation
    landings = spark.createDataFrame([
        ("f1", "prices", "loaded", 2), ("f2", "prices", "failed", 0), ("f3", "prices", "loaded", None),
        ("m1", "macro", "loaded", 5),
    ], "file_name string, kind string, status string, rows_declared bigint")
    bars = spark.createDataFrame([("f1",), ("f1",), ("f3",)], "source_file string")
    got = {r["file_name"]: (r["declared"], r["landed"], r["matches"])
           for r in landing_reconciliation(landings, bars).collect()}
    assert got == {"f1": (2, 2, True), "f2": (0, 0, True), "f3": (None, 1, None)}
