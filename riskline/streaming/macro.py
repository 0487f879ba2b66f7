"""Streaming macro observations and the regime calendar kept current from them.

Because regime lags count rows of the whole calendar, one newly arrived
date can change the labels of every later date. Each micro-batch therefore
appends its observations to a log (one idempotent partition per batch id)
and rebuilds the calendar, which has one row per calendar day and so stays
small whatever the price volume. The stream checkpoint makes restarts
resume after the last committed batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskline.operators.macro import macro_regimes, stg_macro
from riskline.sources.landing import RAW_MACRO_COLUMNS, land_macro_files

BATCH = "batch_id"


class MacroStream:
    """Macro observations merged into a log, with the regime calendar rebuilt per batch."""

    def __init__(self, spark: SparkSession, store: str, macro_series: DataFrame):
        self.spark = spark
        self.store = store
        self.macro_series = macro_series

    def path(self, name: str) -> str:
        return os.path.join(self.store, name)

    def raw_log(self) -> DataFrame:
        return self.spark.read.parquet(self.path("raw")).select(*RAW_MACRO_COLUMNS)

    def regimes(self) -> DataFrame:
        return self.spark.read.parquet(self.path("regimes"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        landed = land_macro_files(batch)
        landed.write.mode("overwrite").parquet(os.path.join(self.path("raw"), f"{BATCH}={batch_id}"))
        calendar = macro_regimes(stg_macro(self.raw_log(), self.macro_series))
        # The calendar is rebuilt from the log, not from the table it replaces.
        calendar.write.mode("overwrite").parquet(self.path("regimes"))

    def start(self, source: DataFrame, available_now: bool = True) -> StreamingQuery:
        writer = source.writeStream.foreachBatch(self.process).option(
            "checkpointLocation", self.path("checkpoint"))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()
