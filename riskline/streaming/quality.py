"""Monitoring the raw-data checks while price and macro files land.

Each micro-batch stores partial results under its batch id: the number of
rows without a close, the newest date, and the distinct tickers or series
it saw. The running report combines all partials: counts add up, the
newest date is a maximum and distinct values are unioned, so no observed
count and no latest date can decrease as rows arrive, and a replayed batch
overwrites its own partial instead of counting twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskline.operators.quality import gate_rows, macro_check_totals, totals_from_partials
from riskline.sources.landing import land_macro_files, land_price_files

BATCH = "batch_id"


class GateMonitor:
    """Partial check results per batch for the price and macro streams."""

    def __init__(self, spark: SparkSession, store: str, landings: DataFrame, instruments: DataFrame,
                 macro_series: DataFrame):
        self.spark = spark
        self.store = store
        self.landings = landings
        self.instruments = instruments
        self.macro_series = macro_series

    def path(self, name: str) -> str:
        return os.path.join(self.store, name)

    def process_prices(self, batch: DataFrame, batch_id: int) -> None:
        landed = land_price_files(batch, self.landings)
        partial = landed.groupBy("ticker").agg(
            F.count_if(F.col("close").isNull()).cast("bigint").alias("missing"),
            F.max("date").alias("latest"),
        )
        partial.write.mode("overwrite").parquet(os.path.join(self.path("prices"), f"{BATCH}={batch_id}"))

    def process_macro(self, batch: DataFrame, batch_id: int) -> None:
        landed = land_macro_files(batch)
        partial = landed.select("series_id").distinct()
        partial.write.mode("overwrite").parquet(os.path.join(self.path("macro"), f"{BATCH}={batch_id}"))

    def report(self) -> DataFrame:
        """The four-row gate report over everything landed so far."""
        prices = self.spark.read.parquet(self.path("prices"))
        tagged = prices.select(F.col("missing").alias("_missing"), F.col("latest").alias("date"), "ticker",
                               F.lit(0).alias("_ref")).unionByName(self.instruments.select(
            F.lit(0).cast("bigint").alias("_missing"), F.lit(None).cast("date").alias("date"),
            F.lit(None).cast("string").alias("ticker"), F.lit(1).alias("_ref")))
        macro = self.spark.read.parquet(self.path("macro")).select("series_id")
        return gate_rows(totals_from_partials(tagged), macro_check_totals(macro, self.macro_series))

    def start(self, prices: DataFrame, macro: DataFrame, available_now: bool = True) -> list[StreamingQuery]:
        queries = []
        for name, source, fn in (("prices", prices, self.process_prices), ("macro", macro, self.process_macro)):
            writer = source.writeStream.foreachBatch(fn).option(
                "checkpointLocation", self.path(f"checkpoint_{name}"))
            writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
            queries.append(writer.start())
        return queries
