"""Streaming price ingestion and the tables kept current from it.

Price bars arrive as files in a landing folder, read as a Structured
Streaming file source in arrival order. Each micro-batch is handled in
``foreachBatch``:

1. the batch's landed rows are written to a raw log partition named by the
   batch id (overwriting that partition, so a replayed batch after a
   restart writes the same files again instead of duplicating them);
   The log is also bucketed by a hash of the ticker, so reading the
   history of the touched tickers reads only their buckets' files;
2. the tickers the batch touched are recomputed from the log: their whole
   curated history, and from it the staged returns or the tail-risk
   table, written as a snapshot partition of that batch.

The current table is, for each ticker, the snapshot of the latest batch
that touched it. A late row or correction therefore revises its own return,
the next return, and every tail-risk day whose look-back contains them;
rows that disappear (a corrected close that becomes invalid) disappear too.
Progress lives in the stream's checkpoint folder, so a restarted stream
resumes after the last committed batch. A ticker's history is bounded by
the calendar, so recomputing a touched ticker costs at most one calendar's
worth of rows whatever the size of the universe.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskline.operators.curate import CURATED_COLUMNS, upsert_prices
from riskline.operators.prices import STG_PRICES_COLUMNS, daily_returns, stg_prices
from riskline.operators.tail import VAR_CVAR_COLUMNS, var_cvar
from riskline.sources.landing import RAW_PRICE_COLUMNS, land_price_files

BATCH = "batch_id"
BUCKET = "bucket"
LOG_BUCKETS = 64


def bars_stream(spark: SparkSession, source_dir: str, schema, max_files_per_trigger: int = 8) -> DataFrame:
    """Landed bar files as a stream, oldest files first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
            .option("latestFirst", False).parquet(source_dir))


class PriceStream:
    """A price stream merged into a curated log, with derived snapshot tables.

    ``store`` holds ``raw/`` (the landed-row log), one folder per derived
    table, and ``checkpoint/`` (stream progress). ``derive`` maps a table
    name to a function from the touched tickers' curated rows to that
    table's rows.
    """

    def __init__(self, spark: SparkSession, store: str, landings: DataFrame, instruments: DataFrame,
                 derive: dict[str, Callable[[DataFrame], DataFrame]] | None = None):
        self.spark = spark
        self.store = store
        self.landings = landings
        self.instruments = instruments
        self.derive = {"curated": lambda curated: curated.select(*CURATED_COLUMNS), **(derive or {})}

    def path(self, name: str) -> str:
        return os.path.join(self.store, name)

    def raw_log(self) -> DataFrame:
        return self.spark.read.parquet(self.path("raw"))

    def curated(self) -> DataFrame:
        """The current curated price table: one row per (ticker, date)."""
        return self.table("curated")

    def table(self, name: str) -> DataFrame:
        """The current rows of a derived table.

        A ticker whose last rows a correction removed has no rows in its latest
        snapshot, so the latest batch is taken from the list of touched tickers.
        """
        touched = self.spark.read.parquet(self.path("touched")).groupBy("ticker").agg(F.max(BATCH).alias(BATCH))
        rows = self.spark.read.parquet(self.path(name))
        return rows.join(touched, ["ticker", BATCH], "left_semi").select(*[c for c in rows.columns if c != BATCH])

    def _write_partition(self, df: DataFrame, name: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(os.path.join(self.path(name), f"{BATCH}={batch_id}"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        landed = land_price_files(batch, self.landings).select(*RAW_PRICE_COLUMNS)
        if landed.isEmpty():
            return
        # The log is bucketed by ticker inside each batch partition, so
        # reading one ticker's history prunes to its bucket's files.
        bucketed = landed.withColumn(BUCKET, F.pmod(F.xxhash64("ticker"), F.lit(LOG_BUCKETS)))
        target = os.path.join(self.path("raw"), f"{BATCH}={batch_id}")
        bucketed.write.mode("overwrite").partitionBy(BUCKET).parquet(target)
        written = self.spark.read.parquet(target)
        touched = written.select("ticker").distinct()
        self._write_partition(touched, "touched", batch_id)
        buckets = [r[BUCKET] for r in written.select(BUCKET).distinct().collect()]
        history = self.raw_log().where(F.col(BUCKET).isin(buckets)).join(touched, "ticker", "left_semi")
        curated = upsert_prices(history.select(*RAW_PRICE_COLUMNS))
        for name, fn in self.derive.items():
            self._write_partition(fn(curated), name, batch_id)

    def start(self, source: DataFrame, available_now: bool = True) -> StreamingQuery:
        writer = source.writeStream.foreachBatch(self.process).option(
            "checkpointLocation", self.path("checkpoint"))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()


def staged_returns(instruments: DataFrame) -> Callable[[DataFrame], DataFrame]:
    def fn(curated: DataFrame) -> DataFrame:
        return stg_prices(curated, instruments).select(*STG_PRICES_COLUMNS)
    return fn


def tail_risk(instruments: DataFrame) -> Callable[[DataFrame], DataFrame]:
    def fn(curated: DataFrame) -> DataFrame:
        return var_cvar(daily_returns(stg_prices(curated, instruments))).select(*VAR_CVAR_COLUMNS)
    return fn


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now stream to drain, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
