"""The scheduled daily refresh: land, gate, build, test and export.

Each step writes its tables in full under a warehouse folder and then
records a completion marker that belongs to its run. A rerun with
``resume=True`` goes on with the last run if that was interrupted and its
inputs are still the same: it skips the steps that run finished. Otherwise it
is a new run, gate included. Each step
reads its inputs back from the stored tables of earlier steps, which cuts
the lineage at every layer: a lost executor only recomputes the current
step.
"""

from __future__ import annotations

import logging
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.operators import curate, prices, quality, rolling
from riskline.operators.curate import CURATED_COLUMNS
from riskline.operators.model_tests import measure, report
from riskline.plans.models import RiskModels
from riskline.session import scratch_path
from riskline.sources import files, landing
from riskline.sources.tables import Tables

log = logging.getLogger(__name__)

STEPS = ("land", "gate", "upsert", "staging", "intermediate", "marts", "export")


#: The model whose tests apply to each mart.
MART_MODELS = {"mart_var_cvar": "var_cvar", "mart_risk_ratios": "risk_ratios", "mart_correlation": "sector_correlation",
               "mart_macro_overlay": "macro_overlay", "mart_sector_summary": "sector_summary"}


#: Where models are stored that later steps start from.
STORED = {"landed_prices": "raw_prices", "landed_macro": "raw_macro", "curated": "curated_prices", "staged": "stg_prices",
          "stg_macro": "stg_macro", "returns": "daily_returns", "rolling": "rolling_stats", "regimes": "macro_regimes"}


class RefreshStopped(RuntimeError):
    """Raised inside a refresh when the gate fails under ``enforce``."""


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


class DailyRefresh:
    """One refresh of the warehouse from the input tables under ``root``.

    ``warehouse`` holds the model tables, the gate report, the model test
    results and the step markers; ``export_dir`` receives the CSV marts.
    """

    #: The input tables that a run reads.
    INPUTS = ("bars", "landings", "instruments", "macro_obs", "macro_series")

    def __init__(self, spark: SparkSession, root: str, warehouse: str, export_dir: str,
                 enforce: bool = True, stop_after: str | None = None):
        self.spark = spark
        self.tables = Tables(spark, root)
        self.warehouse = warehouse
        self.export_dir = export_dir
        self.enforce = enforce
        self.stop_after = stop_after
        self.failures: dict[tuple[str, str], int] = {}

    def table(self, name: str) -> str:
        return os.path.join(self.warehouse, name)

    def marker(self, step: str) -> str:
        return os.path.join(self.warehouse, "_steps", self.run_id, step)

    def inputs(self) -> str:
        """A digest of the input tables' files, by which any changed input is noticed."""
        digest = []
        for name in self.INPUTS:
            file = self.tables.read(name).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
            digest += file.distinct().agg(F.sum(F.xxhash64(*file.columns).cast("decimal(38,0)"))).first()
        return str(digest)

    def open_run(self, resume: bool) -> None:
        """Take up the last run, or start a new one and record it."""
        log_path, inputs = os.path.join(self.warehouse, "_runs"), self.inputs()
        if resume and path_exists(self.spark, log_path):
            last = self.spark.read.schema("run string, started timestamp, inputs string").json(log_path).orderBy(
                F.desc("started")).first()
            self.run_id = last["run"]
            if last["inputs"] == inputs and not self.done(STEPS[-1]):
                return
        self.run_id = uuid.uuid4().hex
        self.spark.createDataFrame([(self.run_id, inputs)], "run string, inputs string").withColumn(
            "started", F.current_timestamp()).write.mode("append").json(log_path)

    def curated_versions(self) -> list[str]:
        """Complete versions of the curated table, oldest first."""
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
            os.path.join(self.table("curated_prices"), "version-*", "_SUCCESS"))
        found = hadoop.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(hadoop)
        return sorted(str(f.getPath().getParent().toString()) for f in found or [])

    def done(self, step: str) -> bool:
        return path_exists(self.spark, self.marker(step))

    def _mark(self, step: str) -> None:
        self.spark.createDataFrame([(step,)], "step string").write.mode("overwrite").json(self.marker(step))

    def write(self, df: DataFrame, name: str, model: str = "") -> None:
        """Replace a stored table in full; the tests of its model are measured on the way."""
        self.failures |= measure(df, {model: "true"}, lambda table: table.write.mode("overwrite").parquet(self.table(name))).failures

    def read(self, name: str) -> DataFrame:
        if name == "curated_prices":
            return self.spark.read.parquet(self.curated_versions()[-1])
        return self.spark.read.parquet(self.table(name))

    def stored_models(self, *names: str) -> RiskModels:
        """Models over those stored tables that this run has written already.

        Others may be there from an earlier run, and must be computed anew.
        """
        return RiskModels(self.tables, {
            name: self.read(STORED[name]) for name in names
            if (self.curated_versions() if name == "curated" else path_exists(self.spark, self.table(STORED[name])))})

    def store_tests(self, layer: str) -> None:
        """Store the failure counts of the layer's model tests."""
        for (test, target), failures in self.failures.items():
            if failures:
                log.warning("model test %s on %s: %d failing rows", test, target, failures)
        found, self.failures = report(self.spark, self.failures), {}
        self.write(found, f"model_tests/{layer}")

    # Steps.
    def land(self) -> None:
        if landing.has_loaded_files(self.tables.landings, "prices"):
            self.write(landing.land_price_files(self.tables.bars, self.tables.landings), "raw_prices")
        else:
            log.warning("no loaded price files; the raw price table is left unchanged")
        self.write(landing.land_macro_files(self.tables.macro_obs), "raw_macro")

    def gate(self) -> None:
        m = self.stored_models("landed_prices", "landed_macro")
        try:
            quality.quality_gate(self.spark, m.landed_prices, m.landed_macro, self.tables.instruments,
                                 self.tables.macro_series, enforce=self.enforce,
                                 report_path=self.table("quality_gate"))
        except quality.QualityGateError as exc:
            raise RefreshStopped(str(exc)) from exc

    def upsert(self) -> None:
        landed = self.read("raw_prices")
        versions = self.curated_versions()
        if versions:
            merged = curate.merge_prices(self.read("curated_prices"), landed)
        else:
            merged = curate.upsert_prices(landed)
        # Each merge is a new version that counts once it is complete, so a crash
        # while writing leaves the earlier landings readable.
        self.write(merged.select(*CURATED_COLUMNS), f"curated_prices/version-{len(versions):08d}")

    def staging(self) -> None:
        m = self.stored_models("landed_macro", "curated")
        self.write(prices.stg_prices(m.curated, self.tables.instruments).select(*prices.STG_PRICES_COLUMNS),
                   "stg_prices", "stg_prices")
        self.write(m.stg_macro.orderBy("date"), "stg_macro", "stg_macro")
        self.store_tests("staging")

    def intermediate(self) -> None:
        m = self.stored_models("staged", "stg_macro")
        self.write(prices.daily_returns(m.staged).select(*prices.DAILY_RETURNS_COLUMNS), "daily_returns", "daily_returns")
        s = self.stored_models("staged", "stg_macro", "returns")
        self.write(rolling.rolling_stats(s.returns).select(*rolling.ROLLING_STATS_COLUMNS), "rolling_stats", "rolling_stats")
        self.write(s.regimes, "macro_regimes", "macro_regimes")
        self.store_tests("intermediate")

    def marts(self) -> None:
        m = self.stored_models(*STORED)
        m.store("price_panel", self.table("risk_panel"))
        for name, mart in m.marts().items():
            self.write(mart, name, MART_MODELS.get(name, name))
        self.store_tests("marts")

    def export(self) -> None:
        from riskline import settings
        marts = {name: self.read(name) for name in settings.MART_NAMES}
        self.write(files.export_marts(marts, self.export_dir), "export_counts")

    def run(self, resume: bool = False) -> DataFrame:
        """Run the steps in order; return the export row counts.

        With ``enforce`` and a failing gate the run stops after writing the
        gate report, nothing after the gate is written, and the result has
        no rows.
        """
        self.open_run(resume)
        steps: dict[str, Callable[[], None]] = {s: getattr(self, s) for s in STEPS}
        for step in STEPS:
            if resume and self.done(step):
                log.info("step %s already done; skipped", step)
                continue
            try:
                steps[step]()
            except RefreshStopped as exc:
                log.error("refresh stopped at the gate: %s", exc)
                return self.spark.createDataFrame([], files.ROW_COUNT_SCHEMA)
            self._mark(step)
            if self.stop_after == step:
                log.info("refresh paused after step %s", step)
                return self.spark.createDataFrame([], files.ROW_COUNT_SCHEMA)
        return self.read("export_counts")


def daily_refresh(spark: SparkSession, root: str, warehouse: str | None = None, export_dir: str | None = None,
                  enforce: bool = True, resume: bool = False) -> DataFrame:
    """Land, gate, rebuild and export; returns one row per exported mart with its row count."""
    warehouse = warehouse or scratch_path(spark, "warehouse")
    export_dir = export_dir or os.path.join(warehouse, "exports")
    return DailyRefresh(spark, root, warehouse, export_dir, enforce=enforce).run(resume=resume)
