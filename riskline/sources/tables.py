"""Reading the input tables and storing model tables.

Inputs are Parquet tables in one folder (``bars``, ``landings``,
``instruments``, ``macro_obs``, ``macro_series``, ``episodes``). Model
tables are stored as Parquet folders that are replaced in full.
"""

from __future__ import annotations

import os
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = ("bars", "landings", "instruments", "macro_obs", "macro_series", "episodes")


class Tables:
    """Lazy readers for the input tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return os.path.join(self.root, f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    @cached_property
    def bars(self) -> DataFrame:
        return self.read("bars")

    @cached_property
    def landings(self) -> DataFrame:
        return self.read("landings")

    @cached_property
    def instruments(self) -> DataFrame:
        return self.read("instruments")

    @cached_property
    def macro_obs(self) -> DataFrame:
        return self.read("macro_obs")

    @cached_property
    def macro_series(self) -> DataFrame:
        return self.read("macro_series")

    @cached_property
    def episodes(self) -> DataFrame:
        return self.read("episodes")


def replace_table(df: DataFrame, path: str) -> int:
    """Write ``df`` as Parquet at ``path``, replacing what was there.

    Returns the number of rows written, counted from the written files so the
    plan is not run twice.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path).count()


def scan_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored model table."""
    return spark.read.parquet(path)


def publish_table(df: DataFrame, name: str, warehouse: str) -> DataFrame:
    """Replace the named table in full and return it.

    The new rows are written to a folder of their own before the name is pointed
    to it, so a failed write leaves the former table as it was.
    """
    spark = df.sparkSession
    path = os.path.join(warehouse, f"{name}-{uuid.uuid4().hex[:12]}")
    df.write.parquet(path)
    if spark.catalog.tableExists(name) and spark.table(name).schema == spark.read.parquet(path).schema:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
    spark.catalog.refreshTable(name)
    return spark.table(name)
