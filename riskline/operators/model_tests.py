"""Model tests, counted by the job that writes the table.

A test is a condition that no row may meet. The conditions are attached to the
table as observed metrics just before it is written, so rows and failures are known
when the write ends and nothing is read back. They stand behind the last shuffle,
where Spark counts each task once even if some had to be repeated.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from riskline import settings
from riskline.operators.quality import TEST_SCHEMA

_LABELS = ", ".join(f"'{label}'" for label in settings.REGIME_LABELS)
_NTH = "_nth_of_ticker"

#: For each model: test, tested column and the condition of a failing row.
MODEL_TESTS = {
    "stg_prices": [("not_null", "date", "date IS NULL"), ("not_null", "ticker", "ticker IS NULL")],
    "stg_macro": [("not_null", "date", "date IS NULL")],
    "daily_returns": [("not_null", "date", "date IS NULL"), ("not_null", "ticker", "ticker IS NULL")],
    "rolling_stats": [("not_null", "date", "date IS NULL")],
    "macro_regimes": [("accepted_values", "regime_label", f"regime_label NOT IN ({_LABELS})")],
    "var_cvar": [("not_null", "date", "date IS NULL"), ("not_null", "ticker", "ticker IS NULL"),
                 ("var_negative", "var_95", "var_95 > 0 OR var_99 > 0")],
    "risk_ratios": [("not_null", "date", "date IS NULL"), ("not_null", "ticker", "ticker IS NULL"),
                    ("beta_range", "beta_1yr", f"beta_1yr < {settings.BETA_LOW} OR beta_1yr > {settings.BETA_HIGH}"),
                    ("ratios_defined", "sharpe_1yr", "sharpe_1yr IS NULL OR sortino_1yr IS NULL")],
    "sector_correlation": [("not_null", "correlation_63d", "correlation_63d IS NULL")],
    "macro_overlay": [("not_null", "regime_label", "regime_label IS NULL")],
    # A ticker that occurs more than once fails once.
    "sector_summary": [("not_null", "ticker", "ticker IS NULL"), ("unique", "ticker", f"ticker IS NOT NULL AND {_NTH} = 2")],
}


class Measured(NamedTuple):
    """Row counts by model, and failing rows by test and target."""
    rows: dict[str, int]
    failures: dict[tuple[str, str], int]


def measure(df: DataFrame, models: Mapping[str, str], save: Callable[[DataFrame], None]) -> Measured:
    """Save a table and count its rows and the failures of its tests on the way.

    ``models`` names the models whose rows the table holds, each with the condition that picks them;
    names without tests are only counted. ``save`` must write the table in one action.
    """
    tests = {(test, f"{model}.{column}"): f"({rows}) AND ({fails})" for model, rows in models.items()
             for test, column, fails in MODEL_TESTS.get(model, [])}
    numbered = df
    if any(_NTH in condition for condition in tests.values()):
        numbered = df.withColumn(_NTH, F.row_number().over(Window.partitionBy("ticker").orderBy("ticker")))
    conditions = [*models.values(), *tests.values()]
    observation = Observation()
    save(numbered.observe(observation, *[F.count_if(F.expr(c)).alias(f"m{i}") for i, c in enumerate(conditions)])
         .select(*df.columns))
    found = observation.get  # has no entries if Spark saw that the table is empty and skipped it
    counts = [found.get(f"m{i}", 0) for i in range(len(conditions))]
    return Measured(dict(zip(models, counts)), dict(zip(tests, counts[len(models):], strict=True)))


def without_saving(df: DataFrame) -> None:
    """For ``measure``: compute the table and keep nothing."""
    df.write.format("noop").mode("overwrite").save()


def report(spark: SparkSession, failures: Mapping[tuple[str, str], int]) -> DataFrame:
    """One row per test with its number of failing rows."""
    return spark.createDataFrame([(*test, count) for test, count in failures.items()], TEST_SCHEMA)


def mart_tests(models: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the named model tables and count each test's failing rows."""
    spark, failures = next(iter(models.values())).sparkSession, {}
    for name, df in models.items():
        failures |= measure(df, {name: "true"}, without_saving).failures
    return report(spark, failures)
