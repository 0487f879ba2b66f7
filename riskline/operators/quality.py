"""Data-quality checks on raw inputs and model tables.

Each check returns a DataFrame: the violating rows, or a one-row result.
Checks that need a count from two tables compute both in a single
aggregate over a tagged union, so they run as one job with no join. Only
``quality_gate`` collects anything, and only its four-row report.
"""

from __future__ import annotations

import logging
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskline import settings

log = logging.getLogger(__name__)

GATE_SCHEMA = T.StructType([
    T.StructField("check", T.StringType(), False),
    T.StructField("observed", T.StringType(), True),
    T.StructField("passed", T.BooleanType(), False),
])
TEST_SCHEMA = T.StructType([
    T.StructField("test", T.StringType(), False),
    T.StructField("target", T.StringType(), False),
    T.StructField("failures", T.LongType(), False),
])


class QualityGateError(RuntimeError):
    """Raised when an enforced quality gate has failing checks."""


def missing_close_check(landed: DataFrame) -> DataFrame:
    """Number of landed rows without a close; the check passes at zero."""
    n = F.count_if(F.col("close").isNull()).cast("bigint")
    return landed.agg(n.alias("n")).select("n", (F.col("n") == 0).alias("passed"))


def latest_date_check(landed: DataFrame) -> DataFrame:
    """The newest landed date, for freshness monitoring; it never fails."""
    return landed.agg(F.max("date").alias("max_date"))


def _count_against(values: DataFrame, column: str, catalog: DataFrame, expected: int | None) -> DataFrame:
    """Distinct non-NULL ``column`` values, compared with an expected count.

    Without an explicit ``expected`` the expectation is the row count of
    ``catalog``; both counts come from one aggregate over a tagged union.
    """
    if expected is None:
        tagged = values.select(F.col(column).alias("_v"), F.lit(0).alias("_ref")).unionByName(
            catalog.select(F.lit(None).cast("string").alias("_v"), F.lit(1).alias("_ref"))
        )
        agg = tagged.agg(
            F.count_distinct("_v").cast("bigint").alias("n"),
            F.count_if(F.col("_ref") == 1).cast("bigint").alias("expected"),
        )
    else:
        agg = values.agg(F.count_distinct(column).cast("bigint").alias("n")).withColumn(
            "expected", F.lit(int(expected)).cast("bigint")
        )
    return agg.select("n", "expected", (F.col("n") == F.col("expected")).alias("passed"))


def ticker_count_check(landed: DataFrame, instruments: DataFrame, expected: int | None = None) -> DataFrame:
    """Distinct landed tickers (exact, case-sensitive) against the instrument count."""
    return _count_against(landed, "ticker", instruments, expected)


def series_count_check(landed_macro: DataFrame, macro_series: DataFrame, expected: int | None = None) -> DataFrame:
    """Distinct landed macro series against the catalog's series count."""
    return _count_against(landed_macro, "series_id", macro_series, expected)


def approx_ticker_count(landed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of the distinct landed tickers.

    The sketch is merged map-side, so its cost is one small buffer per task
    whatever the number of rows; ``rsd`` is the relative standard deviation.
    """
    return landed.agg(F.approx_count_distinct("ticker", rsd).cast("bigint").alias("approx_tickers"))


def price_check_totals(landed: DataFrame, instruments: DataFrame) -> DataFrame:
    """One row: NULL closes, newest date, distinct tickers and the instrument count."""
    tagged = landed.select(
        F.col("close").isNull().cast("bigint").alias("_missing"), F.col("date"), F.col("ticker"),
        F.lit(0).alias("_ref"),
    ).unionByName(instruments.select(
        F.lit(0).cast("bigint").alias("_missing"), F.lit(None).cast("date").alias("date"),
        F.lit(None).cast("string").alias("ticker"), F.lit(1).alias("_ref")))
    return totals_from_partials(tagged)


def totals_from_partials(tagged: DataFrame) -> DataFrame:
    """Combine ``_missing, date, ticker, _ref`` rows (raw rows or per-batch partials)."""
    return tagged.agg(
        F.coalesce(F.sum("_missing"), F.lit(0)).cast("bigint").alias("missing"),
        F.max("date").alias("latest"),
        F.count_distinct("ticker").cast("bigint").alias("tickers"),
        F.count_if(F.col("_ref") == 1).cast("bigint").alias("instruments"),
    )


def macro_check_totals(landed_macro: DataFrame, macro_series: DataFrame) -> DataFrame:
    """One row: distinct landed series and the catalog's series count."""
    tagged = landed_macro.select(F.col("series_id"), F.lit(0).alias("_ref")).unionByName(
        macro_series.select(F.lit(None).cast("string").alias("series_id"), F.lit(1).alias("_ref")))
    return tagged.agg(
        F.count_distinct("series_id").cast("bigint").alias("series"),
        F.count_if(F.col("_ref") == 1).cast("bigint").alias("catalogued"),
    )


def gate_rows(p: DataFrame, m: DataFrame) -> DataFrame:
    """The four ``check, observed, passed`` rows from the two one-row totals."""

    def row(check, observed, passed):
        return F.struct(F.lit(check).alias("check"), observed.cast("string").alias("observed"),
                        passed.alias("passed"))

    prices_rows = p.select(F.explode(F.array(
        row("missing_close", F.col("missing"), F.col("missing") == 0),
        row("latest_date", F.date_format("latest", "yyyy-MM-dd"), F.lit(True)),
        row("ticker_count", F.col("tickers"), F.col("tickers") == F.col("instruments")),
    )).alias("r"))
    macro_rows = m.select(F.explode(F.array(
        row("series_count", F.col("series"), F.col("series") == F.col("catalogued")),
    )).alias("r"))
    return prices_rows.unionByName(macro_rows).select("r.check", "r.observed", "r.passed")


def gate_report(landed: DataFrame, landed_macro: DataFrame, instruments: DataFrame,
                macro_series: DataFrame) -> DataFrame:
    """The four raw-data checks as ``check, observed, passed`` rows.

    Prices and their catalog count are reduced in one aggregate, macro
    series and theirs in another; each yields one row.
    """
    return gate_rows(price_check_totals(landed, instruments), macro_check_totals(landed_macro, macro_series))


def quality_gate(spark: SparkSession, landed: DataFrame, landed_macro: DataFrame, instruments: DataFrame,
                 macro_series: DataFrame, enforce: bool = True, report_path: str | None = None) -> DataFrame:
    """Run the four raw-data checks, write the report, then stop the run if any failed.

    The report (four rows) is the only thing collected. With ``enforce``, a
    failing check raises ``QualityGateError`` after the report is written.
    """
    rows = gate_report(landed, landed_macro, instruments, macro_series).collect()
    report = spark.createDataFrame([Row(**r.asDict()) for r in rows], GATE_SCHEMA)
    if report_path:
        report.coalesce(1).write.mode("overwrite").json(report_path)
    failed = [r["check"] for r in rows if not r["passed"]]
    for r in rows:
        log.info("quality check %s observed=%s passed=%s", r["check"], r["observed"], r["passed"])
    if failed and enforce:
        raise QualityGateError(f"quality gate failed: {', '.join(failed)}")
    return report


def price_key_duplicates(landed: DataFrame) -> DataFrame:
    """Ticker-date keys landed more than once, with their distinct closes.

    Repeated keys are counted with a map-side partial aggregate, so even a
    key repeated very often moves only partial counts across the network.
    """
    keyed = landed.where(F.col("ticker").isNotNull() & F.col("date").isNotNull())
    return keyed.groupBy("ticker", "date").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("close").cast("bigint").alias("distinct_closes")
    ).where(F.col("n") > 1)


def overlay_missing_regime(returns: DataFrame, regimes: DataFrame) -> DataFrame:
    """Return rows (overlay rows) whose date has no macro regime.

    An overlay row's label is NULL exactly when the macro calendar has no
    row for its date (every calendar row gets a label), so this anti-joins
    the returns with the broadcast calendar dates instead of building the
    whole overlay.
    """
    dates = regimes.where(F.col("regime_label").isNotNull()).select("date")
    return returns.join(F.broadcast(dates), "date", "left_anti").select("date", "ticker")


def summary_unique_check(summary: DataFrame) -> DataFrame:
    """Tickers that occur more than once in the latest-day summary."""
    return summary.where(F.col("ticker").isNotNull()).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n")
    ).where(F.col("n") > 1)


def regime_values_check(regimes: DataFrame, accepted=settings.REGIME_LABELS) -> DataFrame:
    """Labels outside the accepted five, with their row counts; NULL passes."""
    bad = regimes.where(F.col("regime_label").isNotNull() & ~F.col("regime_label").isin(list(accepted)))
    return bad.groupBy("regime_label").agg(F.count(F.lit(1)).alias("n"))


def beta_range_check(ratios: DataFrame, low: float = settings.BETA_LOW, high: float = settings.BETA_HIGH) -> DataFrame:
    """Ratio rows whose beta is outside ``[low, high]``; NULL beta passes."""
    return ratios.where((F.col("beta_1yr") < low) | (F.col("beta_1yr") > high))


def ratios_defined_check(ratios: DataFrame) -> DataFrame:
    """Ratio rows with a NULL Sharpe or Sortino ratio."""
    return ratios.where(F.col("sharpe_1yr").isNull() | F.col("sortino_1yr").isNull())


def var_sign_check(tail: DataFrame) -> DataFrame:
    """Tail-risk rows with a positive 95% or 99% value at risk."""
    return tail.where((F.col("var_95") > 0) | (F.col("var_99") > 0)).select("date", "ticker", "var_95", "var_99")


def benchmark_beta_check(ratios: DataFrame, instruments: DataFrame,
                         role: str = settings.ROLE_BENCHMARK) -> DataFrame:
    """Mean beta of the benchmark against itself; 1 when the data is sound."""
    bench = instruments.where(F.col("role") == role).select("ticker")
    rows = ratios.join(F.broadcast(bench), "ticker", "left_semi")
    return rows.agg(F.avg("beta_1yr").alias("mean_beta"))


GATE_REPORT_SQL = """
gate AS (
  SELECT 'missing_close' AS "check", CAST(count(*) FILTER (WHERE close IS NULL) AS VARCHAR) AS observed,
         count(*) FILTER (WHERE close IS NULL) = 0 AS passed FROM landed
  UNION ALL
  SELECT 'latest_date', strftime(max(date), '%Y-%m-%d'), true FROM landed
  UNION ALL
  SELECT 'ticker_count', CAST(count(DISTINCT ticker) AS VARCHAR),
         count(DISTINCT ticker) = (SELECT count(*) FROM instruments) FROM landed
  UNION ALL
  SELECT 'series_count', CAST(count(DISTINCT series_id) AS VARCHAR),
         count(DISTINCT series_id) = (SELECT count(*) FROM macro_series) FROM landed_macro
)"""

PRICE_KEY_DUPLICATES_SQL = """
price_key_duplicates AS (
  SELECT ticker, date, count(*) AS n, count(DISTINCT close) AS distinct_closes
  FROM landed WHERE ticker IS NOT NULL AND date IS NOT NULL
  GROUP BY ticker, date HAVING count(*) > 1
)"""
