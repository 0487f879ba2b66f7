"""Extending the stored tail-risk mart with new trading days.

Instead of rebuilding the whole history, only returns dated within the
look-back of the new days are read (the date bound reaches the Parquet scan
as a pushed filter, and prunes date partitions when the returns table is
partitioned by date), the windows run over that slice, and only days after
the cutoff are appended to the stored mart. Each new day's 365-day
look-back still includes returns dated on or before the cutoff, so its
values equal a full rebuild's.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskline import settings
from riskline.operators.tail import VAR_CVAR_COLUMNS, var_cvar


def var_cvar_after(returns: DataFrame, cutoff: dt.date | str, days: int = settings.TAIL_DAYS) -> DataFrame:
    """``var_cvar`` rows dated after ``cutoff``, computed from the look-back slice only."""
    c = F.lit(cutoff).cast("date")
    window_start = F.date_sub(c, days)
    recent = returns.where(F.col("date") >= window_start)
    return var_cvar(recent, days=days).where(F.col("date") > c).select(*VAR_CVAR_COLUMNS)


def extend_var_cvar(returns: DataFrame, mart_path: str, cutoff: dt.date | str,
                    days: int = settings.TAIL_DAYS) -> DataFrame:
    """Append the rows after ``cutoff`` that the mart at ``mart_path`` lacks.

    Only days after the mart's last one are added, so a second run with the
    same returns adds nothing. Returns the mart's rows after the cutoff.
    """
    spark = returns.sparkSession
    last = spark.read.parquet(mart_path).agg(F.max("date")).first()[0]
    after = F.greatest(F.lit(cutoff).cast("date"), F.lit(last).cast("date"))
    start = spark.range(1).select(after).first()[0]
    var_cvar_after(returns, start, days).write.mode("append").parquet(mart_path)
    stored = spark.read.parquet(mart_path)
    return stored.where(F.col("date") > F.lit(cutoff).cast("date")).select(*VAR_CVAR_COLUMNS)
