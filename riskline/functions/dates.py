"""Date parsing and the integer day number that orders every window."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY = "day"


def parse_iso_date(col: Column | str) -> Column:
    """Read the first ten characters of a text date as ``yyyy-MM-dd``.

    Handles both ``2024-01-02`` and ``2024-01-02 00:00:00``; text that does
    not parse gives NULL instead of failing the job. A cast reads dates several times
    faster than a format does, but would also take shorter forms like ``2024-1``.
    """
    c = F.col(col) if isinstance(col, str) else col
    text = F.substring(c, 1, 10)
    full = (F.substring(c, 5, 1) == "-") & (F.substring(c, 8, 1) == "-") & F.substring(c, 10, 1).between("0", "9")
    return F.when(full, text.try_cast("date"))


def day_number(col: Column | str = "date") -> Column:
    """Days since 1970-01-01, so that range frames can be written in days.

    Every window in the package orders by this one column, which lets Spark
    share a single sort between all windows on the same partitioning.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.unix_date(c)
