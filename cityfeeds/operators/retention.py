"""The recent-data window: rows of the last day before an instant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityfeeds.operators.projection import Bound, bound_literal

ONE_DAY_SECONDS = 86400


def retain_recent(df: DataFrame, time_column: Column | str, as_of: Bound | Column,
                  ttl_seconds: int = ONE_DAY_SECONDS) -> DataFrame:
    """Keep rows with ``as_of - ttl < t <= as_of``; a NULL time is never recent."""
    t = F.col(time_column) if isinstance(time_column, str) else time_column
    upper = as_of if isinstance(as_of, Column) else bound_literal(as_of)
    lower = F.timestamp_seconds(F.unix_seconds(upper) - ttl_seconds)
    return df.where((t > lower) & (t <= upper))
