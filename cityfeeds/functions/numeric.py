"""Rounding of report measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values at or beyond this magnitude do not fit DECIMAL(38, 9) and are rounded
# as doubles instead.
_DECIMAL_LIMIT = 1e28


def round3(value: Column | str, scale: int = 3) -> Column:
    """Round a double to ``scale`` decimals, halves away from zero.

    The value first passes through DECIMAL(38, 9), which absorbs the last-bit
    noise that different summation orders leave in an aggregate, so the same
    group rounds the same way whatever the partitioning. NaN, infinities and
    huge values bypass the decimal step.
    """
    v = F.col(value) if isinstance(value, str) else value
    exact = F.round(v.cast("decimal(38,9)"), scale).cast("double")
    plain = F.round(v, scale)
    return F.when(F.isnan(v) | (F.abs(v) >= _DECIMAL_LIMIT), plain).otherwise(exact)
