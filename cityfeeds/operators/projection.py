"""Column shaping and row filters."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityfeeds.schemas import UNITS_SUFFIX, WEATHER_METADATA

log = logging.getLogger(__name__)

Bound = str | dt.datetime | dt.date | None


def drop_unit_columns(df: DataFrame, suffix: str = UNITS_SUFFIX) -> DataFrame:
    """Drop every column whose name ends in ``suffix``."""
    return df.drop(*[c for c in df.columns if c.endswith(suffix)])


def drop_weather_metadata(df: DataFrame) -> DataFrame:
    """Drop unit columns and the weather service's request metadata."""
    return drop_unit_columns(df).drop(*WEATHER_METADATA)


def filter_cities(df: DataFrame, cities: Iterable[str] | None, column: str = "city") -> DataFrame:
    """Keep rows whose city is in ``cities`` (exact, case-sensitive).

    ``None`` keeps every row; an empty list keeps none.
    """
    if cities is None:
        return df
    return df.where(F.col(column).isin(list(cities)))


def bound_literal(bound: Bound) -> Column:
    """A timestamp literal for a range bound, read in UTC.

    Text is read as UTC wall-clock time; a naive ``datetime`` likewise. Going
    through text keeps the Python process's own zone out of it.
    """
    if isinstance(bound, dt.datetime):
        if bound.tzinfo is not None:
            bound = bound.astimezone(dt.timezone.utc).replace(tzinfo=None)
        text = bound.isoformat(sep=" ")
    elif isinstance(bound, dt.date):
        text = bound.isoformat() + " 00:00:00"
    else:
        text = str(bound).replace("T", " ").rstrip("Z")
        if len(text) == 10:
            text += " 00:00:00"
    return F.lit(text + "Z").cast("timestamp")


def both_bounds(start: Bound, end: Bound) -> bool:
    """A range applies only when both bounds are given; one alone is ignored."""
    if (start is None) != (end is None):
        log.warning("time range ignored: only one bound given (start=%s, end=%s)", start, end)
    return start is not None and end is not None


def filter_time_range(df: DataFrame, column: Column | str, start: Bound, end: Bound) -> DataFrame:
    """Keep rows with ``start <= column <= end`` (both inclusive)."""
    if not both_bounds(start, end):
        return df
    c = F.col(column) if isinstance(column, str) else column
    return df.where(c.between(bound_literal(start), bound_literal(end)))


def filter_day_range(df: DataFrame, day: Column | str, start: Bound, end: Bound) -> DataFrame:
    """Keep days whose midnight lies in ``[start, end]``.

    The bounds are instants and are not truncated to dates: a start of
    08:30 drops its own day, an end at midnight keeps the whole end day.
    """
    if not both_bounds(start, end):
        return df
    d = F.col(day) if isinstance(day, str) else day
    midnight = F.timestamp_seconds(F.unix_date(d).cast("long") * 86400)
    return df.where(midnight.between(bound_literal(start), bound_literal(end)))


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add ``columns``, each computed exactly once per row.

    Catalyst normally inlines a column's expression into every later use
    and into filters pushed below it, which multiplies expensive work such
    as JSON parsing. Producing the columns through a one-element generator
    (``inline(array(struct(...)))``) keeps them a single computed value that
    later expressions and filters only read.
    """
    packed = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", F.inline(F.array(packed)))
