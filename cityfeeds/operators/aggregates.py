"""Daily aggregates and category counts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cityfeeds.functions import decode_category, round3

log = logging.getLogger(__name__)

AGGREGATES = {
    "sum": ("sum", F.sum),
    "mean": ("avg", F.avg),
    "max": ("max", F.max),
}

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame, names: list[str]) -> list[str]:
    """The names in ``names`` whose type is numeric; others are skipped with a warning."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    kept = [n for n in names if isinstance(types[n], _NUMERIC)]
    skipped = [n for n in names if n not in kept]
    if skipped:
        log.warning("non-numeric measures skipped: %s", skipped)
    return kept


def round_doubles(df: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Round every floating-point column not in ``keep`` to three decimals."""
    cols = []
    for f in df.schema.fields:
        if f.name not in keep and isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(round3(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def daily_aggregate(df: DataFrame, measures: list[str], how: str | None, keys: tuple[str, ...] = ("city", "day"),
                    detail_columns: tuple[str, ...] = ()) -> DataFrame:
    """Aggregate ``measures`` per ``keys`` with ``how`` in ``sum``, ``mean``, ``max``.

    Output columns are the keys, then ``<sum|avg|max>_<measure>``. Floating
    results are rounded to three decimals; integer results stay exact. NULLs
    are ignored and an all-NULL group gives NULL. With ``how=None`` rows come
    back unaggregated (keys, ``detail_columns`` and measures), rounded the same
    way. Output is sorted by the keys.
    """
    if how is None:
        out = df.select(*keys, *detail_columns, *measures)
        return round_doubles(out, keys + detail_columns).orderBy(*keys)
    if how not in AGGREGATES:
        raise ValueError(f"unknown aggregate {how!r}; use one of {sorted(AGGREGATES)} or None")
    prefix, fn = AGGREGATES[how]
    kept = numeric_columns(df, measures)
    out = df.groupBy(*keys).agg(*[fn(m).alias(f"{prefix}_{m}") for m in kept])
    return round_doubles(out, keys).orderBy(*keys)


def count_by_category(survivors: DataFrame) -> DataFrame:
    """Surviving incidents per city and category label (``city, category, count``)."""
    return (
        survivors.groupBy("city", decode_category("iconCat").alias("category"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("city", "category")
    )
