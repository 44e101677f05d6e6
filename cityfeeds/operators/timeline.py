"""Running figures along time, worked out in slices.

A window over a whole key would sort everything of a hot key in one task. Here each
slice of time is summed up first, the sums of earlier slices are carried along the
short list of slices, and rows meet only those of their own slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cityfeeds.functions.time import SECONDS_PER_DAY


def slice_of(seconds: Column, width: int = SECONDS_PER_DAY) -> Column:
    """Number of the time slice that holds an epoch second."""
    return F.floor(seconds / width).cast("long")


def running_sums(rows: DataFrame, key: str, seconds: str, values: dict[str, str], width: int = SECONDS_PER_DAY) -> DataFrame:
    """``rows`` plus, for each of ``values`` (column: new name), its sum up to and including the row's time.

    ``seconds`` is a column of epoch seconds, at most one row of a ``key`` having each.
    NULL keys form one group.
    """
    sliced = rows.withColumn("_slice", slice_of(F.col(seconds), width))
    totals = sliced.groupBy(F.col(key).alias("_key"), F.col("_slice").alias("_of")).agg(*[F.sum(v).alias(f"_{n}") for v, n in values.items()])
    before = Window.partitionBy("_key").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    earlier = totals.select("_key", "_of", *[F.coalesce(F.sum(f"_{n}").over(before), F.lit(0)).alias(f"_{n}") for n in values.values()])
    inside = Window.partitionBy(key, "_slice").orderBy(seconds).rowsBetween(Window.unboundedPreceding, 0)
    summed = sliced.withColumns({n: F.sum(v).over(inside) for v, n in values.items()})
    joined = summed.join(earlier, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_slice") == F.col("_of")))
    return joined.select(*rows.columns, *[(F.col(n) + F.col(f"_{n}")).alias(n) for n in values.values()])


def last_in_slices(events: DataFrame, key: str, seconds: str, asked: DataFrame, width: int) -> DataFrame:
    """What was known of each key at the start of and during every slice that ``asked`` needs.

    ``events`` has ``key``, ``seconds`` (once per key) and any further columns; ``asked``
    has ``key`` and ``slice``. Returns ``key``, ``slice``, ``during`` (the slice's events as
    structs, ``seconds`` first) and ``before``, the last event of all earlier slices.
    """
    event = F.struct(seconds, *[c for c in events.columns if c not in (key, seconds)])
    per_slice = events.groupBy(key, slice_of(F.col(seconds), width).alias("slice")).agg(
        F.collect_list(event).alias("during"), F.max(event).alias("newest")
    )
    every = per_slice.unionByName(asked.select(key, "slice").distinct(), allowMissingColumns=True)
    every = every.groupBy(key, "slice").agg(F.first("during", ignorenulls=True).alias("during"), F.max("newest").alias("newest"))
    before = Window.partitionBy(key).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    return every.select(key, "slice", "during", F.last("newest", ignorenulls=True).over(before).alias("before"))
