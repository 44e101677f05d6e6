"""Pollution along time: episodes above a limit, and means over the last 24 hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cityfeeds.functions.time import SECONDS_PER_DAY, SECONDS_PER_HOUR
from cityfeeds.operators.timeline import running_sums, slice_of

PM25_LIMIT = 15.0
LONGEST_GAP = 3 * SECONDS_PER_HOUR
ROLLING = ("pm10", "pm2_5", "co", "aqi")


def pollution_episodes(pollution: DataFrame, limit: float = PM25_LIMIT, longest_gap: int = LONGEST_GAP) -> DataFrame:
    """Longest stretches of successive PM2.5 samples above ``limit``, no two further apart than ``longest_gap`` seconds.

    Samples of one city and second count as their greatest value; those without a
    value interrupt nothing. One row per episode: ``city``, ``first_time``,
    ``last_time``, ``samples`` and ``max_pm2_5``.

    Slices are a day long, or as long as the gap, so the sample before the first of a
    slice is in the slice before or too far away to matter.
    """
    width = max(SECONDS_PER_DAY, longest_gap)
    samples = pollution.where(F.col("pm2_5").isNotNull()).groupBy("city", "timestamp").agg(F.max("pm2_5").alias("value"))
    samples = samples.withColumn("slice", slice_of(F.col("timestamp"), width))
    last = samples.groupBy("city", "slice").agg(F.max(F.struct("timestamp", "value")).alias("carried"))
    carried = last.select("city", (F.col("slice") + 1).alias("slice"), "carried")
    inside = Window.partitionBy("city", "slice").orderBy("timestamp")
    before = F.coalesce(F.lag(F.struct("timestamp", "value")).over(inside), F.col("carried"))
    above = samples.join(carried, ["city", "slice"], "left").withColumn("before", before).where(F.col("value") > limit)
    follows = (F.col("before.value") > limit) & (F.col("timestamp") - F.col("before.timestamp") <= longest_gap)
    begun = above.select("city", "timestamp", "value", F.when(follows, 0).otherwise(1).alias("begins"))
    numbered = running_sums(begun, "city", "timestamp", {"begins": "episode"}, width)
    episodes = numbered.groupBy("city", "episode").agg(
        F.timestamp_seconds(F.min("timestamp")).alias("first_time"), F.timestamp_seconds(F.max("timestamp")).alias("last_time"),
        F.count(F.lit(1)).alias("samples"), F.max("value").alias("max_pm2_5"),
    )
    return episodes.drop("episode")


def rolling_means(pollution: DataFrame, seconds: int = SECONDS_PER_DAY, measures: tuple[str, ...] = ROLLING) -> DataFrame:
    """For every city and sample time, the means over the ``seconds`` up to and including it.

    ``samples`` counts the rows of the window, repeats included; a mean ignores NULLs.
    Samples go to the slice of their time and, as history, to the next one, so that
    every window lies in one slice and a city is spread over many.
    """
    parts = {f"{kind}_{m}": f(F.col(m).cast("double")) for m in measures for kind, f in (("sum", F.sum), ("n", F.count), ("min", F.min), ("max", F.max))}
    per_time = pollution.groupBy("city", "timestamp").agg(F.count(F.lit(1)).alias("rows"), *[v.alias(k) for k, v in parts.items()])
    own = slice_of(F.col("timestamp"), seconds)
    copies = per_time.withColumn("later", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("slice", own + F.col("later"))
    window = Window.partitionBy("city", "slice").orderBy("timestamp").rangeBetween(1 - seconds, 0)

    def mean(m: str):
        total, n = F.sum(f"sum_{m}").over(window), F.sum(f"n_{m}").over(window)
        # Rounding must not carry a mean past the values it is made of.
        return F.when(n > 0, F.least(F.greatest(total / n, F.min(f"min_{m}").over(window)), F.max(f"max_{m}").over(window)))

    rolled = copies.select("city", "timestamp", "later", F.sum("rows").over(window).alias("samples"), *[mean(m).alias(f"avg_{m}") for m in measures])
    return rolled.where(F.col("later") == 0).drop("later")
