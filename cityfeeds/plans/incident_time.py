"""Incidents along time: the last weather before each, and how many run at once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityfeeds.functions import parse_slot_time
from cityfeeds.functions.time import SECONDS_PER_HOUR
from cityfeeds.operators.dedup import incident_survivors
from cityfeeds.operators.timeline import last_in_slices, running_sums, slice_of

LAST_WEATHER = ("temperature_2m", "rain", "wind_speed_10m", "weather_code")


def with_last_weather(incidents: DataFrame, weather: DataFrame) -> DataFrame:
    """Each surviving incident with the newest weather of its city at or before its start.

    However old that weather is, it counts. Of several rows of one slot the first by
    temperature, rain, wind and code counts, NULLs last; its NULLs stay. The weather
    columns are NULL without a start or earlier weather.

    Weather is kept by city and hour, with the last report of the hours before, so an
    incident looks only at the few slots of its own hour.
    """
    flagged = F.struct(*[x for c in LAST_WEATHER for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c).alias(c))])
    slots = weather.select("city", F.unix_seconds(parse_slot_time("time")).alias("at"), flagged.alias("said"))
    slots = slots.where(F.col("at").isNotNull()).groupBy("city", "at").agg(F.min("said").alias("said"))
    # A start within a second still follows a report of that second.
    kept = incident_survivors(incidents).select("id", "city", "start", "iconCat", F.unix_seconds("start").alias("_at"))
    kept = kept.withColumn("slice", slice_of(F.col("_at"), SECONDS_PER_HOUR))
    known = last_in_slices(slots, "city", "at", kept.where(F.col("slice").isNotNull()), SECONDS_PER_HOUR)
    joined = kept.join(known, ["city", "slice"], "left")
    here = F.array_max(F.filter("during", lambda s: s["at"] <= F.col("_at")))
    found = joined.withColumn("_last", F.coalesce(here, F.col("before")))
    return found.select(
        "id", "city", "start", "iconCat", F.timestamp_seconds("_last.at").alias("weather_time"),
        *[F.col(f"_last.said.{c}").alias(c) for c in LAST_WEATHER],
    )


def running_incidents(incidents: DataFrame) -> DataFrame:
    """How many incidents run in each city after every instant at which one starts or ends.

    Counts surviving incidents with a start and an end that is NULL or later: each runs
    from its start up to its end. ``open_ended`` counts the running ones without an end.
    Nothing is expanded over time: starts and ends are counted per instant and summed up.
    """
    kept = incident_survivors(incidents).where(F.col("start").isNotNull() & (F.col("end").isNull() | (F.col("end") > F.col("start"))))
    one, none = F.lit(1), F.lit(0)
    changes = reduce(DataFrame.unionByName, [
        kept.select("city", F.col("start").alias("time"), one.alias("s"), none.alias("e"), F.col("end").isNull().cast("int").alias("o")),
        kept.where(F.col("end").isNotNull()).select("city", F.col("end").alias("time"), none.alias("s"), one.alias("e"), none.alias("o")),
    ])
    per_time = changes.groupBy("city", "time").agg(F.sum("s").alias("started"), F.sum("e").alias("ended"), F.sum("o").alias("opened"))
    per_time = per_time.withColumns({"at": F.unix_micros("time") / 1_000_000, "change": F.col("started") - F.col("ended")})
    summed = running_sums(per_time, "city", "at", {"change": "running", "opened": "open_ended"})
    return summed.select("city", "time", "started", "ended", "running", "open_ended")
