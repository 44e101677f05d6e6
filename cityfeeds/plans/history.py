"""The landed feeds kept as a history by day."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cityfeeds.functions import epoch_utc_day, slot_day, utc_day
from cityfeeds.operators.batches import add_batch, read_batches
from cityfeeds.schemas import INCIDENT_KNOWN, POLLUTION_KNOWN, WEATHER_KNOWN, struct_of

FEEDS = {"weather": WEATHER_KNOWN, "pollution": POLLUTION_KNOWN, "incident": INCIDENT_KNOWN}


def store_feeds(spark: SparkSession, root: str, batch: str, weather: DataFrame, pollution: DataFrame,
                incidents: DataFrame) -> None:
    """Add the rows of one landing to the history, each to its own UTC day.

    Repeated rows are kept, but a ``batch`` stored before is not stored again.
    Incidents without a start go to a NULL day.
    """
    add_batch(spark, root, batch, {
        "weather": weather.withColumn("day", slot_day("time")),
        "pollution": pollution.withColumn("day", epoch_utc_day("timestamp")),
        "incident": incidents.withColumn("day", utc_day("start")),
    })


def read_history(spark: SparkSession, root: str, feed: str, extra: dict[str, T.DataType] | None = None) -> DataFrame:
    """Rows of ``weather``, ``pollution`` or ``incident`` with their ``day``; ``extra`` declares further columns."""
    return read_batches(spark, root, feed, struct_of({**FEEDS[feed], **(extra or {}), "day": T.DateType()}))


def history_days(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows and distinct cities per feed and day."""
    def days(feed: str) -> DataFrame:
        cities = read_history(spark, root, feed).groupBy("day", "city").agg(F.count(F.lit(1)).alias("n"))
        return cities.groupBy(F.lit(feed).alias("feed"), "day").agg(F.sum("n").alias("rows"), F.count("city").alias("cities"))

    return reduce(DataFrame.unionByName, [days(feed) for feed in FEEDS])
