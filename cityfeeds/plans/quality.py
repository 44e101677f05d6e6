"""Feed health: repeats, coverage, the city dimension."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cityfeeds.functions import parse_slot_time


def repeat_counts(feeds: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows (all columns, NULLs equal) and repeats per named feed.

    One pass per feed: rows are grouped by a digest of all their columns, so that
    long texts aren't shuffled. The number of groups is the distinct count and
    the sum of group sizes the row count.
    """
    def digest(df: DataFrame) -> Column:
        exact = {
            T.TimestampType: lambda c: F.unix_micros(c), T.DoubleType: lambda c: c + F.lit(0.0), T.FloatType: lambda c: c + F.lit(0.0)
        }  # JSON cuts times to milliseconds and tells -0.0 from 0.0
        values = [exact.get(type(f.dataType), lambda c: c)(F.col(f.name)).alias(f.name) for f in df.schema.fields]
        return F.sha2(F.to_json(F.struct(*values), {"ignoreNullFields": "false"}), 256)

    parts = []
    for name, df in feeds.items():
        groups = df.groupBy(digest(df)).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(groups.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
        ).select(F.lit(name).alias("feed"), "rows", "distinct_rows"))
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows"))


def weather_coverage(city_areas: DataFrame, weather_raw: DataFrame) -> DataFrame:
    """Per configured city: weather rows, distinct slots, half-past slots, first and last slot.

    Weather is aggregated per (city, slot), then per city, so no distinct
    aggregate fans rows out; the small per-city result joins the city table.
    """
    slots = (
        weather_raw.select("city", parse_slot_time("time").alias("t"))
        .groupBy("city", "t")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_city = slots.groupBy("city").agg(
        F.sum("n").alias("rows"),
        F.count("t").alias("slots"),
        F.count(F.when(F.pmod(F.unix_seconds("t"), F.lit(3600)) == 1800, F.col("t"))).alias("half_past_slots"),
        F.min("t").alias("first_time"),
        F.max("t").alias("last_time"),
    )
    joined = city_areas.select("city_id", "city").join(per_city, "city", "left")
    return joined.select(
        "city_id",
        "city",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("slots", F.lit(0)).cast("long").alias("slots"),
        F.coalesce("half_past_slots", F.lit(0)).cast("long").alias("half_past_slots"),
        "first_time",
        "last_time",
    )


def city_dimension(city_areas: DataFrame) -> DataFrame:
    """The configured cities with a check that each centre lies inside its own box."""
    inside = F.col("lat").between(F.col("minLat"), F.col("maxLat")) & F.col("lon").between(F.col("minLon"), F.col("maxLon"))
    return city_areas.select(
        "city_id", "city", "lat", "lon", "minLat", "minLon", "maxLat", "maxLon",
        F.coalesce(inside, F.lit(False)).alias("centre_inside"),
    )
