"""Readings that cannot be true, such as the glitches of a sensor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityfeeds.functions import epoch_to_time, parse_slot_time

# Least and greatest possible value of each measure; both bounds are possible.
ANY = float("inf")
POSSIBLE: dict[str, tuple[float, float]] = {
    "temperature_2m": (-90, 57), "relative_humidity_2m": (0, 100), "rain": (0, ANY), "snowfall": (0, ANY),
    "wind_speed_10m": (0, ANY), "wind_direction_10m": (0, 360), "soil_moisture_0_1cm": (0, 1), "weather_code": (0, 99),
    "aqi": (1, 5), "co": (0, ANY), "no": (0, ANY), "no2": (0, ANY), "o3": (0, ANY), "so2": (0, ANY),
    "pm2_5": (0, ANY), "pm10": (0, ANY), "nh3": (0, ANY),
}


def _impossible(measure: str) -> Column:
    low, high = POSSIBLE[measure]
    value = F.col(measure).cast("double")
    # NaN counts as greater than any number.
    return F.coalesce((value < low) | (value > high) | (value == ANY) | F.isnan(value), F.lit(False))


def without_impossible(feed: DataFrame) -> DataFrame:
    """The same rows with impossible values set to NULL."""
    return feed.withColumns({m: F.when(~_impossible(m), F.col(m)) for m in feed.columns if m in POSSIBLE})


def impossible_readings(weather: DataFrame, pollution: DataFrame) -> DataFrame:
    """One row per impossible value of each row of both feeds: ``feed, city, time, measure, value``."""
    def found(feed: DataFrame, name: str, time: Column) -> DataFrame:
        values = [
            F.when(_impossible(m), F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")))
            for m in feed.columns if m in POSSIBLE
        ]
        rows = feed.select(F.lit(name).alias("feed"), "city", time.alias("time"), F.explode(F.array_compact(F.array(*values))).alias("at"))
        return rows.select("feed", "city", "time", "at.measure", "at.value")

    return found(weather, "weather", parse_slot_time("time")).unionByName(found(pollution, "pollution", epoch_to_time("timestamp")))
