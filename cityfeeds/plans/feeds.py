"""The three feeds with their derived time keys, ready for the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityfeeds.functions import (
    decode_category,
    epoch_to_time,
    epoch_utc_day,
    half_past_anchor,
    parse_slot_time,
    slot_day,
)
from cityfeeds.operators.projection import drop_weather_metadata
from cityfeeds.schemas import INCIDENT_COLUMNS, POLLUTION_DROPPED

WEATHER_KEYS = ("city", "time")
POLLUTION_KEYS = ("city", "timestamp")


def weather_measures(weather: DataFrame) -> list[str]:
    """Measure columns of a weather frame, in file order."""
    skip = set(WEATHER_KEYS) | {"day"}
    return [c for c in drop_weather_metadata(weather).columns if c not in skip]


def pollution_measures(pollution: DataFrame) -> list[str]:
    """Measure columns of a pollution frame, in file order."""
    skip = set(POLLUTION_KEYS) | set(POLLUTION_DROPPED) | {"sample_time", "anchor", "day"}
    return [c for c in pollution.columns if c not in skip]


def prepare_weather(weather_raw: DataFrame) -> DataFrame:
    """``city``, slot ``time`` as a UTC instant, its ``day``, then the measures.

    Unit columns and request metadata are dropped; the UTC offset is ignored.
    """
    measures = weather_measures(weather_raw)
    return weather_raw.select(
        "city",
        parse_slot_time("time").alias("time"),
        slot_day("time").alias("day"),
        *measures,
    )


def prepare_pollution(pollution_raw: DataFrame) -> DataFrame:
    """``city``, raw ``timestamp``, ``sample_time``, half-past ``anchor``, UTC ``day``, measures."""
    measures = pollution_measures(pollution_raw)
    ts = F.col("timestamp")
    return pollution_raw.select(
        "city",
        "timestamp",
        epoch_to_time(ts).alias("sample_time"),
        half_past_anchor(ts).alias("anchor"),
        epoch_utc_day(ts).alias("day"),
        *measures,
    )


def prepare_incidents(incidents_raw: DataFrame) -> DataFrame:
    """The eight record columns plus ``category``, the label of ``iconCat``."""
    return incidents_raw.select(
        "id",
        "iconCat",
        decode_category("iconCat").alias("category"),
        *[c for c in INCIDENT_COLUMNS if c not in ("id", "iconCat")],
    )
