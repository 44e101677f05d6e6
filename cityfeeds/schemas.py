"""Declared schemas and fixed vocabularies of the city feeds."""

from __future__ import annotations

from pyspark.sql import types as T

# Incident category codes and their labels as the incident feed defines them.
# Codes 12 and 13 have no label; "unknown" is lower-case on purpose.
CATEGORY_LABELS: dict[int, str] = {
    0: "unknown",
    1: "Accident",
    2: "Fog",
    3: "Dangerous Conditions",
    4: "Rain",
    5: "Ice",
    6: "Jam",
    7: "Lane Closed",
    8: "Road Closed",
    9: "Road Works",
    10: "Wind",
    11: "Flooding",
    14: "Broken Down Vehicle",
}

UNITS_SUFFIX = "_units"

# Request metadata the weather service attaches to every poll.
WEATHER_METADATA = (
    "generationtime_ms",
    "utc_offset_seconds",
    "timezone",
    "timezone_abbreviation",
    "interval",
)

WEATHER_MEASURES: dict[str, T.DataType] = {
    "temperature_2m": T.DoubleType(),
    "relative_humidity_2m": T.IntegerType(),
    "rain": T.DoubleType(),
    "snowfall": T.DoubleType(),
    "wind_speed_10m": T.DoubleType(),
    "wind_direction_10m": T.IntegerType(),
    "soil_moisture_0_1cm": T.DoubleType(),
    "weather_code": T.IntegerType(),
}

WEATHER_KNOWN: dict[str, T.DataType] = {
    "city": T.StringType(),
    "time": T.StringType(),
    **WEATHER_MEASURES,
    "generationtime_ms": T.DoubleType(),
    "utc_offset_seconds": T.IntegerType(),
    "timezone": T.StringType(),
    "timezone_abbreviation": T.StringType(),
    "interval": T.IntegerType(),
}

POLLUTION_MEASURES: dict[str, T.DataType] = {
    "aqi": T.IntegerType(),
    "co": T.DoubleType(),
    "no": T.DoubleType(),
    "no2": T.DoubleType(),
    "o3": T.DoubleType(),
    "so2": T.DoubleType(),
    "pm2_5": T.DoubleType(),
    "pm10": T.DoubleType(),
    "nh3": T.DoubleType(),
}

POLLUTION_KNOWN: dict[str, T.DataType] = {
    "city": T.StringType(),
    "timestamp": T.LongType(),
    **POLLUTION_MEASURES,
    "lon": T.DoubleType(),
    "lat": T.DoubleType(),
}

POLLUTION_DROPPED = ("lon", "lat")

INCIDENT_KNOWN: dict[str, T.DataType] = {
    "id": T.StringType(),
    "iconCat": T.IntegerType(),
    "magnitudeOfDelay": T.IntegerType(),
    "start": T.TimestampType(),
    "end": T.TimestampType(),
    "lon": T.DoubleType(),
    "lat": T.DoubleType(),
    "city": T.StringType(),
}

INCIDENT_COLUMNS = tuple(INCIDENT_KNOWN)

MESSAGE_KNOWN: dict[str, T.DataType] = {
    "msg_seq": T.LongType(),
    "received_at": T.TimestampType(),
    "payload": T.StringType(),
}

CITY_AREAS_KNOWN: dict[str, T.DataType] = {
    "city_id": T.LongType(),
    "city": T.StringType(),
    "lat": T.DoubleType(),
    "lon": T.DoubleType(),
    "minLat": T.DoubleType(),
    "minLon": T.DoubleType(),
    "maxLat": T.DoubleType(),
    "maxLon": T.DoubleType(),
}

# Dotted keys of an incident message, as the incident service flattens them,
# and the record field each one becomes.
MESSAGE_FIELDS: dict[str, str] = {
    "properties.id": "id",
    "properties.iconCategory": "iconCat",
    "properties.magnitudeOfDelay": "magnitudeOfDelay",
    "properties.startTime": "start",
    "properties.endTime": "end",
    "city": "city",
}
MESSAGE_GEOMETRY_KEY = "geometry.coordinates"


def struct_of(fields: dict[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields.items()])
