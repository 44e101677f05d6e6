"""The two JSON files that configure the cities: centres and request boxes.

Each is one array of objects. Types are declared; a file that is no such array, or
holds text where a number belongs, is rejected when it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CENTRES = "city string, lat double, lon double"
BOXES = "city string, minLat double, minLon double, maxLat double, maxLon double"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).option("multiLine", True).option("mode", "FAILFAST").json(path)


def read_city_centres(spark: SparkSession, path: str) -> DataFrame:
    """``city``, ``lat`` and ``lon`` of each configured centre."""
    return _read(spark, path, CENTRES)


def read_city_boxes(spark: SparkSession, path: str) -> DataFrame:
    """``city`` and the edges of each configured request box."""
    return _read(spark, path, BOXES)
