"""Joins: weather to pollution by city and hour, points to city boxes, dimensions."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_city_time(weather: DataFrame, pollution: DataFrame) -> DataFrame:
    """Inner equi-join on ``city`` and ``time``; one copy of each key is kept.

    Many-to-many: m weather rows and n samples of one key give m*n rows.
    NULL keys never match. Catalyst picks the strategy (sort-merge for two
    large feeds, broadcast when one side is measured small at run time).
    """
    return weather.join(pollution, ["city", "time"], "inner")


def with_dimension(fact: DataFrame, dim: DataFrame, on: list[str] | str, how: str = "left") -> DataFrame:
    """Join a fact table to a dimension.

    Spark broadcasts the dimension when its measured bytes are few; otherwise
    both sides shuffle and adaptive execution splits skewed partitions.
    """
    return fact.join(dim, on, how)


def _cell(v, size: float):
    return F.floor(v / F.lit(size)).cast("long")


def points_in_boxes(points: DataFrame, boxes: DataFrame, *, lat: str = "lat", lon: str = "lon",
                    cell_degrees: float | None = None) -> DataFrame:
    """Pair each point with every box that contains it (edges inclusive).

    A range join without a cross product: boxes are cut into grid cells of
    ``cell_degrees``, points are keyed by their cell, the two sides equi-join
    on the cell and the exact containment test runs on the candidates. The
    cell size defaults to the median box side so each box covers a few cells.
    Spark broadcasts the box side when its bytes are few.
    Box columns ``minLat, minLon, maxLat, maxLon`` are required.
    """
    if cell_degrees is None:
        sides = boxes.select(
            F.percentile_approx(F.greatest(F.col("maxLat") - F.col("minLat"), F.col("maxLon") - F.col("minLon")), 0.5)
        ).first()[0]
        cell_degrees = float(sides) if sides and sides > 0 and math.isfinite(sides) else 1.0
    cells = (
        boxes.where(
            F.col("minLat").isNotNull() & F.col("maxLat").isNotNull()
            & F.col("minLon").isNotNull() & F.col("maxLon").isNotNull()
        )
        .withColumn("_clat", F.explode(F.sequence(_cell(F.col("minLat"), cell_degrees), _cell(F.col("maxLat"), cell_degrees))))
        .withColumn("_clon", F.explode(F.sequence(_cell(F.col("minLon"), cell_degrees), _cell(F.col("maxLon"), cell_degrees))))
    )
    keyed = points.withColumn("_clat", _cell(F.col(lat), cell_degrees)).withColumn("_clon", _cell(F.col(lon), cell_degrees))
    joined = keyed.join(cells, ["_clat", "_clon"], "inner").where(
        F.col(lat).between(F.col("minLat"), F.col("maxLat")) & F.col(lon).between(F.col("minLon"), F.col("maxLon"))
    )
    return joined.drop("_clat", "_clon")
