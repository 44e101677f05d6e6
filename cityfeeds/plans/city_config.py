"""Are all cities configured, and do they all deliver data?"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COUNTS = ("centres", "boxes", "weather_rows", "pollution_rows", "incident_rows")
_FAR = float("inf")


def city_config_check(centres: DataFrame, boxes: DataFrame, weather: DataFrame, pollution: DataFrame,
                      incidents: DataFrame) -> DataFrame:
    """One row per city name found in any of the five inputs; rows without a name are ignored.

    ``centres``, ``boxes`` and the three row counts say how often the name occurs in
    each. ``centre_inside`` tells whether every centre of the city lies in every one
    of its boxes, edges included; it is NULL without a centre or a box, and false
    where a coordinate is missing.

    Each input is counted on its own before the names meet, so a city with very many
    rows costs no more than another.
    """
    def known(c: str, otherwise: float):
        return F.coalesce(F.col(c), F.lit(otherwise))

    # The outermost centres must lie in the part that all boxes share.
    edges = {
        "centres": [f(known(c, far)).alias(f"{name}_{c}") for c in ("lat", "lon") for f, name, far in ((F.min, "least", -_FAR), (F.max, "most", _FAR))],
        "boxes": [F.max(known("minLat", _FAR)).alias("from_lat"), F.max(known("minLon", _FAR)).alias("from_lon"),
                  F.min(known("maxLat", -_FAR)).alias("to_lat"), F.min(known("maxLon", -_FAR)).alias("to_lon")],
    }
    inputs = dict(zip(COUNTS, (centres, boxes, weather, pollution, incidents), strict=True))
    counted = [
        df.where(F.col("city").isNotNull()).groupBy("city").agg(F.count(F.lit(1)).alias(name), *edges.get(name, []))
        for name, df in inputs.items()
    ]
    cities = reduce(lambda a, b: a.join(b, "city", "full"), counted)
    inside = reduce(lambda a, b: a & b, [
        (F.col(f"least_{c}") >= F.col(f"from_{c}")) & (F.col(f"most_{c}") <= F.col(f"to_{c}")) for c in ("lat", "lon")
    ])
    centre_inside = F.when(F.col("centres").isNotNull() & F.col("boxes").isNotNull(), inside)
    count = {name: F.coalesce(F.col(name), F.lit(0)).alias(name) for name in COUNTS}
    return cities.select("city", count["centres"], count["boxes"], centre_inside.alias("centre_inside"),
                         *[count[name] for name in COUNTS[2:]])
