"""Places where incidents gather, per city."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cityfeeds.operators.dedup import incident_survivors
from cityfeeds.session import shared_root

_KM = 111.195  # a degree of latitude


def incident_hotspots(incidents: DataFrame, clusters: int = 8, rounds: int = 20, cell_km: float = 2.0) -> DataFrame:
    """Up to ``clusters`` hotspots per city: ``city``, ``hotspot``, ``lon``, ``lat``, ``incidents``, ``mean_km``.

    Each incident counts once, with its surviving report; reports without a place are
    left out. Centres start in the fullest grid cells of ``cell_km`` kilometres. In each round
    every place goes to the nearest centre of its city, and the centres move to the
    mean of their places, until none moves or ``rounds`` are over. Hotspots are
    numbered from the one with most incidents; ``mean_km`` is the mean distance to it.

    Places are counted first, and a round shuffles one partial sum per centre and task,
    so the size of a city doesn't matter. Only whether a centre moved reaches the driver.
    """
    shared_root(incidents.sparkSession)
    placed = incident_survivors(incidents).where("lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90")
    places = placed.groupBy("city", "lon", "lat").agg(F.count(F.lit(1)).alias("n"))
    # One width of a degree per city keeps distances plain.
    width = places.groupBy("city").agg((F.lit(_KM) * F.cos(F.radians(F.round(F.avg("lat"), 3)))).alias("width"))
    places = places.join(width, "city").select("city", "width", "n", (F.col("lon") * F.col("width")).alias("x"), (F.col("lat") * _KM).alias("y")).checkpoint()

    def means(grouped):
        # Rounded to millimetres, so that the order of summing can't matter.
        return grouped.agg(*[F.round(F.sum(F.col(c) * F.col("n")) / F.sum("n"), 6).alias(c) for c in ("x", "y")], F.sum("n").alias("n"))

    def per_city(centres: DataFrame) -> DataFrame:
        return centres.groupBy("city").agg(F.array_sort(F.collect_list(F.struct("x", "y"))).alias("centres"))

    full = means(places.groupBy("city", F.floor(F.col("x") / cell_km).alias("i"), F.floor(F.col("y") / cell_km).alias("j")))
    rank = F.row_number().over(Window.partitionBy("city").orderBy(F.desc("n"), "i", "j"))
    centres = per_city(full.withColumn("rank", rank).where(F.col("rank") <= clusters)).checkpoint()
    near = F.array_min(F.transform("centres", lambda c: F.struct(F.hypot(F.col("x") - c["x"], F.col("y") - c["y"]).alias("km"), c.alias("centre"))))
    for _ in range(rounds):
        moved = per_city(means(places.join(centres, "city").withColumn("near", near).groupBy("city", "near.centre"))).checkpoint()
        still = moved.join(centres, ["city", "centres"], "left_anti").isEmpty()
        centres = moved
        if still:
            break
    found = places.join(centres, "city").withColumn("near", near).groupBy("city", "width", "near.centre").agg(
        F.sum("n").alias("incidents"), F.round(F.sum(F.col("near.km") * F.col("n")) / F.sum("n"), 4).alias("mean_km")
    )
    number = F.row_number().over(Window.partitionBy("city").orderBy(F.desc("incidents"), "centre"))
    return found.select(
        "city", number.alias("hotspot"), F.round(F.col("centre.x") / F.col("width"), 6).alias("lon"),
        F.round(F.col("centre.y") / _KM, 6).alias("lat"), "incidents", "mean_km",
    )
