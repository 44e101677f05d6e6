"""How weather and pollution measures move together in the hourly pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityfeeds.functions import half_past_anchor, parse_slot_time, round3
from cityfeeds.schemas import POLLUTION_MEASURES
from cityfeeds.session import fresh_dir

# Directions and weather codes have no order to correlate.
ORDERED_WEATHER = ("temperature_2m", "relative_humidity_2m", "rain", "snowfall", "wind_speed_10m", "soil_moisture_0_1cm")
MEASURES = (*ORDERED_WEATHER, *POLLUTION_MEASURES)


def _city_means(rows: DataFrame) -> DataFrame:
    """Each city's mean of every measure, written so that its size is known before it is joined."""
    means = rows.groupBy("city").agg(*[F.avg(m).alias(f"mean_{m}") for m in MEASURES])
    out = fresh_dir(rows.sparkSession, "city_means")
    means.write.parquet(out)
    return rows.sparkSession.read.schema(means.schema).parquet(out)


def _sums(measure: str) -> Column:
    """Count, sums and extremes of one measure."""
    m = F.col(measure)
    return F.struct(F.lit(measure).alias("measure"), F.count(m).alias("n"), F.sum(m).alias("sum"),
                    F.sum(m * m).alias("squares"), F.min(m).alias("low"), F.max(m).alias("high"))


def _hourly_sums(weather: DataFrame, pollution: DataFrame) -> DataFrame:
    """Sums of all measures per city and hour that both feeds have, as arrays ``w`` and ``p``.

    Both feeds are shuffled once, together and as they are: sums of few rows are
    wider than the rows. A week of a city stays together, so that few tasks have
    sums for it, and a large city is still split. Values are taken from the city's mean, which keeps the
    sums of squares precise.
    """
    rows = weather.select("city", "time", F.lit(True).alias("in_weather"), *ORDERED_WEATHER).unionByName(
        pollution.select("city", "time", F.lit(True).alias("in_pollution"), *POLLUTION_MEASURES), allowMissingColumns=True)
    rows = rows.withColumn("week", F.floor(F.unix_seconds("time") / (7 * 86400)))
    centred = rows.repartition("city", "week").join(_city_means(rows), "city").select(
        "city", "week", "time", "in_weather", "in_pollution", *[(F.col(m) - F.col(f"mean_{m}")).alias(m) for m in MEASURES])
    hours = centred.groupBy("city", "week", "time").agg(
        F.max("in_weather").alias("in_weather"), F.max("in_pollution").alias("in_pollution"),
        F.array(*map(_sums, ORDERED_WEATHER)).alias("w"), F.array(*map(_sums, POLLUTION_MEASURES)).alias("p"))
    return hours.where("in_weather AND in_pollution").select("city", "w", "p")


def hourly_correlation(weather_raw: DataFrame, pollution_raw: DataFrame) -> DataFrame:
    """Pearson correlation over all hourly pairs, per city and pair of measures.

    A key with m weather rows and n samples stands for m*n pairs. Their sums
    follow from the sums of either side, so the pairs themselves are never built.
    ``pairs`` counts those with both measures; ``correlation`` is NULL where a
    measure doesn't vary in them.
    """
    w = weather_raw.withColumn("time", parse_slot_time("time")).where(F.pmod(F.unix_seconds("time"), F.lit(3600)) == 1800)
    p = pollution_raw.withColumn("time", half_past_anchor("timestamp"))
    rows = _hourly_sums(w, p).select("city", F.explode("w").alias("w"), "p").select("city", "w", F.explode("p").alias("p"))
    both = (F.col("w.n") > 0) & (F.col("p.n") > 0)
    sums = rows.groupBy("city", F.col("w.measure").alias("weather_measure"), F.col("p.measure").alias("pollution_measure")).agg(
        F.sum(F.col("w.n") * F.col("p.n")).alias("pairs"),
        F.sum(F.col("w.sum") * F.col("p.n")).alias("x"), F.sum(F.col("p.sum") * F.col("w.n")).alias("y"),
        F.sum(F.col("w.squares") * F.col("p.n")).alias("xx"), F.sum(F.col("p.squares") * F.col("w.n")).alias("yy"),
        F.sum(F.col("w.sum") * F.col("p.sum")).alias("xy"),
        (F.min(F.when(both, F.col("w.low"))) < F.max(F.when(both, F.col("w.high")))).alias("x_varies"),
        (F.min(F.when(both, F.col("p.low"))) < F.max(F.when(both, F.col("p.high")))).alias("y_varies"))
    n = F.col("pairs")
    spread = F.sqrt(F.col("xx") - F.col("x") * F.col("x") / n) * F.sqrt(F.col("yy") - F.col("y") * F.col("y") / n)
    r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), (F.col("xy") - F.col("x") * F.col("y") / n) / spread))
    return sums.select("city", "weather_measure", "pollution_measure", "pairs",
                       F.when(F.col("x_varies") & F.col("y_varies"), round3(r)).alias("correlation"))
