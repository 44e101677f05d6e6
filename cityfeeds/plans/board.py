"""The present state of every configured city in one row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityfeeds.operators.dedup import incident_survivors
from cityfeeds.operators.projection import Bound, bound_literal
from cityfeeds.operators.retention import retain_recent
from cityfeeds.plans.recent import recent_pollution, recent_weather


def _newest(rows: DataFrame, time: str, values: tuple[str, ...]) -> DataFrame:
    """Per city the newest row; of several with one time the first by ``values``, ascending, NULLs last."""
    flagged: list[Column] = [x for c in values for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c).alias(c))]
    first = F.min(F.struct((-F.unix_micros(time)).alias("back"), F.col(time).alias(time), *flagged)).alias("newest")
    return rows.groupBy("city").agg(first).select("city", f"newest.{time}", *[f"newest.{c}" for c in values])


def situation_board(cities: DataFrame, weather: DataFrame, pollution: DataFrame, incidents: DataFrame, as_of: Bound) -> DataFrame:
    """Newest weather and air quality of the day before ``as_of``, and the incidents still running.

    One row per row of ``cities``. A feed without a row of that day gives NULLs. Running
    incidents are the surviving ones that started in that day and whose end is NULL or
    after ``as_of``. Each feed is cut to the day and then to one row per city before the join.
    """
    w = _newest(recent_weather(weather, as_of).withColumnRenamed("time", "weather_time"), "weather_time", ("temperature_2m", "rain", "weather_code"))
    p = _newest(recent_pollution(pollution, as_of), "sample_time", ("aqi", "pm2_5"))
    running = retain_recent(incident_survivors(incidents), "start", as_of).where(F.col("end").isNull() | (F.col("end") > bound_literal(as_of)))
    i = running.groupBy("city").agg(F.count(F.lit(1)).alias("running"), F.max("magnitudeOfDelay").alias("max_magnitude"))
    board = cities.select("city_id", "city").join(w, "city", "left").join(p, "city", "left").join(i, "city", "left")
    return board.select(
        "city_id", "city", "weather_time", "temperature_2m", "rain", "weather_code", "sample_time", "aqi", "pm2_5",
        F.coalesce("running", F.lit(0)).cast("long").alias("running_incidents"), "max_magnitude",
    )
