"""Incident analytics over the landed incident records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cityfeeds.functions import decode_category, half_past_anchor, hour_start, lookup_category, parse_slot_time, utc_day
from cityfeeds.operators.dedup import incident_survivors
from cityfeeds.operators.joins import points_in_boxes, with_dimension


def category_lookup_report(incidents_raw: DataFrame) -> DataFrame:
    """Reports per raw category code with its strict label (unknown codes give NULL)."""
    counts = incidents_raw.groupBy("iconCat").agg(F.count(F.lit(1)).alias("reports"))
    return counts.select("iconCat", lookup_category("iconCat").alias("label"), "reports")


def hourly_starts(incidents_raw: DataFrame) -> DataFrame:
    """Surviving incidents per city and UTC start hour (NULL start gives a NULL hour)."""
    s = incident_survivors(incidents_raw)
    return s.groupBy("city", hour_start("start").alias("hour")).agg(F.count(F.lit(1)).alias("incidents"))


def daily_by_category(incidents_raw: DataFrame) -> DataFrame:
    """Surviving incidents per city, UTC start day and category label."""
    s = incident_survivors(incidents_raw)
    return s.groupBy(
        "city", utc_day("start").alias("day"), decode_category("iconCat").alias("category")
    ).agg(F.count(F.lit(1)).alias("incidents"))


def durations_by_category(incidents_raw: DataFrame) -> DataFrame:
    """How long surviving incidents last (start to expected end), per category label.

    Only survivors with both times and ``end >= start`` count.
    """
    s = incident_survivors(incidents_raw).where(
        F.col("start").isNotNull() & F.col("end").isNotNull() & (F.col("end") >= F.col("start"))
    )
    minutes = (F.unix_micros("end") - F.unix_micros("start")) / F.lit(60_000_000.0)
    return s.groupBy(decode_category("iconCat").alias("category")).agg(
        F.count(F.lit(1)).alias("incidents"),
        F.avg(minutes).alias("avg_minutes"),
        F.max(minutes).alias("max_minutes"),
    )


def with_start_weather(incidents_raw: DataFrame, weather_raw: DataFrame) -> DataFrame:
    """Each surviving incident with its city's weather at half past its start hour.

    Left join: an incident without such a weather row appears once with NULL
    weather columns; k matching rows give k rows.
    """
    s = incident_survivors(incidents_raw).select(
        "id", "city", "start", "iconCat",
        half_past_anchor(F.unix_seconds("start")).alias("_slot"),
    )
    w = weather_raw.select(
        F.col("city").alias("_wcity"),
        parse_slot_time("time").alias("time"),
        "temperature_2m", "rain", "wind_speed_10m",
    ).where(F.pmod(F.unix_seconds("time"), F.lit(3600)) == 1800)
    joined = s.join(w, (s["city"] == w["_wcity"]) & (s["_slot"] == w["time"]), "left")
    return joined.select("id", "city", "start", "iconCat", "time", "temperature_2m", "rain", "wind_speed_10m")


def in_city_boxes(incidents_raw: DataFrame, city_areas: DataFrame) -> DataFrame:
    """Incident rows paired with every configured city whose box contains the point."""
    pts = incidents_raw.select("id", "start", "lon", "lat", F.col("city").alias("tagged_city"))
    boxes = city_areas.select(
        F.col("city_id").alias("box_city_id"), F.col("city").alias("box_city"),
        "minLat", "minLon", "maxLat", "maxLon",
    )
    paired = points_in_boxes(pts, boxes)
    return paired.select("id", "start", "lon", "lat", "tagged_city", "box_city_id", "box_city")


def box_mismatch(incidents_raw: DataFrame, city_areas: DataFrame) -> DataFrame:
    """Per tagged city: reports, and reports whose point lies outside that city's own box.

    A city without a configured box counts all its reports as outside. The
    city table is broadcast (its size checked), so a hot city never lands on
    a single reducer; the per-city count aggregates partially before its
    shuffle.
    """
    boxes = city_areas.select("city", "minLat", "minLon", "maxLat", "maxLon")
    rows = with_dimension(incidents_raw.select("city", "lat", "lon"), boxes, "city", "left")
    inside = F.coalesce(
        F.col("lat").between(F.col("minLat"), F.col("maxLat")) & F.col("lon").between(F.col("minLon"), F.col("maxLon")),
        F.lit(False),
    )
    return rows.groupBy("city").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count(F.when(~inside, 1)).alias("outside_box"),
    )


def approx_distinct_by_city(incidents_raw: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct incident ids per city (HyperLogLog++, mergeable map-side)."""
    return (
        incidents_raw.where(F.col("city").isNotNull())
        .groupBy("city")
        .agg(F.approx_count_distinct("id", rsd=relative_error).cast("long").alias("approx_incidents"))
    )


def rates_by_weather(incidents_raw: DataFrame, weather_raw: DataFrame) -> DataFrame:
    """Surviving incidents per observed hour, for each weather code and category.

    An observed hour is a city's UTC hour with that code at half past. Incidents
    are counted per city, hour and category before they meet the weather.
    """
    slot = parse_slot_time("time")
    half_past = F.pmod(F.unix_seconds(slot), F.lit(3600)) == 1800
    observed = weather_raw.where(half_past & F.col("weather_code").isNotNull()).select(
        "city", hour_start(slot).alias("hour"), "weather_code").distinct()
    starts = incident_survivors(incidents_raw).groupBy(
        "city", hour_start("start").alias("hour"), decode_category("iconCat").alias("category")
    ).agg(F.count(F.lit(1)).alias("n"))
    hours = observed.groupBy("weather_code").agg(F.count(F.lit(1)).alias("observed_hours"))
    found = observed.join(starts, ["city", "hour"]).groupBy("weather_code", "category").agg(F.sum("n").alias("incidents"))
    return found.join(hours, "weather_code").select(
        "weather_code", "category", "observed_hours", "incidents",
        (F.col("incidents") / F.col("observed_hours")).alias("rate"))


def pollution_by_load(incidents_raw: DataFrame, pollution_raw: DataFrame) -> DataFrame:
    """Mean pollution per city and number of incidents starting in the hour.

    Only hours with samples count; both feeds shrink to one row per city and hour first.
    """
    measures = ("no2", "co", "pm2_5", "pm10")
    hour = hour_start(F.timestamp_seconds("timestamp")).alias("hour")
    sampled = pollution_raw.groupBy("city", hour).agg(
        *[F.sum(m).alias(f"sum_{m}") for m in measures], *[F.count(m).alias(f"n_{m}") for m in measures])
    starts = hourly_starts(incidents_raw)
    loads = sampled.join(starts, ["city", "hour"], "left").withColumn("incidents", F.coalesce("incidents", F.lit(0).cast("long")))
    return loads.groupBy("city", "incidents").agg(
        F.count(F.lit(1)).alias("hours"),
        *[F.try_divide(F.sum(f"sum_{m}"), F.sum(f"n_{m}")).alias(f"avg_{m}") for m in measures])


def state_changes(reports: DataFrame) -> DataFrame:
    """Reports whose category or magnitude differs from the incident's report before.

    ``reports`` are records with ``msg_seq`` and ``received_at``; copies of a
    message count once. The report that the counts keep stands beside each
    change. Reports are compared within an incident's hour, and each hour's
    first one with the last of an earlier hour, so that a much reported incident
    is spread over many tasks.
    """
    values = ["iconCat", "magnitudeOfDelay"]
    reports = reports.where(F.col("id").isNotNull()).dropDuplicates(["msg_seq"]).withColumn("hour", hour_start("received_at"))
    last = reports.groupBy("id", "hour").agg(F.max(F.struct("received_at", "msg_seq", *values)).alias("last"))
    earlier = last.select("id", "hour", F.lag("last").over(Window.partitionBy("id").orderBy("hour")).alias("earlier"))
    before = F.lag(F.struct("received_at", "msg_seq", *values)).over(
        Window.partitionBy("id", "hour").orderBy("received_at", "msg_seq"))
    compared = reports.withColumn("before", before).join(earlier, ["id", "hour"]).withColumn(
        "before", F.coalesce("before", "earlier"))
    same = F.col("before.iconCat").eqNullSafe(F.col("iconCat")) & F.col("before.magnitudeOfDelay").eqNullSafe(F.col("magnitudeOfDelay"))
    survivors = incident_survivors(reports).select("id", *[F.col(v).alias(f"survivor_{v}") for v in values])
    return compared.where(F.col("before").isNotNull() & ~same).join(survivors, "id").select(
        "id", "msg_seq", "received_at",
        F.col("before.iconCat").alias("previous_iconCat"), "iconCat",
        F.col("before.magnitudeOfDelay").alias("previous_magnitudeOfDelay"), "magnitudeOfDelay",
        "survivor_iconCat", "survivor_magnitudeOfDelay")
