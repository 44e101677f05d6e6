"""The four analyst reports: hourly weather-pollution pairs, incident category
counts, and daily weather and pollution aggregates.

Each report takes raw feed frames, returns a lazy DataFrame and leaves
registering a view or exporting files to the caller. Filters are written so
Catalyst can push them to the scan: city lists go straight to the source, and
time ranges on derived keys get a wider pushable twin on the raw column.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityfeeds.functions import epoch_utc_day, half_past_anchor, parse_slot_time, round3, slot_day
from cityfeeds.operators.aggregates import count_by_category, daily_aggregate
from cityfeeds.operators.dedup import incident_survivors
from cityfeeds.operators.joins import join_city_time
from cityfeeds.operators.projection import (
    Bound,
    both_bounds,
    drop_weather_metadata,
    filter_cities,
    filter_day_range,
    filter_time_range,
)
from cityfeeds.plans.feeds import pollution_measures, weather_measures
from cityfeeds.schemas import POLLUTION_DROPPED

# Names under which the reports are published for ad hoc SQL.
VIEW_WEATHER_POLLUTION = "WeatherAndPollutionData"
VIEW_INCIDENT_COUNTS = "SumOfIncidentsForCategories"
VIEW_DAILY_WEATHER = "DailyWeatherData"
VIEW_DAILY_POLLUTION = "DailyPollutionData"


def as_utc_datetime(bound: Bound) -> dt.datetime:
    if isinstance(bound, dt.datetime):
        if bound.tzinfo is not None:
            return bound.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return bound
    if isinstance(bound, dt.date):
        return dt.datetime(bound.year, bound.month, bound.day)
    return dt.datetime.fromisoformat(str(bound).replace("Z", "").replace(" ", "T"))


def _epoch(d: dt.datetime) -> int:
    return int(d.replace(tzinfo=dt.timezone.utc).timestamp())


def slot_text(d: dt.datetime) -> str:
    return d.strftime("%Y-%m-%dT%H:%M")


def weather_pollution_hourly(
    weather_raw: DataFrame,
    pollution_raw: DataFrame,
    *,
    cities: Iterable[str] | None = None,
    start: Bound = None,
    end: Bound = None,
) -> DataFrame:
    """Weather at half past each hour paired with that city's samples from the same hour.

    The weather slot text is read as a UTC instant; a sample's key is minute
    30 of its UTC clock hour, so only weather at minute 30 can match. Pairs
    are many-to-many and nothing is deduplicated. Optional city list and an
    inclusive ``[start, end]`` range on the slot time (both bounds or none).
    Columns: city, time, weather measures, raw epoch ``timestamp``, pollution
    measures. Sorted by city, then time.
    """
    cities = None if cities is None else list(cities)
    w = filter_cities(drop_weather_metadata(weather_raw), cities)
    p = filter_cities(pollution_raw.drop(*POLLUTION_DROPPED), cities)
    ranged = both_bounds(start, end)
    if ranged:
        lo, hi = as_utc_datetime(start), as_utc_datetime(end)
        # Pushable supersets on the raw columns; the exact test runs after parsing.
        w = w.where((F.col("time") >= slot_text(lo - dt.timedelta(minutes=1)))
                    & (F.col("time") <= slot_text(hi + dt.timedelta(minutes=1))))
        p = p.where(F.col("timestamp").between(_epoch(lo) - 3600, _epoch(hi) + 3600))
    wm = weather_measures(weather_raw)
    pm = pollution_measures(pollution_raw)
    w = w.select("city", parse_slot_time("time").alias("time"), *wm)
    # Only minute 30 can equal an anchor: drop the rest before the shuffle.
    w = w.where(F.pmod(F.unix_seconds("time"), F.lit(3600)) == 1800)
    p = p.select("city", half_past_anchor("timestamp").alias("time"), "timestamp", *pm)
    if ranged:
        w = filter_time_range(w, "time", start, end)
        p = filter_time_range(p, "time", start, end)
    joined = join_city_time(w, p)
    return joined.select("city", "time", *wm, "timestamp", *pm).orderBy("city", "time")


def incident_category_counts(
    incidents_raw: DataFrame,
    *,
    cities: Iterable[str] | None = None,
    start: Bound = None,
    end: Bound = None,
) -> DataFrame:
    """Distinct incidents per city and category label.

    Reports are filtered first (city list, inclusive range on ``start``), then
    one report survives per id across cities, then survivors are counted by
    city and label. A late report that changes category moves its incident
    only if it sorts first. Sorted by city, then category.
    """
    df = filter_cities(incidents_raw, cities)
    df = filter_time_range(df, "start", start, end)
    return count_by_category(incident_survivors(df))


def daily_weather(
    weather_raw: DataFrame,
    measures: list[str] | None = None,
    *,
    cities: Iterable[str] | None = None,
    start: Bound = None,
    end: Bound = None,
    how: str | None = "sum",
) -> DataFrame:
    """Weather measures per city and day: ``sum`` (default), ``mean``, ``max``, or rows (``None``).

    ``day`` is the date written in the slot text. The day range keeps days
    whose midnight lies in ``[start, end]``; bounds are instants, not dates.
    """
    measures = list(measures) if measures is not None else weather_measures(weather_raw)
    df = filter_cities(weather_raw, cities)
    if both_bounds(start, end):
        lo, hi = as_utc_datetime(start), as_utc_datetime(end)
        df = df.where((F.col("time") >= lo.strftime("%Y-%m-%d"))
                      & (F.col("time") < (hi + dt.timedelta(days=1)).strftime("%Y-%m-%d")))
    detail = ("time",) if how is None else ()
    cols = ["city", slot_day("time").alias("day"), *measures]
    if how is None:
        cols.insert(2, parse_slot_time("time").alias("time"))
    df = filter_day_range(df.select(*cols), "day", start, end)
    return daily_aggregate(df, measures, how, detail_columns=detail)


def daily_pollution(
    pollution_raw: DataFrame,
    measures: list[str] | None = None,
    *,
    cities: Iterable[str] | None = None,
    start: Bound = None,
    end: Bound = None,
    how: str | None = "mean",
) -> DataFrame:
    """Pollution measures per city and UTC day: ``mean`` (default), ``sum``, ``max``, or rows (``None``)."""
    measures = list(measures) if measures is not None else pollution_measures(pollution_raw)
    df = filter_cities(pollution_raw, cities)
    if both_bounds(start, end):
        lo, hi = as_utc_datetime(start), as_utc_datetime(end)
        df = df.where(F.col("timestamp").between(_epoch(lo), _epoch(hi) + 86400))
    detail = ("timestamp",) if how is None else ()
    cols = ["city", epoch_utc_day("timestamp").alias("day"), *measures]
    if how is None:
        cols.insert(2, "timestamp")
    df = filter_day_range(df.select(*cols), "day", start, end)
    return daily_aggregate(df, measures, how, detail_columns=detail)


def daily_weather_pollution(weather_raw: DataFrame, pollution_raw: DataFrame) -> DataFrame:
    """Weather and pollution per city and day side by side (days of either feed).

    Each feed is aggregated to one row per (city, day) before the join, so the
    full outer join moves only the small daily summaries.
    """
    w = weather_raw.select("city", slot_day("time").alias("day"), "temperature_2m", "rain").groupBy("city", "day").agg(
        F.count(F.lit(1)).alias("weather_rows"),
        F.avg("temperature_2m").alias("avg_temperature_2m"),
        F.sum("rain").alias("sum_rain"),
    )
    p = pollution_raw.select("city", epoch_utc_day("timestamp").alias("day"), "pm2_5", "aqi").groupBy("city", "day").agg(
        F.count(F.lit(1)).alias("pollution_rows"),
        F.avg("pm2_5").alias("avg_pm2_5"),
        F.max("aqi").alias("max_aqi"),
    )
    j = w.join(p, (w["city"].eqNullSafe(p["city"])) & (w["day"].eqNullSafe(p["day"])), "full_outer")
    return j.select(
        F.coalesce(w["city"], p["city"]).alias("city"),
        F.coalesce(w["day"], p["day"]).alias("day"),
        F.coalesce("weather_rows", F.lit(0)).cast("long").alias("weather_rows"),
        F.coalesce("pollution_rows", F.lit(0)).cast("long").alias("pollution_rows"),
        round3("avg_temperature_2m").alias("avg_temperature_2m"),
        round3("sum_rain").alias("sum_rain"),
        round3("avg_pm2_5").alias("avg_pm2_5"),
        F.col("max_aqi"),
    )


def daily_quantiles(pollution_raw: DataFrame, measure: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of ``measure`` per city and UTC day.

    ``n`` is the exact count of non-null values. The quantile sketch merges
    map-side, so a hot city does not gather its values in one task; its rank
    error is at most ``n / accuracy``.
    """
    q = F.percentile_approx(measure, [0.5, 0.95], accuracy)
    out = (
        pollution_raw.where(F.col(measure).isNotNull())
        .select("city", epoch_utc_day("timestamp").alias("day"), measure)
        .groupBy("city", "day")
        .agg(F.count(measure).alias("n"), q.alias("_q"))
    )
    return out.select("city", "day", "n", F.col("_q")[0].alias(f"p50_{measure}"), F.col("_q")[1].alias(f"p95_{measure}"))


def hourly_pairs_by_day(weather_raw: DataFrame, pollution_raw: DataFrame) -> DataFrame:
    """How many rows the hourly join yields per city and day, without running it.

    Each side is first counted per (city, half-past hour) - a partial
    aggregation that shrinks both feeds to one row per key - and only those
    counts are joined: m weather rows and n samples of a key give m*n pairs.
    Columns: city, day, weather_rows and samples that found a partner, pairs.
    Sorted by city, day.
    """
    w = (
        weather_raw.select("city", parse_slot_time("time").alias("time"))
        .where(F.pmod(F.unix_seconds("time"), F.lit(3600)) == 1800)
        .groupBy("city", "time").agg(F.count(F.lit(1)).alias("m"))
    )
    p = (
        pollution_raw.select("city", half_past_anchor("timestamp").alias("time"))
        .groupBy("city", "time").agg(F.count(F.lit(1)).alias("n"))
    )
    keyed = w.join(p, ["city", "time"], "inner")
    return (
        keyed.groupBy("city", epoch_utc_day(F.unix_seconds("time")).alias("day"))
        .agg(
            F.sum("m").alias("weather_rows"),
            F.sum("n").alias("samples"),
            F.sum(F.col("m") * F.col("n")).alias("pairs"),
        )
        .orderBy("city", "day")
    )
