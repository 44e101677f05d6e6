"""The recent-data table: the last day of each feed, and all three as one
sparse table with one struct column per feed.

Expiry is a time filter at read time (``as_of - 1 day < t <= as_of``), so it
also applies to rows already written. Each filter has a pushable twin on the
raw column so the scan skips row groups outside the window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityfeeds.operators.projection import Bound, bound_literal
from cityfeeds.operators.retention import ONE_DAY_SECONDS, retain_recent
from cityfeeds.plans.feeds import pollution_measures, prepare_pollution, prepare_weather, weather_measures
from cityfeeds.plans.reports import as_utc_datetime, slot_text
from cityfeeds.schemas import INCIDENT_COLUMNS


def _epoch_bounds(as_of: Bound, ttl_seconds: int):
    upper = F.unix_seconds(bound_literal(as_of))
    return upper - ttl_seconds, upper


def recent_weather(weather_raw: DataFrame, as_of: Bound, ttl_seconds: int = ONE_DAY_SECONDS) -> DataFrame:
    """Prepared weather rows whose slot time lies in the last ``ttl_seconds`` before ``as_of``."""
    hi = as_utc_datetime(as_of)
    text_lo = slot_text(hi - dt.timedelta(seconds=ttl_seconds + 60))
    text_hi = slot_text(hi + dt.timedelta(seconds=60))
    pruned = weather_raw.where((F.col("time") >= text_lo) & (F.col("time") <= text_hi))
    return retain_recent(prepare_weather(pruned), "time", as_of, ttl_seconds)


def recent_pollution(pollution_raw: DataFrame, as_of: Bound, ttl_seconds: int = ONE_DAY_SECONDS) -> DataFrame:
    """Pollution samples of the last ``ttl_seconds`` before ``as_of``: city, timestamp, sample_time, measures."""
    lo, hi = _epoch_bounds(as_of, ttl_seconds)
    pruned = pollution_raw.where((F.col("timestamp") > lo) & (F.col("timestamp") <= hi))
    p = prepare_pollution(pruned).select("city", "timestamp", "sample_time", *pollution_measures(pollution_raw))
    return retain_recent(p, "sample_time", as_of, ttl_seconds)


def recent_incidents(incidents_raw: DataFrame, as_of: Bound, ttl_seconds: int = ONE_DAY_SECONDS) -> DataFrame:
    """Incident reports whose start lies in the last ``ttl_seconds`` before ``as_of``."""
    return retain_recent(incidents_raw.select(*INCIDENT_COLUMNS), "start", as_of, ttl_seconds)


def recent_traffic(weather_raw: DataFrame, pollution_raw: DataFrame, incidents_raw: DataFrame,
                   as_of: Bound, ttl_seconds: int = ONE_DAY_SECONDS) -> DataFrame:
    """One row per recent row of any feed: ``feed, city, time`` and one non-null struct.

    No key joins the feeds, so the table is a union; the struct named by
    ``feed`` holds that row's measures (or the incident's fields).
    """
    w = recent_weather(weather_raw, as_of, ttl_seconds)
    p = recent_pollution(pollution_raw, as_of, ttl_seconds)
    i = recent_incidents(incidents_raw, as_of, ttl_seconds)
    wm = weather_measures(weather_raw)
    pm = pollution_measures(pollution_raw)
    inc_fields = [c for c in INCIDENT_COLUMNS if c != "city"]
    w_struct = F.struct(*wm)
    p_struct = F.struct(*pm)
    i_struct = F.struct(*inc_fields)
    null = F.lit(None)
    parts = [
        w.select(F.lit("weather").alias("feed"), "city", F.col("time").alias("time"),
                 w_struct.alias("weather"), null.cast(p.select(p_struct).schema[0].dataType).alias("pollution"),
                 null.cast(i.select(i_struct).schema[0].dataType).alias("incident")),
        p.select(F.lit("pollution").alias("feed"), "city", F.col("sample_time").alias("time"),
                 null.cast(w.select(w_struct).schema[0].dataType).alias("weather"), p_struct.alias("pollution"),
                 null.cast(i.select(i_struct).schema[0].dataType).alias("incident")),
        i.select(F.lit("incident").alias("feed"), "city", F.col("start").alias("time"),
                 null.cast(w.select(w_struct).schema[0].dataType).alias("weather"),
                 null.cast(p.select(p_struct).schema[0].dataType).alias("pollution"), i_struct.alias("incident")),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
