"""Screened feeds, road delays and duration estimates. All rows are made up."""

import json
import math
import os
import statistics

from pyspark.sql import functions as F

from cityfeeds import jobs
from cityfeeds.plans.durations import estimated_durations
from cityfeeds.plans.roads import road_delays
from cityfeeds.plans.screening import impossible_readings, without_impossible



def test_screened_feeds_keep_all_rows_and_possible_values(spark):
    weather = spark.createDataFrame(
        [("A", "2025-10-01T10:15", 58.0, 101, "°C"), ("A", "2025-10-01T10:15", 57.0, 100, "°C"), ("A", None, float("nan"), None, None)],
        "city string, time string, temperature_2m double, relative_humidity_2m int, temperature_2m_units string")
    pollution = spark.createDataFrame([("B", 60, 0, -1.0), ("B", 60, 5, float("inf")), ("B", 60, None, 0.0)], "city string, timestamp long, aqi int, co double")
    found = [(r.feed, r.measure, str(r.value)) for r in impossible_readings(weather, pollution).collect()]
    assert sorted(found) == [("pollution", "aqi", "0.0"), ("pollution", "co", "-1.0"), ("pollution", "co", "inf"), ("weather", "relative_humidity_2m", "101.0"),
                             ("weather", "temperature_2m", "58.0"), ("weather", "temperature_2m", "nan")]
    clean = without_impossible(weather), without_impossible(pollution)
    assert impossible_readings(*clean).count() == 0
    assert [tuple(r) for r in clean[0].collect()] == [
        ("A", "2025-10-01T10:15", None, None, "°C"), ("A", "2025-10-01T10:15", 57.0, 100, "°C"), ("A", None, None, None, None)]
    assert clean[1].schema == pollution.schema and clean[1].count() == 3


def test_roads_are_texts_and_delays_numbers(spark):
    def message(inc, roads, delay, city="A"):
        return (json.dumps({"properties.id": inc, "properties.iconCategory": 1, "properties.magnitudeOfDelay": 1, "properties.startTime": None,
                            "properties.endTime": None, "geometry.coordinates": [1, 2], "city": city,
                            "properties.roadNumbers": roads, "properties.delay": delay}),)

    rows = [message("a", ["R1", "R1", "r1 "], 10), message("a", ["R1"], 30.5), message("b", ["R1", 7, None, ["R2"]], "99"), message("b", '["R3"]', 5),
            message(None, ["R1"], 500), message("c", None, 5), message("c", ["R1"], None, "B"), ("no json",)]
    got = {tuple(r) for r in road_delays(spark.createDataFrame(rows + rows[:2], "payload string")).collect()}
    assert got == {("A", "R1", 2, 30.5), ("A", "r1 ", 1, 10.0), ("B", "R1", 1, 0.0)}


def _check_estimates(rows):
    known = [r for r in rows if r.minutes is not None]
    middle = statistics.median(r.minutes for r in known)
    error = statistics.mean(abs(math.log(r.estimated_minutes / r.minutes)) for r in known)
    assert error < 0.75 * statistics.mean(abs(math.log(middle / r.minutes)) for r in known)


def test_estimates_beat_the_median(spark, sf001):
    got = jobs.incident_duration_estimates(spark, sf001).collect()
    kept = jobs.incident_first_reports(spark, sf001).where("start IS NOT NULL")
    assert len(got) == kept.count() and all(r.estimated_minutes > 0 for r in got)
    _check_estimates(got)


def test_an_incident_never_learns_from_itself(spark):
    def incidents(minutes):
        rows = [(k, 1, 1, m) for k, m in minutes.items()]
        df = spark.createDataFrame(rows, "id string, iconCat int, magnitudeOfDelay int, m double")
        return df.select("id", "iconCat", "magnitudeOfDelay", F.timestamp_seconds(F.lit(0)).alias("start"), F.timestamp_seconds(F.col("m") * 60).alias("end"),
                         F.lit(0.0).alias("lon"), F.lit(0.0).alias("lat"), F.lit("A").alias("city"))

    def estimates(minutes, **kw):
        return {r.id: r.estimated_minutes for r in estimated_durations(incidents(minutes), **kw).collect()}

    assert estimates({"a": 5.0}) == {"a": None}
    few = estimates({"a": 5.0, "b": None, "c": -1.0})
    assert few["a"] is None and math.isclose(few["b"], 5.0) and math.isclose(few["c"], 5.0)
    many = {str(k): float(k + 1) for k in range(60)}
    for least in (5, 1000):
        before, after = estimates(many, least_known=least), estimates(many | {"7": 9e6}, least_known=least)
        assert math.isclose(before["7"], after["7"])


def test_screening_writes_both_feeds(spark, sf0001):
    before = set(os.listdir(f"{spark.conf.get('spark.checkpoint.dir')}/screened")) if os.path.isdir(f"{spark.conf.get('spark.checkpoint.dir')}/screened") else set()
    jobs.screen_feed_readings(spark, sf0001)
    (new,) = set(os.listdir(f"{spark.conf.get('spark.checkpoint.dir')}/screened")) - before
    written = f"{spark.conf.get('spark.checkpoint.dir')}/screened/{new}"
    assert jobs.load_weather_feed(spark, written).count() == jobs.load_weather_feed(spark, sf0001).count()
    assert jobs.screen_feed_readings(spark, written).count() == 0
