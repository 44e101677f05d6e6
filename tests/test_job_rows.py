"""Rows of the jobs that SQL cannot state, and of changes worked out by hand."""

import pytest
from pyspark.sql import functions as F

from cityfeeds import jobs
from cityfeeds.plans.incidents import state_changes


def test_published_views_hold_the_reports(spark, sf0001):
    rows = {r.view: r.rows for r in jobs.publish_result_views(spark, sf0001).collect()}
    assert rows == {
        "WeatherAndPollutionData": jobs.weather_pollution_pairs_by_day(spark, sf0001).agg(F.sum("pairs")).first()[0],
        "SumOfIncidentsForCategories": jobs.incident_category_counts(spark, sf0001).count(),
        "DailyWeatherData": jobs.daily_weather_mean(spark, sf0001).count(),
        "DailyPollutionData": jobs.daily_pollution_mean(spark, sf0001).count(),
    }


def test_demo_run_counts_its_results_and_exports_them(spark, sf0001):
    rows = {r.report: r for r in jobs.demo_report_run(spark, sf0001).collect()}
    assert len(rows) == 4
    assert rows["WeatherAndPollutionData"].rows == jobs.weather_pollution_date_cutoff(spark, sf0001).count()
    assert rows["DailyPollutionData"].rows == jobs.daily_pollution_mean_ranged(spark, sf0001).count()
    exported = spark.read.option("header", True).csv(rows["DailyPollutionData"].export)
    assert exported.count() == rows["DailyPollutionData"].rows


def test_recent_stream_keeps_the_day_before_the_newest_row(spark, sf0001):
    got = jobs.stream_recent_traffic(spark, sf0001)
    newest = got.agg(F.max(F.unix_seconds("time"))).first()[0]
    times = {
        "weather": jobs.load_weather_feed(spark, sf0001).select(F.unix_seconds("time").alias("t")),
        "pollution": jobs.load_pollution_feed(spark, sf0001).select(F.col("timestamp").alias("t")),
        "incident": jobs.load_incident_feed(spark, sf0001).select(F.unix_seconds("start").alias("t")),
    }
    assert newest == max(t.agg(F.max("t")).first()[0] for t in times.values())
    expected = {feed: t.where((F.col("t") > newest - 86400) & (F.col("t") <= newest)).count() for feed, t in times.items()}
    assert {r.feed: r["count"] for r in got.groupBy("feed").count().collect()} == {f: n for f, n in expected.items() if n}


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kolkata"])
def test_date_cutoff_does_not_depend_on_the_session_zone(spark, sf001, zone):
    expected = jobs.weather_pollution_date_cutoff(spark, sf001).count()
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert jobs.weather_pollution_date_cutoff(spark, sf001).count() == expected > 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_changes_of_an_incident(spark):
    """Made-up reports: a change, a change back hours later, a NULL, a copy and an unchanged report."""
    rows = [
        ("a", 1, "2025-10-01T08:00:00Z", 6, 1, "2025-10-01T07:00:00Z"),
        ("a", 2, "2025-10-01T08:10:00Z", 8, 1, "2025-10-01T06:00:00Z"),
        ("a", 2, "2025-10-01T08:10:00Z", 8, 1, "2025-10-01T06:00:00Z"),
        ("a", 3, "2025-10-01T11:00:00Z", 6, 1, "2025-10-01T07:00:00Z"),
        ("a", 4, "2025-10-01T12:00:00Z", 6, 1, "2025-10-01T07:00:00Z"),
        ("a", 5, "2025-10-01T12:00:00Z", 6, None, None),
        ("b", 6, "2025-10-01T08:00:00Z", None, None, None),
        ("b", 7, "2025-10-01T09:00:00Z", None, None, None),
        (None, 8, "2025-10-01T09:00:00Z", 1, 1, None),
        (None, 9, "2025-10-01T09:30:00Z", 2, 1, None),
    ]
    reports = spark.createDataFrame(rows, "id string, msg_seq long, r string, iconCat int, magnitudeOfDelay int, s string").select(
        "id", "msg_seq", F.to_timestamp("r").alias("received_at"), "iconCat", "magnitudeOfDelay",
        F.to_timestamp("s").alias("start"), F.lit(None).cast("timestamp").alias("end"),
        F.lit(10.0).alias("lon"), F.lit(59.0).alias("lat"), F.lit("Oslo").alias("city"))
    got = state_changes(reports).drop("received_at").orderBy("msg_seq").collect()
    assert [tuple(r) for r in got] == [
        ("a", 2, 6, 8, 1, 1, 8, 1),
        ("a", 3, 8, 6, 1, 1, 8, 1),
        ("a", 5, 6, 6, 1, None, 8, 1),
    ]
