"""Hand-written feeds with known answers for the four reports."""

import datetime as dt

import pytest

from cityfeeds.plans import reports
from cityfeeds.sources import feeds, sinks
from tests.fixtures import INCIDENTS_CSV, POLLUTION_CSV, WEATHER_CSV, land


@pytest.fixture(scope="module")
def feeds_dir(tmp_path_factory):
    root = str(tmp_path_factory.mktemp("feeds"))
    return {
        "weather": land(root, "weather_raw", WEATHER_CSV),
        "pollution": land(root, "pollution_raw", POLLUTION_CSV),
        "incidents": land(root, "incidents_raw", INCIDENTS_CSV),
    }


@pytest.fixture(scope="module")
def weather(spark, feeds_dir):
    return feeds.read_weather(spark, feeds_dir["weather"], fmt="csv", required=("city", "time"))


@pytest.fixture(scope="module")
def pollution(spark, feeds_dir):
    return feeds.read_pollution(spark, feeds_dir["pollution"], fmt="csv", required=("city", "timestamp"))


@pytest.fixture(scope="module")
def incidents(spark, feeds_dir):
    return feeds.read_incidents(spark, feeds_dir["incidents"], fmt="csv")


def T(s):
    return dt.datetime.fromisoformat(s)


def test_hourly_join_anchors_to_half_past_and_multiplies(weather, pollution):
    rows = reports.weather_pollution_hourly(weather, pollution).collect()
    got = [(r.city, r.time, r.pm2_5) for r in rows]
    assert {c for c, _, _ in got} == {"Warsaw"}
    assert [(t, p) for _, t, p in got][:1] == [(T("2023-12-28 09:30"), 5.0)]
    assert sorted(p for _, t, p in got if t == T("2023-12-29 18:30")) == [10.0, 15.0]
    assert [(t, p) for _, t, p in got][3:] == [(T("2023-12-30 10:30"), 20.0), (T("2023-12-31 12:30"), 25.0)]
    assert "lon" not in rows[0].asDict() and "rain_units" not in rows[0].asDict()


def test_hourly_join_range_is_inclusive_and_sql_cutoff_uses_midnight(spark, weather, pollution):
    df = reports.weather_pollution_hourly(weather, pollution, cities=["Warsaw"],
                                          start=dt.datetime(2023, 12, 29, 18, 30), end=dt.datetime(2023, 12, 31))
    assert [r.time for r in df.collect()] == [T("2023-12-29 18:30")] * 2 + [T("2023-12-30 10:30")]
    sinks.publish_view(df, reports.VIEW_WEATHER_POLLUTION)
    cut = spark.sql("SELECT city, time, pm2_5 FROM WeatherAndPollutionData "
                    "WHERE time <= CAST('2023-12-30 11:30:00' AS DATE)").collect()
    assert [r.time for r in cut] == [T("2023-12-29 18:30")] * 2


def test_one_bound_alone_is_ignored(weather, pollution):
    full = reports.weather_pollution_hourly(weather, pollution).count()
    assert reports.weather_pollution_hourly(weather, pollution, start="2023-12-30 00:00:00").count() == full


def test_category_counts_dedupe_after_filter(incidents):
    rows = [tuple(r) for r in reports.incident_category_counts(incidents).collect()]
    assert rows == [("Bern", None, 1), ("London", "Accident", 1), ("London", "unknown", 1),
                    ("Warsaw", "12", 1), ("Warsaw", "Jam", 2)]
    rows = [tuple(r) for r in reports.incident_category_counts(incidents, cities=["Warsaw", "London", "Luxembourg"]).collect()]
    assert rows == [("London", "Accident", 1), ("London", "unknown", 1), ("Warsaw", "12", 1), ("Warsaw", "Jam", 2)]
    rows = [tuple(r) for r in reports.incident_category_counts(
        incidents, start="2023-12-29 00:00:00", end="2023-12-30 00:00:00").collect()]
    assert rows == [("Bern", None, 1), ("London", "Road Closed", 1), ("Warsaw", "12", 1), ("Warsaw", "Jam", 2)]


def test_category_counts_ignore_repeated_reports(incidents):
    once = reports.incident_category_counts(incidents).collect()
    twice = reports.incident_category_counts(incidents.unionByName(incidents).repartition(3)).collect()
    assert once == twice


def test_daily_weather_mean_keeps_days_whose_midnight_is_in_range(weather):
    df = reports.daily_weather(weather, ["temperature_2m", "soil_moisture_0_1cm"],
                               start=dt.datetime(2023, 12, 28, 8, 30), end=dt.datetime(2023, 12, 31), how="mean")
    assert [tuple(r) for r in df.collect()] == [
        ("London", dt.date(2023, 12, 29), 9.0, 0.4),
        ("Warsaw", dt.date(2023, 12, 29), 3.333, 0.323),
        ("Warsaw", dt.date(2023, 12, 30), -1.0, 0.35),
        ("Warsaw", dt.date(2023, 12, 31), 6.0, 0.36),
    ]


def test_daily_weather_sum_skips_nulls(weather):
    df = reports.daily_weather(weather, ["rain"], how="sum")
    assert [tuple(r) for r in df.collect()] == [
        ("London", dt.date(2023, 12, 29), 2.0),
        ("Warsaw", dt.date(2023, 12, 28), 0.0),
        ("Warsaw", dt.date(2023, 12, 29), 0.75),
        ("Warsaw", dt.date(2023, 12, 30), 1.0),
        ("Warsaw", dt.date(2023, 12, 31), None),
    ]


def test_daily_pollution_default_is_mean(pollution):
    df = reports.daily_pollution(pollution, ["pm10", "pm2_5", "co", "aqi"], cities=["Warsaw", "Bern", "New Delhi"],
                                 start=dt.datetime(2023, 12, 28, 8, 30), end=dt.datetime(2023, 12, 31))
    assert df.columns == ["city", "day", "avg_pm10", "avg_pm2_5", "avg_co", "avg_aqi"]
    assert [tuple(r) for r in df.collect()] == [
        ("Bern", dt.date(2023, 12, 29), 3.0, 2.0, 100.0, 1.0),
        ("Warsaw", dt.date(2023, 12, 29), 22.5, 12.5, 215.0, 2.5),
        ("Warsaw", dt.date(2023, 12, 30), 30.0, 20.0, 230.0, 4.0),
        ("Warsaw", dt.date(2023, 12, 31), 35.0, 25.0, 240.0, 5.0),
    ]


def test_daily_pollution_max_keeps_integers(pollution):
    df = reports.daily_pollution(pollution, ["aqi"], how="max")
    assert [tuple(r) for r in df.collect()] == [
        ("Bern", dt.date(2023, 12, 29), 1), ("Warsaw", dt.date(2023, 12, 28), 1),
        ("Warsaw", dt.date(2023, 12, 29), 3), ("Warsaw", dt.date(2023, 12, 30), 4),
        ("Warsaw", dt.date(2023, 12, 31), 5),
    ]


def test_unknown_aggregate_is_an_error(pollution):
    with pytest.raises(ValueError):
        reports.daily_pollution(pollution, ["aqi"], how="avg")


def test_detail_rows_are_rounded_not_aggregated(weather):
    df = reports.daily_weather(weather, ["temperature_2m", "rain"], how=None)
    assert df.columns == ["city", "day", "time", "temperature_2m", "rain"]
    assert df.count() == 7
