"""Every job with reference SQL returns the same rows as DuckDB on that SQL."""

import os

import pytest

from cityfeeds import jobs
from cityfeeds.plans.reference import reference_sql, reference_sql_names
from tests.compare import assert_same

SORTED_BY = {
    "weather_pollution_hourly": 2,
    "weather_pollution_hourly_filtered": 2,
    "incident_category_counts": 2,
    "incident_category_counts_filtered": 2,
    "daily_weather_sum": 2,
    "daily_weather_mean": 2,
    "daily_weather_max": 2,
    "daily_pollution_sum": 2,
    "daily_pollution_mean": 2,
    "daily_pollution_max": 2,
    "daily_weather_detail": 2,
    "daily_pollution_detail": 2,
    "weather_pollution_pairs_by_day": 2,
}


@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_same(df, sf001, reference_sql(name), ordered_by=SORTED_BY.get(name, 0))


@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql_on_odd_rows(spark, name):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    df = getattr(jobs, name)(spark, odd)
    assert_same(df, odd, reference_sql(name))
