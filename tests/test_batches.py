"""Tables that grow by named batches."""

import os

import pytest
from pyspark.sql import functions as F

from cityfeeds.operators import batches
from cityfeeds.plans.history import history_days, read_history, store_feeds
from cityfeeds.sources import feeds


def _feeds(spark, folder):
    return (feeds.read_weather(spark, os.path.join(folder, "weather_raw.parquet")),
            feeds.read_pollution(spark, os.path.join(folder, "pollution_raw.parquet")),
            feeds.read_incidents(spark, os.path.join(folder, "incidents_raw.parquet")))


def test_history_does_not_depend_on_batches_and_survives_a_crash(spark, sf0001, scratch_dir, monkeypatch):
    whole, parts = f"{scratch_dir}/whole", f"{scratch_dir}/parts"
    landed = _feeds(spark, sf0001)
    store_feeds(spark, whole, "all", *landed)

    def half(k):
        return [f.where(F.pmod(F.xxhash64(*f.columns), F.lit(2)) == k) for f in landed]

    store_feeds(spark, parts, "second", *half(1))
    with monkeypatch.context() as m:
        m.setattr(batches, "finish", lambda *_: 1 / 0)  # made up for the test: the driver is lost here
        with pytest.raises(ZeroDivisionError):
            store_feeds(spark, parts, "first", *half(0))
    for _ in range(2):
        store_feeds(spark, parts, "first", *half(0))
    assert sorted(history_days(spark, whole).collect(), key=str) == sorted(history_days(spark, parts).collect(), key=str)
    weather = read_history(spark, parts, "weather").drop("day")
    assert weather.count() == landed[0].count() and weather.exceptAll(landed[0].select(*weather.columns)).count() == 0


def test_history_reads_only_the_asked_day(spark, sf0001, scratch_dir):
    store_feeds(spark, scratch_dir, "all", *_feeds(spark, sf0001))
    one = read_history(spark, scratch_dir, "pollution").where("day = DATE'2025-10-02'")
    assert one.count() > 0
    assert "PartitionFilters: [isnotnull(day" in one._jdf.queryExecution().executedPlan().toString()


def test_history_of_nothing_is_empty(spark, sf0001, scratch_dir):
    assert history_days(spark, scratch_dir).count() == 0
    store_feeds(spark, scratch_dir, "empty", *[f.where("false") for f in _feeds(spark, sf0001)])
    assert history_days(spark, scratch_dir).count() == 0
