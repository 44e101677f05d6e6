"""Plan shape (no Python in the hot path, pushdown, broadcast) and result laws."""

import math
import os
import statistics

import pytest
from pyspark.sql import functions as F

from cityfeeds import jobs
from cityfeeds.operators.dedup import incident_survivors
from cityfeeds.operators.joins import points_in_boxes
from cityfeeds.plans import incidents as inc
from cityfeeds.plans import reports
from cityfeeds.plans.correlation import hourly_correlation
from cityfeeds.schemas import POLLUTION_KNOWN, WEATHER_KNOWN, struct_of
from cityfeeds.sources import feeds

BATCH_JOBS = [
    "weather_pollution_hourly_filtered", "incident_category_counts_filtered", "daily_weather_mean_ranged",
    "daily_pollution_mean_ranged", "incidents_in_city_boxes", "incident_box_mismatch", "normalize_incident_messages",
    "recent_traffic_24h", "incidents_with_start_weather", "weather_feed_coverage", "feed_repeat_report",
    "approx_daily_pm25_quantiles", "incident_report_history",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_evaluation_in_plans(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_city_and_time_filters_reach_both_scans(spark, sf0001):
    plan = _plan(jobs.weather_pollution_hourly_filtered(spark, sf0001))
    assert plan.count("EqualTo(city,Halvarden)") == 2
    assert "GreaterThanOrEqual(timestamp," in plan and "GreaterThanOrEqual(time," in plan


def test_correlation_shuffles_both_feeds_once(spark, sf001):
    plan = _plan(jobs.weather_pollution_correlation(spark, sf001))
    assert plan.count("Exchange hashpartitioning(") == 2  # the rows of both feeds, then the sums per city
    assert plan.count("BroadcastHashJoin") == 1 and "SortMergeJoin" not in plan


def test_correlation_counts_repeats_and_skips_missing_values(spark):
    hour = lambda h: f"2025-10-01T{h:02d}:30"
    weather = [("A", hour(0), 1e6 + 1), ("A", hour(0), 1e6 + 1), ("A", hour(1), 1e6 + 2), ("A", hour(2), None), ("A", hour(3), 1e6 + 5),
               ("A", "2025-10-01T00:45", 9.0), ("A", hour(9), 7.0), (None, hour(0), 1.0), ("only weather", hour(0), 1.0), ("no values", hour(0), None)]
    air = [("A", 0, 3.0), ("A", 1, 2.0), ("A", 1, 4.0), ("A", 1, None), ("A", 2, 8.0), ("A", 3, 9.0), (None, 0, 1.0), ("A", None, 1.0),
           ("only air", 0, 1.0), ("no values", 0, 1.0)]
    w = spark.createDataFrame([{"city": c, "time": t, "temperature_2m": v} for c, t, v in weather], struct_of(WEATHER_KNOWN))
    p = spark.createDataFrame([{"city": c, "timestamp": None if h is None else 1759276800 + 3600 * h, "co": v} for c, h, v in air], struct_of(POLLUTION_KNOWN))
    got = {(r.city, r.weather_measure, r.pollution_measure): (r.pairs, r.correlation) for r in hourly_correlation(w, p).collect()}
    pairs = [(1, 3), (1, 3), (2, 2), (2, 4), (5, 9)]
    assert len(got) == 2 * 54 and {c for c, _, _ in got} == {"A", "no values"}
    assert got.pop(("A", "temperature_2m", "co")) == (5, round(statistics.correlation(*zip(*pairs)), 3))
    assert {v for v in got.values()} == {(0, None)}
    assert hourly_correlation(w.limit(0), p).count() == 0


def test_box_join_broadcasts_small_box_grid(spark, sf0001):
    plan = _plan(jobs.incidents_in_city_boxes(spark, sf0001))
    assert "BroadcastHashJoin" in plan and "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_box_join_equals_brute_force(spark, sf001):
    pts = feeds.read_incidents(spark, os.path.join(sf001, "incidents_raw.parquet"))
    boxes = feeds.read_city_areas(spark, os.path.join(sf001, "city_areas.parquet")).select(
        "city_id", "minLat", "minLon", "maxLat", "maxLon")
    fast = points_in_boxes(pts, boxes, cell_degrees=0.07).select("id", "lat", "lon", "city_id")
    brute = pts.join(boxes.hint("broadcast"), F.col("lat").between(F.col("minLat"), F.col("maxLat"))
                     & F.col("lon").between(F.col("minLon"), F.col("maxLon"))).select("id", "lat", "lon", "city_id")
    assert fast.exceptAll(brute).count() == 0 and brute.exceptAll(fast).count() == 0


def test_survivors_do_not_depend_on_order_or_partitions(spark, sf001):
    df = feeds.read_incidents(spark, os.path.join(sf001, "incidents_raw.parquet"))
    a = incident_survivors(df)
    b = incident_survivors(df.unionByName(df).repartition(17).orderBy(F.rand(7)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.count() == df.select("id").distinct().count()


def test_daily_means_do_not_depend_on_partitioning(spark, sf001):
    p = feeds.read_pollution(spark, os.path.join(sf001, "pollution_raw.parquet"))
    a = reports.daily_pollution(p).collect()
    b = reports.daily_pollution(p.repartition(13).orderBy(F.rand(3))).collect()
    assert a == b


def test_approx_distinct_within_five_percent(spark, sf001):
    df = feeds.read_incidents(spark, os.path.join(sf001, "incidents_raw.parquet"))
    approx = {r.city: r.approx_incidents for r in inc.approx_distinct_by_city(df).collect()}
    exact = {r.city: r.n for r in df.groupBy("city").agg(F.count_distinct("id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[c] - exact[c]) <= 0.05 * exact[c] for c in exact)


def test_quantiles_within_rank_tolerance(spark, sf001):
    p = feeds.read_pollution(spark, os.path.join(sf001, "pollution_raw.parquet"))
    got = {(r.city, r.day): r for r in reports.daily_quantiles(p, "pm2_5").collect()}
    vals = (p.where(F.col("pm2_5").isNotNull())
            .groupBy("city", F.date_from_unix_date(F.floor(F.col("timestamp") / 86400).cast("int")).alias("day"))
            .agg(F.sort_array(F.collect_list("pm2_5")).alias("v")).collect())
    assert len(vals) == len(got)
    for r in vals:
        g = got[(r.city, r.day)]
        n = len(r.v)
        assert g.n == n
        tol = max(1, math.ceil(0.01 * n))
        for q, value in ((0.5, g.p50_pm2_5), (0.95, g.p95_pm2_5)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(r.v) if x == value]
            assert any(abs(k - target) <= tol for k in ranks)


def test_recent_window_is_open_below_closed_above(spark):
    from cityfeeds.operators.retention import retain_recent
    df = spark.createDataFrame([("2025-11-29 12:00:00",), ("2025-11-29 12:00:01",), ("2025-11-30 12:00:00",),
                                ("2025-11-30 12:00:01",), (None,)], "t string").select(
        F.to_timestamp(F.concat("t", F.lit("Z"))).alias("t"))
    kept = retain_recent(df, "t", "2025-11-30 12:00:00").count()
    assert kept == 2


def test_recent_traffic_has_one_struct_per_row(spark, sf001):
    df = jobs.recent_traffic_24h(spark, sf001)
    bad = df.where((F.col("weather").isNotNull().cast("int") + F.col("pollution").isNotNull().cast("int")
                    + F.col("incident").isNotNull().cast("int")) != 1)
    assert bad.count() == 0
    counts = {r.feed: r["count"] for r in df.groupBy("feed").count().collect()}
    assert counts["weather"] == jobs.recent_weather_24h(spark, sf001).count()
    assert counts["pollution"] == jobs.recent_pollution_24h(spark, sf001).count()
    assert counts["incident"] == jobs.recent_incidents_24h(spark, sf001).count()


def test_export_round_trip_equals_normalised_records(spark, sf001):
    back = jobs.export_incident_records_json(spark, sf001)
    recs = jobs.normalize_incident_messages(spark, sf001).drop("msg_seq")
    assert back.exceptAll(recs).count() == 0 and recs.exceptAll(back).count() == 0
