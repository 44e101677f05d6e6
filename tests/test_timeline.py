"""Jobs along time on small made-up feeds, against loops over all rows."""

import random

from pyspark.sql import functions as F

from cityfeeds.operators.timeline import running_sums
from cityfeeds.plans.incident_time import running_incidents, with_last_weather
from cityfeeds.plans.pollution_time import pollution_episodes, rolling_means

DAY = 86400


def _incidents(spark, rows):
    """``id, city, start, end`` with times in epoch seconds."""
    df = spark.createDataFrame(rows, "id string, city string, s double, e double")
    return df.select("id", F.lit(1).alias("iconCat"), F.lit(0).alias("magnitudeOfDelay"), F.timestamp_seconds("s").alias("start"),
                     F.timestamp_seconds("e").alias("end"), F.lit(0.0).alias("lon"), F.lit(0.0).alias("lat"), "city")


def test_running_sums_cross_slices(spark):
    chance = random.Random(3)
    rows = [(k, t, chance.randint(-3, 3)) for k in ("a", "b", None) for t in sorted(chance.sample(range(-500, 3000), 90))]
    got = running_sums(spark.createDataFrame(rows, "k string, t long, v int"), "k", "t", {"v": "total"}, width=100).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.total == sum(v for k, t, v in rows if k == r.k and t <= r.t)


def test_last_weather_reaches_back_over_days(spark):
    weather = spark.createDataFrame([
        ("A", "2025-10-01T10:15", 5.0, None, 1.0, 3), ("A", "2025-10-01T10:15", 5.0, 0.0, 1.0, 3), ("A", "2025-10-01T10:15", None, 0.0, 1.0, 3),
        ("A", "2025-10-04T08:00", 9.0, 0.0, 1.0, 3), ("B", "2025-10-01T09:00", 1.0, 0.0, 1.0, 3),
    ], "city string, time string, temperature_2m double, rain double, wind_speed_10m double, weather_code int")
    at = 1759312800  # 2025-10-01 10:00 UTC
    incidents = _incidents(spark, [
        ("early", "A", at + 899.5, None), ("same", "A", float(at + 900), None), ("later", "A", at + 2 * DAY + 60.0, None),
        ("new", "A", at + 3 * DAY + 60.0, None), ("none", "C", float(at), None), ("open", "A", None, None), ("b", "B", at + 60 * DAY + 1.0, None),
    ])
    got = {r.id: r for r in with_last_weather(incidents, weather).collect()}
    assert {k: r.temperature_2m for k, r in got.items()} == {"early": None, "same": 5.0, "later": 5.0, "new": 9.0, "none": None, "open": None, "b": 1.0}
    assert got["same"].rain == 0.0 and got["early"].weather_time is None and got["later"].weather_time == got["same"].weather_time


def test_running_incidents_equal_counting(spark):
    chance = random.Random(4)
    rows = []
    for k in range(150):
        start = chance.choice([None, 1.76e9 + chance.randint(0, 400) * 1800.0])
        end = None if start is None or chance.random() < 0.2 else start + chance.choice([0, -60, 1800, 5400, 40 * 1800, 100 * 1800])
        rows.append((str(k), chance.choice("AB"), start, end))
    got = running_incidents(_incidents(spark, rows + rows[:9])).select("*", F.unix_seconds("time").alias("at")).collect()
    kept = [r for r in rows if r[2] is not None and (r[3] is None or r[3] > r[2])]
    assert {(r.city, r.at) for r in got} == {(c, int(t)) for _, c, s, e in kept for t in (s, e) if t is not None}
    for r in got:
        here = [(s, e) for _, c, s, e in kept if c == r.city]
        assert r.started == sum(s == r.at for s, _ in here) and r.ended == sum(e == r.at for _, e in here)
        running = [e for s, e in here if s <= r.at and (e is None or e > r.at)]
        assert (r.running, r.open_ended) == (len(running), running.count(None))


def _pollution(spark, rows):
    return spark.createDataFrame(rows, "city string, timestamp long, pm2_5 double, pm10 double, co double, aqi int")


def test_episodes_by_hand(spark):
    def rows(city, *samples):
        return [(city, int(h * 3600), v, None, None, None) for h, v in samples]

    got = pollution_episodes(_pollution(spark, [
        *rows("A", (20, 16.0), (23, 20.0), (24.5, None), (26, 17.0), (26, 3.0), (29.1, 18.0), (30, 15.0), (31, 16.0), (31, 16.0)),
        *rows("B", (1, 10.0), (22, 99.0), (23, 15.0), (25, 30.0)),
    ]))
    assert sorted((r.city, r.first_time.timestamp() / 3600, r.last_time.timestamp() / 3600, r.samples, r.max_pm2_5) for r in got.collect()) == [
        ("A", 20, 26, 3, 20.0), ("A", 29.1, 29.1, 1, 18.0), ("A", 31, 31, 1, 16.0), ("B", 22, 22, 1, 99.0), ("B", 25, 25, 1, 30.0)]


def test_rolling_means_equal_a_direct_calculation(spark):
    chance = random.Random(6)
    rows = [(chance.choice("AB"), chance.choice([0, DAY, chance.randint(0, 4 * DAY)]), chance.choice([None, 0.1, 0.7]), 0.1, None, chance.randint(1, 5))
            for _ in range(300)]
    got = rolling_means(_pollution(spark, rows)).collect()
    assert len(got) == len({r[:2] for r in rows})
    for r in got:
        inside = [x for x in rows if x[0] == r.city and r.timestamp - DAY < x[1] <= r.timestamp]
        known = [x[2] for x in inside if x[2] is not None]
        assert r.samples == len(inside) and r.avg_co is None and r.avg_pm10 == 0.1
        assert (r.avg_pm2_5 is None) == (not known) and (not known or abs(r.avg_pm2_5 - sum(known) / len(known)) < 1e-9)


def test_empty_feeds_give_no_rows(spark):
    none = _pollution(spark, [])
    assert pollution_episodes(none).count() == rolling_means(none).count() == running_incidents(_incidents(spark, [])).count() == 0
