"""Hotspots and the PM2.5 model on small made-up feeds, against plain versions."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from cityfeeds.plans.hotspots import _KM, incident_hotspots
from cityfeeds.plans.pollution_model import INPUTS, pm25_weather_model
from cityfeeds.plans.reports import weather_pollution_hourly

INCIDENT = "id string, iconCat int, magnitudeOfDelay int, start timestamp, end timestamp, lon double, lat double, city string"


def _plain_hotspots(points, k, cell):
    """Lloyd's rounds over a list of ``lon, lat``."""
    width = _KM * math.cos(math.radians(round(sum(y for _, y in set(points)) / len(set(points)), 3)))
    xy = [(x * width, y * _KM) for x, y in points]
    cells = {}
    for x, y in xy:
        cells.setdefault((math.floor(x / cell), math.floor(y / cell)), []).append((x, y))
    mean = lambda ps: tuple(round(sum(p[i] for p in ps) / len(ps), 6) for i in (0, 1))
    best = sorted(cells, key=lambda c: (-len(cells[c]), c))[:k]
    centres = sorted(mean(cells[c]) for c in best)
    for _ in range(20):
        groups = {}
        for p in xy:
            groups.setdefault(min(centres, key=lambda c: (math.dist(p, c), c)), []).append(p)
        new = sorted(mean(g) for g in groups.values())
        if new == centres:
            break
        centres = new
    return sorted((len(g), round(c[0] / width, 4), round(c[1] / _KM, 4)) for c, g in groups.items())


def test_hotspots_equal_plain_rounds(spark):
    chance = random.Random(8)
    spots = {"A": [(10.0, 59.0), (10.2, 59.1), (9.9, 59.3)], "B": [(0.0, 10.0)]}
    rows, points = [], {}
    for city, centres in spots.items():
        for k in range(300):
            x, y = chance.choice(centres)
            p = (round(x + chance.gauss(0, 0.02), 4), round(y + chance.gauss(0, 0.02), 4))
            points.setdefault(city, []).append(p)
            rows += [(f"{city}{k}", 1, 0, None, None, *p, city)] * chance.choice([1, 1, 3])
    rows += [("x", 1, 0, None, None, None, 59.0, "A"), ("y", 1, 0, None, None, float("nan"), 1.0, "C")]
    got = incident_hotspots(spark.createDataFrame(rows, INCIDENT), clusters=3).collect()
    assert {r.city for r in got} == {"A", "B"}
    for city, ps in points.items():
        here = [r for r in got if r.city == city]
        assert sorted((r.incidents, round(r.lon, 4), round(r.lat, 4)) for r in here) == _plain_hotspots(ps, 3, 2.0)
        assert [r.incidents for r in sorted(here, key=lambda r: r.hotspot)] == sorted((r.incidents for r in here), reverse=True)
    assert incident_hotspots(spark.createDataFrame([], INCIDENT)).count() == 0


def test_model_equals_a_direct_solution_over_the_pairs(spark):
    chance = random.Random(9)
    weather, pollution = [], []
    for day in range(1, 29):
        for hour in range(0, 24, 3):
            for _ in range(chance.choice([1, 1, 2])):
                w = [chance.uniform(-5, 30), chance.randint(20, 100), chance.choice([None, 0.0, 1.5]), chance.uniform(0, 40)]
                weather.append(("A", f"2025-10-{day:02d}T{hour:02d}:30", *w))
                at = 1759276800 + (day - 1) * 86400 + hour * 3600
                pollution += [("A", at + k, 20 + 0.5 * w[0] - 0.3 * w[3] + chance.gauss(0, 1)) for k in range(chance.choice([0, 1, 2]))]
    weather += [("A", "2025-10-01T00:30", 99.0, 50, 0.0, 1.0), ("A", "2025-10-01T00:15", 9.0, 50, 0.0, 1.0), ("B", "2025-10-01T00:30", 9.0, 50, 0.0, 1.0)]
    pollution += [("A", 1759276800, None), ("B", 1759276800 + 7200, 1.0)]
    w = spark.createDataFrame(weather, "city string, time string, temperature_2m double, relative_humidity_2m int, rain double, wind_speed_10m double")
    p = spark.createDataFrame(pollution, "city string, timestamp long, pm2_5 double")
    (got,) = pm25_weather_model(w, p).collect()
    pairs = weather_pollution_hourly(w, p).where("temperature_2m <= 57").dropna(subset=[*INPUTS, "pm2_5"])
    pairs = pairs.withColumn("day", F.floor(F.unix_seconds("time") / 86400)).toPandas()
    test = pairs["day"] % 5 == 0
    x = np.column_stack([np.ones(len(pairs)), pairs[list(INPUTS)]]).astype(float)
    y = pairs["pm2_5"].to_numpy()
    best = np.linalg.lstsq(x[~test], y[~test], rcond=None)[0]
    assert (got.train_pairs, got.test_pairs) == ((~test).sum(), test.sum())
    assert np.allclose([got.intercept, *[got[c] for c in INPUTS]], best, atol=1e-6)
    assert math.isclose(got.rmse, np.sqrt(np.mean((y[test] - x[test] @ best) ** 2)), rel_tol=1e-6)
    assert math.isclose(got.rmse_of_mean, np.sqrt(np.mean((y[test] - y[~test].mean()) ** 2)), rel_tol=1e-6)
    assert got.rmse < got.rmse_of_mean / 2
    assert pm25_weather_model(w, p.limit(0)).count() == 0
