"""Raw message files and JSON city files. All messages and places are made up."""

import json
import os

import pytest

from cityfeeds import jobs
from cityfeeds.plans.city_config import city_config_check
from cityfeeds.plans.messages import normalize_messages, rejected_messages
from cityfeeds.sources import cities, landing


def _message(inc, city, coords=(10.0, 59.0), **changes):
    obj = {"type": "Feature", "properties.id": inc, "properties.iconCategory": 1, "properties.magnitudeOfDelay": 2,
           "properties.startTime": "2025-10-01T10:00:00Z", "properties.endTime": None,
           "geometry.coordinates": coords, "city": city, **changes}
    return obj


GOOD = [_message("a", "Oslo"), _message("a", "Oslo"), _message("", "Bærum"), _message(None, ' "Q",\n\tx '), _message("d", "")]
BAD = ['{"city": ', "", "  ", json.dumps(_message("e", "Oslo", [[1, 2], 3]))]


def _values(df):
    return sorted(map(repr, df.collect()))


def _write(folder, name, text, age=0):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    if age:
        os.utime(path, (os.path.getmtime(path) - age,) * 2)


def test_landed_lines_are_the_same_in_any_number_of_files_and_runs(spark, tmp_path):
    lines = [json.dumps(GOOD[0]), BAD[0], json.dumps(GOOD[1], ensure_ascii=False), BAD[1],
             *[json.dumps(m, ensure_ascii=False) for m in GOOD[2:]], *BAD[2:]]
    landed, home = str(tmp_path / "landed"), str(tmp_path / "home")
    for k, part in enumerate([lines[:3], lines[3:4], [], lines[4:]]):
        _write(landed, f"{9 - k}.txt", ("\r\n" if k % 2 else "\n").join(part) + ("\n" if part else ""), age=k * 40 * 86400)
        jobs.land_message_files(spark, landed, home)
    feed = jobs.land_message_files(spark, landed, home)  # nothing new
    rejects = spark.read.parquet(f"{home}/incident_rejects")
    assert feed.count() == len(GOOD) and rejects.count() == len(BAD)
    assert sorted(r.payload for r in rejects.collect()) == sorted(BAD)
    assert sorted((r.id is None, r.id or "", r.city) for r in feed.collect()) == sorted(
        (m["properties.id"] is None, m["properties.id"] or "", m["city"]) for m in GOOD)
    lines_read = landing.read_message_files(spark, landed)
    assert _values(normalize_messages(lines_read, keep=())) == _values(feed)
    assert rejected_messages(lines_read).count() == len(BAD)
    assert jobs.load_incident_feed(spark, home).count() == len(GOOD)


def test_a_file_can_hold_one_message_over_many_lines(spark, tmp_path):
    landed, home = str(tmp_path / "landed"), str(tmp_path / "home")
    for k, m in enumerate(GOOD):
        _write(landed, f"{k}.json", json.dumps(m, indent=2))
    _write(landed, "bad.json", json.dumps(GOOD[0], indent=2)[:-3])
    whole = landing.read_message_files(spark, landed, whole_files=True)
    feed = jobs.land_message_files(spark, landed, home, whole_files=True)
    assert feed.count() == len(GOOD) and _values(normalize_messages(whole, keep=())) == _values(feed)
    assert "\n" in spark.read.parquet(f"{home}/incident_rejects").first().payload


def _frames(spark, centres, boxes, seen):
    feed = spark.createDataFrame(seen, "city string")
    return city_config_check(spark.createDataFrame(centres, cities.CENTRES), spark.createDataFrame(boxes, cities.BOXES), feed, feed.limit(0), feed)


def test_cities_that_lack_an_entry_or_data_are_found(spark):
    got = _frames(
        spark,
        [("A", 1.0, 1.0), ("A", 2.0, 2.0), ("B", 5.0, 5.0), ("C", 0.0, 0.0), ("E", None, 1.0)],
        [("A", 0.0, 0.0, 2.0, 2.0), ("B", 0.0, 0.0, 9.0, 9.0), ("B", 0.0, 0.0, 4.0, 9.0), ("D", 0.0, 0.0, 1.0, 1.0), ("E", 0.0, 0.0, 9.0, 9.0)],
        [("A",), ("A",), ("a",), (None,)],
    )
    assert {tuple(r) for r in got.collect()} == {
        ("A", 2, 1, True, 2, 0, 2), ("B", 1, 2, False, 0, 0, 0), ("C", 1, 0, None, 0, 0, 0),
        ("D", 0, 1, None, 0, 0, 0), ("E", 1, 1, False, 0, 0, 0), ("a", 0, 0, None, 1, 0, 1),
    }


@pytest.mark.parametrize("text", ['[{"city": "A", "lat": "north", "lon": 1}]', '[{"city": "A", "lat": 1.0', "no json"])
def test_malformed_city_files_are_rejected(spark, tmp_path, text):
    _write(str(tmp_path), "centres.json", text)
    with pytest.raises(Exception):
        cities.read_city_centres(spark, str(tmp_path / "centres.json")).collect()


def test_city_files_over_many_lines(spark, tmp_path):
    _write(str(tmp_path), "centres.json", json.dumps([{"lat": 1, "lon": 2.5, "city": "Łódź"}, {"lat": 3, "lon": 4, "city": "B"}], indent=1))
    rows = cities.read_city_centres(spark, str(tmp_path / "centres.json")).collect()
    assert [tuple(r) for r in rows] == [("Łódź", 1.0, 2.5), ("B", 3.0, 4.0)]
    _write(str(tmp_path), "none.json", "[]")
    assert cities.read_city_boxes(spark, str(tmp_path / "none.json")).count() == 0
