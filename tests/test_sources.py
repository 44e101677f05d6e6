"""Typed readers and writers."""

import os

import pytest
from pyspark.sql import types as T

from cityfeeds.sources import export_csv, export_json_lines, feeds
from tests.fixtures import WEATHER_CSV, land

SLOT = ("city", "time")  # the test feed has few measures


def test_csv_feed_gets_declared_types(spark, tmp_path):
    df = feeds.read_weather(spark, land(str(tmp_path), "w", WEATHER_CSV), fmt="csv", required=SLOT)
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    assert types["time"] == T.StringType() and types["temperature_2m"] == T.DoubleType()
    assert types["utc_offset_seconds"] == T.IntegerType() and types["rain_units"] == T.StringType()
    assert df.count() == 7


def test_reordered_header_is_rejected(spark, tmp_path):
    folder = land(str(tmp_path), "w", WEATHER_CSV)
    lines = WEATHER_CSV.splitlines()
    cols = lines[0].split(",")
    swapped = [",".join([c[1], c[0]] + c[2:]) for c in (line.split(",") for line in lines)]
    with open(os.path.join(folder, "part-1.csv"), "w") as fh:
        fh.write("\n".join(swapped) + "\n")
    assert cols[0] == "city"
    with pytest.raises(Exception):
        feeds.read_weather(spark, folder, fmt="csv", required=SLOT).collect()


def test_undeclared_column_is_rejected(spark, tmp_path):
    text = WEATHER_CSV.replace("interval\n", "interval,mystery\n", 1)
    with pytest.raises(feeds.SchemaMismatch):
        feeds.read_weather(spark, land(str(tmp_path), "w", text), fmt="csv", required=SLOT)


def test_caller_declares_extra_measures(spark, tmp_path):
    lines = WEATHER_CSV.splitlines()
    text = "\n".join([lines[0] + ",uv_index"] + [line + ",3" for line in lines[1:]]) + "\n"
    df = feeds.read_weather(spark, land(str(tmp_path), "w", text), extra={"uv_index": T.IntegerType()}, fmt="csv", required=SLOT)
    assert dict((f.name, f.dataType) for f in df.schema.fields)["uv_index"] == T.IntegerType()


def test_empty_folder_gives_empty_table(spark, tmp_path):
    folder = tmp_path / "empty"
    folder.mkdir()
    df = feeds.read_weather(spark, str(folder), fmt="csv", required=SLOT)
    assert df.count() == 0 and df.columns[:2] == ["city", "time"]


def test_csv_export_refuses_existing_folder(spark, tmp_path):
    df = spark.createDataFrame([(1, "a")], "n int, s string")
    export_csv(df, str(tmp_path / "out"))
    with pytest.raises(Exception):
        export_csv(df, str(tmp_path / "out"))
    assert spark.read.option("header", True).csv(str(tmp_path / "out")).columns == ["n", "s"]


def test_json_lines_keep_nulls(spark, tmp_path):
    df = spark.createDataFrame([("x", None)], "id string, iconCat int")
    export_json_lines(df, str(tmp_path / "j"))
    text = "".join(open(p).read() for p in (tmp_path / "j").glob("part-*"))
    assert '"iconCat":null' in text


def test_missing_measure_is_rejected_unless_the_caller_allows_it(spark, tmp_path):
    folder = land(str(tmp_path), "w", WEATHER_CSV)
    with pytest.raises(feeds.SchemaMismatch):
        feeds.read_weather(spark, folder)
    assert feeds.read_weather(spark, folder, required=SLOT).count() == 7


def test_empty_folder_has_all_declared_columns(spark, tmp_path):
    df = feeds.read_pollution(spark, str(tmp_path))
    assert df.count() == 0 and {"pm2_5", "aqi"} <= set(df.columns)
