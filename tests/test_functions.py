"""Column functions: geometry, categories, time keys, rounding."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cityfeeds.functions import (
    decode_category,
    epoch_utc_day,
    half_past_anchor,
    lookup_category,
    parse_slot_time,
    representative_point,
    round3,
)

GEOMETRY_CASES = [
    ("[1,2]", (1.0, 2.0)),
    ("[[1,2]]", (1.0, 2.0)),
    ("[[1,2],[3,4]]", (3.0, 4.0)),
    ("[[1,2],[3,4],[5,6]]", (3.0, 4.0)),
    ("[[1,2],[3,4],[5,6],[7,8]]", (5.0, 6.0)),
    ("[1,2,99]", (1.0, 2.0)),
    ("[]", None),
    ("[1]", None),
    (None, None),
    ("not json", None),
    ("[[[1,2],[3,4]]]", None),
]


@pytest.mark.parametrize("text,expected", GEOMETRY_CASES)
def test_representative_point(spark, text, expected):
    row = spark.createDataFrame([(text,)], "g string").select(representative_point("g").alias("p")).first()
    got = None if row.p is None else (row.p.lon, row.p.lat)
    assert got == expected


def test_category_decoding(spark):
    df = spark.createDataFrame([(0,), (1,), (6,), (12,), (14,), (None,)], "c int")
    rows = df.select(decode_category("c").alias("d"), lookup_category("c").alias("l")).collect()
    assert [r.d for r in rows] == ["unknown", "Accident", "Jam", "12", "Broken Down Vehicle", None]
    assert [r.l for r in rows] == ["unknown", "Accident", "Jam", None, "Broken Down Vehicle", None]


def test_double_codes_still_find_their_label(spark):
    assert spark.createDataFrame([(6.0,)], "c double").select(decode_category("c")).first()[0] == "Jam"


def test_time_keys_ignore_session_zone(spark):
    prev = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        df = spark.createDataFrame([(1703872800, "2023-12-29T18:30"), (1703876399, "2023-12-31T23:30")], "e long, t string")
        rows = df.select(
            F.unix_seconds(half_past_anchor("e")).alias("a"),
            epoch_utc_day("e").alias("d"),
            F.unix_seconds(parse_slot_time("t")).alias("s"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", prev)
    assert [r.a for r in rows] == [1703874600, 1703874600]
    assert [r.d for r in rows] == [dt.date(2023, 12, 29)] * 2
    assert rows[0].s == 1703874600


def test_anchor_is_idempotent_and_keeps_the_hour(spark):
    df = spark.range(0, 86400 * 2, 997).select(F.col("id").alias("e"))
    a = half_past_anchor("e")
    bad = df.where((F.unix_seconds(half_past_anchor(F.unix_seconds(a))) != F.unix_seconds(a))
                   | (F.floor(F.unix_seconds(a) / 3600) != F.floor(F.col("e") / 3600)))
    assert bad.count() == 0


def test_round_half_away_from_zero_and_special_values(spark):
    df = spark.createDataFrame([(2.0005,), (-2.0005,), (1.23449,), (float("nan"),), (None,), (1e300,)], "x double")
    got = [r[0] for r in df.select(round3("x")).collect()]
    assert got[:3] == [2.001, -2.001, 1.234]
    assert got[3] != got[3]
    assert got[4] is None and got[5] == 1e300
