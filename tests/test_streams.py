"""Streams fed in several landings, with late rows and restarts, equal their batch jobs."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cityfeeds.plans import reports
from cityfeeds.plans.recent import recent_weather
from cityfeeds.sources import feeds
from cityfeeds.streaming import join as st_join
from cityfeeds.streaming import pollution as st_pollution
from cityfeeds.streaming.sources import pollution_stream, weather_stream


def _land(table, folder, start, stop, tag):
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table.slice(start, stop - start), os.path.join(folder, f"part-{tag}.parquet"))


def _reversed(table):
    return table.take(pa.array(list(range(table.num_rows))[::-1]))


def test_daily_mean_stream_takes_late_rows_across_restarts(spark, sf001, tmp_path):
    src = _reversed(pq.read_table(os.path.join(sf001, "pollution_raw.parquet")))
    landing, root = str(tmp_path / "landing"), str(tmp_path / "mean")
    step = src.num_rows // 3 + 1
    for k, i in enumerate(range(0, src.num_rows, step)):
        _land(src, landing, i, min(i + step, src.num_rows), f"{k:03d}")
        st_pollution.start_daily_mean(pollution_stream(spark, landing), f"{root}/t", f"{root}/ck").awaitTermination()
    got = st_pollution.current_daily_mean(spark, f"{root}/t").collect()
    expected = reports.daily_pollution(feeds.read_pollution(spark, os.path.join(sf001, "pollution_raw.parquet"))).collect()
    assert got == expected


def test_stream_join_pairs_rows_landed_in_different_batches(spark, sf001, tmp_path):
    w = pq.read_table(os.path.join(sf001, "weather_raw.parquet"))
    p = _reversed(pq.read_table(os.path.join(sf001, "pollution_raw.parquet")))
    wl, pl, root = str(tmp_path / "w"), str(tmp_path / "p"), str(tmp_path / "j")
    half_w, half_p = w.num_rows // 2, p.num_rows // 2
    plan = [(0, half_w, None), (None, None, (0, half_p)), (half_w, w.num_rows, (half_p, p.num_rows))]
    for k, (ws, we, prange) in enumerate(plan):
        if ws is not None:
            _land(w, wl, ws, we, f"{k:03d}")
        if prange is not None:
            _land(p, pl, prange[0], prange[1], f"{k:03d}")
        os.makedirs(wl, exist_ok=True)
        os.makedirs(pl, exist_ok=True)
        st_join.start_hourly_join(weather_stream(spark, wl), pollution_stream(spark, pl), f"{root}/out",
                                  f"{root}/ck").awaitTermination()
    got = st_join.read_pairs(spark, f"{root}/out")
    batch = reports.weather_pollution_hourly(
        feeds.read_weather(spark, os.path.join(sf001, "weather_raw.parquet")),
        feeds.read_pollution(spark, os.path.join(sf001, "pollution_raw.parquet")),
    )
    assert got.count() == batch.count()
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0
    assert got.where(F.col("city").isNull()).count() == 0


def test_first_rows_meet_in_one_join(spark, sf0001, tmp_path, monkeypatch):
    plans, add = [], st_join.add_batch

    def noted(spark, root, name, tables):
        plans.append(tables["pairs"]._jdf.queryExecution().optimizedPlan().toString())
        add(spark, root, name, tables)

    monkeypatch.setattr(st_join, "add_batch", noted)
    w, p = (os.path.join(sf0001, f"{name}_raw.parque[t]") for name in ("weather", "pollution"))
    st_join.start_hourly_join(weather_stream(spark, w), pollution_stream(spark, p), str(tmp_path / "t"), str(tmp_path / "ck")).awaitTermination()
    assert len(plans) == 1 and plans[0].count("Join ") == 1  # nothing is stored yet that they could meet
    assert st_join.read_pairs(spark, str(tmp_path / "t")).count() > 0


def test_stream_takes_files_with_old_dates(spark, sf001, tmp_path):
    src = pq.read_table(os.path.join(sf001, "pollution_raw.parquet"))
    landing, root = str(tmp_path / "landing"), str(tmp_path / "mean")
    half = src.num_rows // 2
    _land(src, landing, 0, half, "new")
    _land(src, landing, half, src.num_rows, "old")
    old = os.path.getmtime(os.path.join(landing, "part-new.parquet")) - 10 * 86400
    os.utime(os.path.join(landing, "part-old.parquet"), (old, old))
    st_pollution.start_daily_mean(pollution_stream(spark, landing), f"{root}/t", f"{root}/ck").awaitTermination()
    expected = reports.daily_pollution(feeds.read_pollution(spark, os.path.join(sf001, "pollution_raw.parquet"))).count()
    assert st_pollution.current_daily_mean(spark, f"{root}/t").count() == expected


def test_recent_weather_does_not_depend_on_the_session_zone(spark, sf001):
    rows = set()
    for zone in ("America/New_York", "Asia/Kolkata", "UTC"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        rows.add(recent_weather(feeds.read_weather(spark, os.path.join(sf001, "weather_raw.parquet")), "2025-11-30 12:00:00").count())
    assert len(rows) == 1
