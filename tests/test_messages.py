"""Incident message normalisation, rejects, state merge and their streams."""

import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cityfeeds.operators.dedup import incident_survivors
from cityfeeds.operators.aggregates import count_by_category
from cityfeeds.plans.messages import classify_messages, normalize_messages, rejected_messages
from cityfeeds.plans.state import merge_incident_state
from cityfeeds.sources import feeds
from cityfeeds.streaming import incidents as st_incidents
from cityfeeds.streaming.sources import message_stream


def _message(seq, inc, cat, coords, city="Oslo", start="2025-10-01T10:00:00Z", drop=None):
    obj = {"type": "Feature", "properties.id": inc, "properties.iconCategory": cat,
           "properties.magnitudeOfDelay": 1, "properties.startTime": start,
           "properties.endTime": None, "geometry.type": "Point", "geometry.coordinates": coords, "city": city}
    if drop:
        obj.pop(drop)
    return seq, json.dumps(obj)


def _frame(spark, items):
    rows = [(s, f"2025-10-01 12:{s % 60:02d}:00", p) for s, p in items]
    return spark.createDataFrame(rows, "msg_seq long, received_at string, payload string").select(
        "msg_seq", F.col("received_at").cast("timestamp").alias("received_at"), "payload")


# Invented messages for the test, including deliberately broken ones.
ITEMS = [
    _message(1, "a", 6, [10.0, 59.0]),
    _message(2, "a", 8, [[10.0, 59.0], [10.1, 59.1], [10.2, 59.2]], start="2025-10-01T09:00:00Z"),
    _message(3, "b", None, [11.0, 60.0], city="Bærum"),
    _message(4, "c", 1, [], city="Oslo"),
    _message(5, "d", 1, [[[1, 2]]]),
    _message(6, "e", 1, [1, 2], drop="properties.endTime"),
    (7, '{"properties.id": "f", "geometry.coord'),
    _message(2, "a", 8, [[10.0, 59.0], [10.1, 59.1], [10.2, 59.2]], start="2025-10-01T09:00:00Z"),
]


def test_accepted_plus_rejected_is_everything(spark):
    df = _frame(spark, ITEMS)
    acc, rej = normalize_messages(df).collect(), rejected_messages(df).collect()
    assert len(acc) + len(rej) == len(ITEMS)
    assert sorted(r.msg_seq for r in rej) == [4, 5, 6, 7]
    assert all(r.reason for r in rej)
    line = [r for r in acc if r.msg_seq == 2]
    assert len(line) == 2 and (line[0].lon, line[0].lat) == (10.1, 59.1)
    assert [r.city for r in acc if r.msg_seq == 3] == ["Bærum"]
    assert [r.iconCat for r in acc if r.msg_seq == 3] == [None]


def test_state_merge_is_idempotent_and_order_free(spark, tmp_path):
    df = _frame(spark, ITEMS)
    first, second = df.where("msg_seq <= 2"), df.where("msg_seq > 2")
    a = merge_incident_state(spark, df, str(tmp_path / "one"))
    again = merge_incident_state(spark, df, str(tmp_path / "one"))
    merge_incident_state(spark, second, str(tmp_path / "two"))
    split = merge_incident_state(spark, first, str(tmp_path / "two"))
    def key(rows):
        return sorted(tuple(r) for r in rows)

    assert key(a.collect()) == key(again.collect()) == key(split.collect())
    a_row = [r for r in a.collect() if r.id == "a"][0]
    assert a_row.reports == 2 and a_row.msg_seq == 2


def test_normalize_stream_survives_restarts(spark, sf001, tmp_path):
    src = pq.read_table(os.path.join(sf001, "incident_messages.parquet"))
    chunks = [src.slice(i, 1500) for i in range(0, src.num_rows, 1500)]
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    for i, chunk in enumerate(chunks):
        os.makedirs(landing, exist_ok=True)
        pq.write_table(chunk, os.path.join(landing, f"part-{i:03d}.parquet"))
        st_incidents.start_normalize(message_stream(spark, landing), f"{out}/acc", f"{out}/rej", f"{out}/ck").await_all()
    acc = spark.read.parquet(f"{out}/acc")
    rej = spark.read.parquet(f"{out}/rej")
    batch = normalize_messages(feeds.read_messages(spark, os.path.join(sf001, "incident_messages.parquet")))
    assert acc.count() + rej.count() == src.num_rows
    assert acc.exceptAll(batch).count() == 0 and batch.exceptAll(acc).count() == 0


def test_category_count_stream_equals_batch_after_restarts(spark, sf001, tmp_path):
    src = pq.read_table(os.path.join(sf001, "incident_messages.parquet"))
    # Reverse delivery order so late reports move incidents between groups.
    idx = list(range(src.num_rows))[::-1]
    src = src.take(pa.array(idx))
    landing, root = str(tmp_path / "landing"), str(tmp_path / "counts")
    for i in range(0, src.num_rows, 2000):
        os.makedirs(landing, exist_ok=True)
        pq.write_table(src.slice(i, 2000), os.path.join(landing, f"part-{i:06d}.parquet"))
        st_incidents.start_category_counts(message_stream(spark, landing), f"{root}/t", f"{root}/ck").awaitTermination()
    got = st_incidents.current_category_counts(spark, f"{root}/t").collect()
    recs = normalize_messages(feeds.read_messages(spark, os.path.join(sf001, "incident_messages.parquet")), keep=())
    expected = count_by_category(incident_survivors(recs)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, expected), key=str)


def test_classify_keeps_input_columns(spark):
    df = _frame(spark, ITEMS[:1])
    assert classify_messages(df).columns[:3] == ["msg_seq", "received_at", "payload"]


def test_odd_payloads(spark):
    """Made-up messages whose coordinates or ends are almost right."""
    good = _message(0, "a", 1, [10.0, 59.0])[1]
    bad = [[10.0, None, 5.0], [None, 10.0, 59.0], ["10.0", "59.0"], "[10.0,59.0]", [[], [1.0, 2.0]], [10.0, 59.0, None]]
    bad += [[[1, 2], [3, 4], [5]], [[1], [3, 4]], [[1, 2], [3, 4], None], [[1, 2], [3, 4], "x"], ["[1,2]", [3, 4]], [[1, 2], 3]]
    items = [_message(k, "a", 1, c) for k, c in enumerate(bad)] + [(15, good + " xyz"), (16, good + good), (17, good + "," + good)]
    items += [_message(20, "a", 1, [10.0, 59.0, 3.0], start="soon"), (21, good + " "), _message(22, "a", 1, [[-1e-7, 2], [3, 4.5, 6]])]
    accepted = {r.msg_seq: r for r in normalize_messages(_frame(spark, items)).collect()}
    assert set(accepted) == {20, 21, 22} and accepted[20].start is None and accepted[20].lat == 59.0
