"""The incident state table: each incident's latest reported state, kept from
incident messages.

The table stores deliveries, and the state is worked out from them when it is
read. An offset counts once however often it was stored, so adding the same
messages again, or in another order or batching, gives the same state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityfeeds.operators.batches import read_or_empty
from cityfeeds.plans.messages import normalize_messages
from cityfeeds.schemas import INCIDENT_KNOWN, MESSAGE_KNOWN, struct_of

STATE_FIELDS = ("iconCat", "magnitudeOfDelay", "start", "end", "lon", "lat", "city")


_DELIVERY = struct_of({**{c: MESSAGE_KNOWN[c] for c in ("msg_seq", "received_at")}, **INCIDENT_KNOWN})


def merge_incident_state(spark: SparkSession, messages: DataFrame, table_root: str) -> DataFrame:
    """Add ``messages`` to the state table under ``table_root``; returns the new state.

    Only deliveries that the table lacks are written. Bad messages and NULL ids
    are left out.
    """
    new = normalize_messages(messages, keep=("msg_seq", "received_at")).where(F.col("id").isNotNull())
    known = read_or_empty(spark, table_root, _DELIVERY).select("id", "msg_seq")
    new.join(known, ["id", "msg_seq"], "left_anti").select(*_DELIVERY.names).write.mode("append").parquet(table_root)
    return current_incident_state(spark, table_root)


def current_incident_state(spark: SparkSession, table_root: str) -> DataFrame:
    """One row per incident.

    ``id``, ``msg_seq`` and ``received_at`` of the latest message (ties broken by
    the larger offset), its fields, and ``reports``, the number of distinct
    offsets seen for the id.
    """
    # Copies of a delivery are identical, so any of them will do.
    deliveries = read_or_empty(spark, table_root, _DELIVERY).groupBy("id", "msg_seq").agg(F.max(F.struct("received_at", *STATE_FIELDS)).alias("said"))
    latest = F.max(F.struct("said.received_at", "msg_seq", "said")).alias("latest")
    state = deliveries.groupBy("id").agg(latest, F.count(F.lit(1)).alias("reports"))
    return state.select("id", "latest.msg_seq", "latest.received_at", *[f"latest.said.{c}" for c in STATE_FIELDS], "reports")
