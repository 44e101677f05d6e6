"""Incident messages: normalise to eight-field records, route bad ones aside,
and summarise delivery.

A message is one JSON object whose keys are flat and contain literal dots
(``properties.id``, ``geometry.coordinates``...). Each payload is parsed once
into the needed dotted keys; no Python runs per message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyspark.sql import types as T

from cityfeeds.functions import parse_instant
from cityfeeds.functions.geometry import chosen_point, coordinate_items, point_struct
from cityfeeds.operators.projection import with_columns_once
from cityfeeds.schemas import MESSAGE_FIELDS, MESSAGE_GEOMETRY_KEY

REQUIRED_KEYS = (
    "properties.id",
    "properties.iconCategory",
    "properties.magnitudeOfDelay",
    "properties.startTime",
    "properties.endTime",
    MESSAGE_GEOMETRY_KEY,
    "city",
)

_PAYLOAD_SCHEMA = T.StructType([
    T.StructField("properties.id", T.StringType()),
    T.StructField("properties.iconCategory", T.IntegerType()),
    T.StructField("properties.magnitudeOfDelay", T.IntegerType()),
    T.StructField("properties.startTime", T.StringType()),
    T.StructField("properties.endTime", T.StringType()),
    T.StructField(MESSAGE_GEOMETRY_KEY, T.StringType()),
    T.StructField("city", T.StringType()),
])

RECORD_COLUMNS = ("id", "iconCat", "magnitudeOfDelay", "start", "end", "lon", "lat", "city")


def classify_messages(messages: DataFrame, payload: str = "payload") -> DataFrame:
    """All input columns plus the record fields and ``reason`` (NULL when accepted).

    Rejected: text that is not one JSON object, a missing required key, or
    coordinates that give no point (NULL, empty, too short, nested too deep,
    text instead of an array). Explicit NULLs in other keys are accepted; a
    start or end that is no ISO-8601 instant becomes NULL.
    """
    # Each parse runs once per row: the payload into the needed keys plus the
    # list of keys present, then the coordinates' outer array, then the one
    # chosen point.
    obj = F.from_json(F.col(payload), _PAYLOAD_SCHEMA)
    # Parsers stop after the first object; as the items of an array, whatever follows it shows.
    values = F.json_array_length(F.concat(F.lit("["), F.col(payload), F.lit("]")))
    as_text = F.col(payload).rlike(r'"geometry\.coordinates"\s*:\s*"')
    parsed = with_columns_once(messages, {"_obj": obj, "_keys": F.json_object_keys(F.col(payload)), "_values": values})
    o = F.col("_obj")
    parsed = with_columns_once(parsed, {"_items": coordinate_items(o.getField(MESSAGE_GEOMETRY_KEY))})
    parsed = with_columns_once(parsed, {"_nums": chosen_point("_items", o.getField(MESSAGE_GEOMETRY_KEY))})
    parsed = parsed.withColumn("_pt", point_struct("_nums"))
    missing = F.array_except(F.array(*[F.lit(k) for k in REQUIRED_KEYS]), F.col("_keys"))
    start, end = parse_instant(o.getField("properties.startTime")), parse_instant(o.getField("properties.endTime"))
    reason = (
        F.when(F.col("_keys").isNull() | ~F.col("_values").eqNullSafe(1), F.lit("not a JSON object"))
        .when(F.size(missing) > 0, F.concat(F.lit("missing key: "), F.array_join(missing, ", ")))
        .when(F.col("_pt").isNull() | as_text, F.lit("coordinates give no point"))
    )
    fields = {v: o.getField(k) for k, v in MESSAGE_FIELDS.items()}
    return parsed.select(
        *messages.columns,
        fields["id"].alias("id"),
        fields["iconCat"].cast("int").alias("iconCat"),
        fields["magnitudeOfDelay"].cast("int").alias("magnitudeOfDelay"),
        start.alias("start"),
        end.alias("end"),
        F.col("_pt.lon").alias("lon"),
        F.col("_pt.lat").alias("lat"),
        fields["city"].alias("city"),
        reason.alias("reason"),
    )


def normalize_messages(messages: DataFrame, keep: tuple[str, ...] = ("msg_seq",)) -> DataFrame:
    """Accepted messages as records: ``keep`` columns, then the eight record fields.

    One row per accepted input row; a redelivered message gives a repeated row.
    """
    c = classify_messages(messages)
    return c.where(F.col("reason").isNull()).select(*keep, *RECORD_COLUMNS)


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Messages that cannot be normalised, unchanged, with the ``reason``."""
    c = classify_messages(messages)
    return c.where(F.col("reason").isNotNull()).select(*messages.columns, "reason")


def delivery_lag(messages: DataFrame) -> DataFrame:
    """Per city: delivered messages with a start, and mean and largest lag in seconds.

    Redeliveries (copies sharing ``msg_seq``) count once. Lags are not clipped.
    """
    recs = normalize_messages(messages, keep=("msg_seq", "received_at")).dropDuplicates(["msg_seq"])
    lag = (F.unix_micros("received_at") - F.unix_micros("start")) / F.lit(1_000_000.0)
    return (
        recs.where(F.col("start").isNotNull())
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("messages"), F.avg(lag).alias("avg_lag_seconds"), F.max(lag).alias("max_lag_seconds"))
    )


def report_history(messages: DataFrame) -> DataFrame:
    """Per incident id: first and last receipt, distinct reports, categories, cities, first start."""
    recs = (
        normalize_messages(messages, keep=("msg_seq", "received_at"))
        .where(F.col("id").isNotNull())
        .dropDuplicates(["msg_seq"])
    )
    return recs.groupBy("id").agg(
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        F.count(F.lit(1)).alias("reports"),
        F.count_distinct("iconCat").alias("categories"),
        F.count_distinct("city").alias("cities"),
        F.min("start").alias("first_start"),
    )
