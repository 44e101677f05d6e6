"""Streaming readers of the landing folders, with the declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cityfeeds.schemas import INCIDENT_KNOWN, MESSAGE_KNOWN, POLLUTION_KNOWN, WEATHER_KNOWN, struct_of

# Files are found however long before the newest one they were written.
ANY_AGE = "36500d"


def stream_table(spark: SparkSession, path: str, schema: T.StructType, *, fmt: str = "parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """New files under ``path`` (a folder or glob) as a stream with a declared schema."""
    reader = spark.readStream.schema(schema).format(fmt).option("maxFileAge", ANY_AGE)
    if fmt == "csv":
        reader = reader.option("header", True).option("enforceSchema", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def weather_stream(spark: SparkSession, path: str, *, extra: dict[str, T.DataType] | None = None, **kw) -> DataFrame:
    """Weather polls as a stream; ``extra`` declares measures beyond the known ones."""
    return stream_table(spark, path, struct_of({**WEATHER_KNOWN, **(extra or {})}), **kw)


def pollution_stream(spark: SparkSession, path: str, **kw) -> DataFrame:
    return stream_table(spark, path, struct_of(POLLUTION_KNOWN), **kw)


def incident_stream(spark: SparkSession, path: str, **kw) -> DataFrame:
    return stream_table(spark, path, struct_of(INCIDENT_KNOWN), **kw)


def message_stream(spark: SparkSession, path: str, **kw) -> DataFrame:
    return stream_table(spark, path, struct_of(MESSAGE_KNOWN), **kw)
