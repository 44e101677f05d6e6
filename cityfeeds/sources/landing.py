"""Raw incident message files as they land: UTF-8 text, one JSON message per line or per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cityfeeds.streaming.sources import ANY_AGE


def _payloads(reader, path: str, whole_files: bool) -> DataFrame:
    return reader.format("text").option("wholetext", whole_files).load(path).withColumnRenamed("value", "payload")


def read_message_files(spark: SparkSession, path: str, *, whole_files: bool = False) -> DataFrame:
    """``payload`` of every message in the files at ``path`` (a file, folder or pattern).

    A line is a message; with ``whole_files`` a file is one, line breaks included.
    """
    return _payloads(spark.read, path, whole_files)


def message_file_stream(spark: SparkSession, path: str, *, whole_files: bool = False,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """The same from files that go on arriving, however old their dates are."""
    reader = spark.readStream.option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _payloads(reader, path, whole_files)
