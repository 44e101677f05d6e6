"""Writing results: CSV and JSON-lines folders, session views."""

from __future__ import annotations

from pyspark.sql import DataFrame


def export_csv(df: DataFrame, path: str, *, sep: str = ",", mode: str = "errorifexists") -> None:
    """Write ``df`` as a folder of CSV part files with a header row.

    The default mode refuses to write into an existing folder. The folder keeps
    the frame's partitioning; a globally sorted frame gives parts in key order.
    """
    df.write.mode(mode).option("header", True).option("sep", sep).csv(path)


def export_json_lines(df: DataFrame, path: str, *, mode: str = "errorifexists") -> None:
    """Write ``df`` as UTF-8 JSON lines; NULL values are written as explicit nulls.

    Timestamps are written as ISO-8601 with their zone offset.
    """
    (
        df.write.mode(mode)
        .option("ignoreNullFields", False)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .option("encoding", "UTF-8")
        .json(path)
    )


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register (or replace) ``df`` as a session view for ad hoc SQL."""
    df.createOrReplaceTempView(name)
    return df
