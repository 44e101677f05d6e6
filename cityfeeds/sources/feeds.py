"""Typed readers for the landed feeds.

Feeds land as CSV folders (with a header) or as Parquet. Types are declared,
never inferred: the header (or Parquet footer) only supplies column names and
order, each known name gets its declared type, ``*_units`` columns are text,
and any other column must be declared by the caller. A file whose columns
differ from the declared set is rejected; an empty folder gives an empty table.
"""

from __future__ import annotations


from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cityfeeds.schemas import (
    CITY_AREAS_KNOWN,
    INCIDENT_KNOWN,
    MESSAGE_KNOWN,
    POLLUTION_KNOWN,
    UNITS_SUFFIX,
    WEATHER_KNOWN,
    struct_of,
)


class SchemaMismatch(ValueError):
    """A landed file does not carry the declared columns."""


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of tables (``<name>.parquet``)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _detect_format(spark: SparkSession, path: str) -> str:
    if path.endswith(".parquet"):
        return "parquet"
    if path.endswith(".csv"):
        return "csv"
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(folder):
        names = [f.getPath().getName() for f in fs.listStatus(folder)]
        names = [n for n in names if not n.startswith((".", "_"))]
        if names and all(n.endswith(".csv") for n in names):
            return "csv"
    return "parquet"


def _header(spark: SparkSession, path: str, fmt: str) -> list[str] | None:
    try:
        if fmt == "csv":
            return spark.read.option("header", True).csv(path).columns
        return spark.read.option("mergeSchema", True).parquet(path).columns
    except AnalysisException as err:
        if "UNABLE_TO_INFER_SCHEMA" in str(err) or "Unable to infer schema" in str(err):
            return None
        raise


def _typed_schema(
    names: list[str],
    known: dict[str, T.DataType],
    extra: dict[str, T.DataType] | None,
    open_units: bool,
    required: tuple[str, ...],
    path: str,
) -> T.StructType:
    declared = {**known, **(extra or {})}
    fields = []
    unknown = []
    for name in names:
        if name in declared:
            fields.append(T.StructField(name, declared[name], True))
        elif open_units and name.endswith(UNITS_SUFFIX):
            fields.append(T.StructField(name, T.StringType(), True))
        else:
            unknown.append(name)
    missing = [n for n in required if n not in names]
    if unknown or missing:
        raise SchemaMismatch(
            f"{path}: undeclared columns {unknown}, missing columns {missing}"
        )
    return T.StructType(fields)


def read_feed(
    spark: SparkSession,
    path: str,
    known: dict[str, T.DataType],
    *,
    extra: dict[str, T.DataType] | None = None,
    open_units: bool = False,
    required: tuple[str, ...] | None = None,
    fmt: str | None = None,
) -> DataFrame:
    """Read one feed folder or file with declared types."""
    fmt = fmt or _detect_format(spark, path)
    required = tuple(known) if required is None else required
    names = _header(spark, path, fmt)
    if names is None:
        empty = struct_of({**known, **(extra or {})})
        return spark.createDataFrame([], empty)
    schema = _typed_schema(names, known, extra, open_units, required, path)
    if fmt == "csv":
        return (
            spark.read.schema(schema)
            .option("header", True)
            .option("enforceSchema", False)
            .option("mode", "FAILFAST")
            .csv(path)
        )
    return spark.read.schema(schema).parquet(path)


def read_weather(
    spark: SparkSession, path: str, *, extra: dict[str, T.DataType] | None = None,
    required: tuple[str, ...] | None = None, fmt: str | None = None,
) -> DataFrame:
    """Weather polls: ``city``, slot ``time`` text, measures, units, request metadata.

    The schema is open: ``*_units`` columns of any measure are accepted, and
    the caller declares the type of measures not known here. All known columns
    must be there, unless ``required`` names fewer.
    """
    return read_feed(
        spark, path, WEATHER_KNOWN, extra=extra, open_units=True, required=required, fmt=fmt
    )


def read_pollution(
    spark: SparkSession, path: str, *, extra: dict[str, T.DataType] | None = None,
    required: tuple[str, ...] | None = None, fmt: str | None = None,
) -> DataFrame:
    """Air-quality samples: ``city``, epoch ``timestamp``, nine measures, request point.

    All of them must be there, unless ``required`` names fewer.
    """
    return read_feed(
        spark, path, POLLUTION_KNOWN, extra=extra, required=required, fmt=fmt
    )


def read_incidents(spark: SparkSession, path: str, *, fmt: str | None = None) -> DataFrame:
    """Landed incident records (eight fields)."""
    return read_feed(spark, path, INCIDENT_KNOWN, fmt=fmt)


def read_messages(spark: SparkSession, path: str, *, fmt: str | None = None) -> DataFrame:
    """Delivered incident messages: ``msg_seq``, ``received_at``, JSON ``payload``."""
    return read_feed(spark, path, MESSAGE_KNOWN, fmt=fmt)


def read_city_areas(spark: SparkSession, path: str, *, fmt: str | None = None) -> DataFrame:
    """Configured cities: centre and request bounding box."""
    return read_feed(spark, path, CITY_AREAS_KNOWN, fmt=fmt)
