"""Tables stored by day that grow by named batches.

Each batch writes files of its own. When all of them are there, one row is added to
the table of finished batches, and only rows of finished batches are read. So a
batch can be repeated after any crash, and none is stored twice.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The Parquet table at ``path``, or an empty one if nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema).limit(0)  # known to be empty, so that joins with it are left out of plans


def finished(spark: SparkSession, root: str) -> DataFrame:
    """``name`` of each stored batch, and the ``written`` part that holds its rows."""
    done = read_or_empty(spark, f"{root}/finished", "name string, written string")
    return done.groupBy("name").agg(F.min("written").alias("written"))


def has_batch(spark: SparkSession, root: str, name: str) -> bool:
    return not finished(spark, root).where(F.col("name") == name).isEmpty()


def finish(spark: SparkSession, root: str, name: str, written: str) -> None:
    row = spark.range(0, 1, 1, 1).select(F.lit(name).alias("name"), F.lit(written).alias("written"))
    row.write.mode("append").parquet(f"{root}/finished")


def add_batch(spark: SparkSession, root: str, name: str, tables: dict[str, DataFrame]) -> None:
    """Store rows of several tables as one batch, by day where they have a ``day`` column."""
    if has_batch(spark, root, name):
        return
    written = f"b{uuid.uuid4().hex}"
    for table, rows in tables.items():
        if "day" in rows.columns:  # a task that has rows of many days would write a small file for each
            parts = rows.hint("rebalance", "day").withColumn("written", F.lit(written))
            parts.write.mode("append").partitionBy("day", "written").parquet(f"{root}/{table}")
        else:
            rows.write.parquet(f"{root}/{table}/written={written}")
    finish(spark, root, name, written)


def read_batches(spark: SparkSession, root: str, table: str, schema: T.StructType) -> DataFrame:
    """All stored rows of ``table``; a filter on ``day`` skips the other days' files."""
    stored = read_or_empty(spark, f"{root}/{table}", T.StructType([*schema.fields, T.StructField("written", T.StringType())]))
    return stored.join(finished(spark, root).select("written"), "written", "left_semi").select(*schema.names)
