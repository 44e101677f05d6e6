"""The three-feed recent-data table kept current from the landing folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cityfeeds.functions import epoch_to_time, epoch_utc_day, parse_slot_time, utc_day
from cityfeeds.operators.projection import bound_literal
from cityfeeds.operators.retention import ONE_DAY_SECONDS, retain_recent
from cityfeeds.plans.feeds import pollution_measures, weather_measures
from cityfeeds.schemas import INCIDENT_COLUMNS


def sparse_rows(weather: DataFrame, pollution: DataFrame, incidents: DataFrame) -> DataFrame:
    """All rows of the three feeds as ``feed, city, time`` plus one struct per feed."""
    wm, pm = weather_measures(weather), pollution_measures(pollution)
    inc = [c for c in INCIDENT_COLUMNS if c != "city"]
    ws = F.struct(*[F.col(c) for c in wm])
    ps = F.struct(*[F.col(c) for c in pm])
    is_ = F.struct(*[F.col(c) for c in inc])
    w_type = weather.select(ws).schema[0].dataType
    p_type = pollution.select(ps).schema[0].dataType
    i_type = incidents.select(is_).schema[0].dataType
    none = F.lit(None)
    w = weather.select(F.lit("weather").alias("feed"), "city", parse_slot_time("time").alias("time"),
                       ws.alias("weather"), none.cast(p_type).alias("pollution"), none.cast(i_type).alias("incident"))
    p = pollution.select(F.lit("pollution").alias("feed"), "city", epoch_to_time("timestamp").alias("time"),
                         none.cast(w_type).alias("weather"), ps.alias("pollution"), none.cast(i_type).alias("incident"))
    i = incidents.select(F.lit("incident").alias("feed"), "city", F.col("start").alias("time"),
                         none.cast(w_type).alias("weather"), none.cast(p_type).alias("pollution"), is_.alias("incident"))
    return w.unionByName(p).unionByName(i)


def start_recent_store(weather: DataFrame, pollution: DataFrame, incidents: DataFrame, store_path: str,
                       checkpoint_dir: str, *, available_now: bool = True,
                       processing_time: str | None = None) -> StreamingQuery:
    """Append every arriving row of the three feeds to one store, partitioned by UTC day.

    The store is append-only and exactly-once; expiry happens when it is
    read (``read_recent``), and day partitions let that read skip whole days.
    """
    rows = sparse_rows(weather, pollution, incidents).withColumn("day", utc_day("time"))
    sink = (rows.writeStream.format("parquet").outputMode("append").partitionBy("day")
            .option("checkpointLocation", checkpoint_dir))
    sink = sink.trigger(availableNow=True) if available_now else sink.trigger(processingTime=processing_time or "1 minute")
    return sink.start(store_path)


def read_recent(spark: SparkSession, store_path: str, as_of=None, ttl_seconds: int = ONE_DAY_SECONDS) -> DataFrame:
    """Rows of the store within ``ttl_seconds`` before ``as_of``.

    ``as_of`` defaults to the newest event time in the store, so the window
    follows the data as it moves on.
    """
    store = spark.read.parquet(store_path)
    if as_of is None:
        # The newest day is known from the folders; only its rows are searched for the newest time.
        newest_day = store.agg(F.max("day")).first()[0]
        latest = store.where(F.col("day") == F.lit(newest_day)).agg(F.max(F.unix_seconds("time"))).first()[0]
        if latest is None:
            return store.drop("day").where(F.lit(False))
        upper = F.timestamp_seconds(F.lit(latest))
    else:
        upper = bound_literal(as_of)
    lower_day = epoch_utc_day(F.unix_seconds(upper) - ttl_seconds)
    pruned = store.where(F.col("day") >= lower_day)
    return retain_recent(pruned, "time", upper, ttl_seconds).drop("day")
