"""Weather joined to pollution continuously as files land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cityfeeds.functions import half_past_anchor, parse_slot_time, utc_day
from cityfeeds.operators.batches import add_batch, has_batch, read_batches
from cityfeeds.operators.joins import join_city_time
from cityfeeds.plans.feeds import pollution_measures, weather_measures
from cityfeeds.schemas import POLLUTION_MEASURES, WEATHER_MEASURES, struct_of


def start_hourly_join(weather: DataFrame, pollution: DataFrame, table_root: str, checkpoint_dir: str, *,
                      available_now: bool = True,
                      processing_time: str | None = None) -> StreamingQuery:
    """Join both feeds on city and half-past hour into a table of pairs.

    Arrived rows are stored by day. Each micro-batch joins its new rows with one
    another and with the stored rows of the same days, so that every pair is
    added once, however late either row comes, and the stream itself keeps no
    state. Read the result with ``read_pairs``.
    """
    w = weather.select("city", parse_slot_time("time").alias("time"), F.struct(*weather_measures(weather)).alias("weather"))
    w = w.where(F.pmod(F.unix_seconds("time"), F.lit(3600)) == 1800)
    p = pollution.select("city", half_past_anchor("timestamp").alias("time"),
                         F.struct("timestamp", *pollution_measures(pollution)).alias("pollution"))
    arrivals = w.unionByName(p, allowMissingColumns=True).withColumn("day", utc_day("time"))

    def join(batch: DataFrame, batch_id: int) -> None:
        spark, name = batch.sparkSession, str(batch_id)
        if has_batch(spark, table_root, name):
            return
        batch.persist()
        days = [r.day for r in batch.select("day").distinct().collect()]
        new_w = batch.where(F.col("weather").isNotNull()).drop("pollution")
        new_p = batch.where(F.col("pollution").isNotNull()).drop("weather")
        old_w = read_batches(spark, table_root, "weather", new_w.schema).where(F.col("day").isin(days))
        old_p = read_batches(spark, table_root, "pollution", new_p.schema).where(F.col("day").isin(days))
        pairs = join_city_time(new_w, new_p.unionByName(old_p).drop("day")).unionByName(
            join_city_time(old_w, new_p.drop("day")))
        add_batch(spark, table_root, name, {
            "weather": new_w, "pollution": new_p, "pairs": pairs.select("city", "time", "weather.*", "pollution.*")})
        batch.unpersist()

    sink = arrivals.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(join)
    sink = sink.trigger(availableNow=True) if available_now else sink.trigger(processingTime=processing_time or "1 minute")
    return sink.start()


def read_pairs(spark: SparkSession, table_root: str, extra: dict[str, T.DataType] | None = None) -> DataFrame:
    """All pairs so far; ``extra`` declares weather measures beyond the known ones."""
    fields = {"city": T.StringType(), "time": T.TimestampType(), **WEATHER_MEASURES, **(extra or {}),
              "timestamp": T.LongType(), **POLLUTION_MEASURES}
    return read_batches(spark, table_root, "pairs", struct_of(fields))
