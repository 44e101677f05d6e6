"""Daily pollution means maintained as samples stream in, late ones included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cityfeeds.functions import epoch_utc_day
from cityfeeds.operators.aggregates import round_doubles
from cityfeeds.operators.batches import read_or_empty
from cityfeeds.plans.feeds import pollution_measures
from cityfeeds.schemas import POLLUTION_MEASURES


def start_daily_mean(pollution: DataFrame, table_root: str, checkpoint_dir: str, *,
                     available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Running mean of every measure per city and UTC day.

    The state is one running (sum, count) per (city, day) and measure, so it
    grows with cities x days, not with samples; no watermark is set, so a
    sample arriving days late still updates its day. Every micro-batch adds the
    new means of the changed days to the table; a repeated one adds the same
    rows again, which changes nothing. Read it with ``current_daily_mean``.
    """
    measures = pollution_measures(pollution)
    agg = pollution.select("city", epoch_utc_day("timestamp").alias("day"), *measures).groupBy("city", "day").agg(
        *[F.avg(m).alias(f"avg_{m}") for m in measures]
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(table_root)

    w = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(publish)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "1 minute")
    return w.start()


def current_daily_mean(spark: SparkSession, table_root: str) -> DataFrame:
    """The newest means of every day so far, rounded and sorted."""
    means = [f"avg_{m}" for m in POLLUTION_MEASURES]
    stored = read_or_empty(spark, table_root, "city string, day date, batch long, " + ", ".join(f"{m} double" for m in means))
    newest = stored.groupBy("city", "day").agg(F.max(F.struct("batch", *means)).alias("newest"))
    return round_doubles(newest.select("city", "day", *[f"newest.{m}" for m in means]), ("city", "day")).orderBy("city", "day")
