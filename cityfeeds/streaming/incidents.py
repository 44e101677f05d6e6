"""Incident messages as a stream: normalised records and live category counts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cityfeeds.operators.aggregates import count_by_category
from cityfeeds.operators.batches import read_or_empty
from cityfeeds.operators.dedup import incident_survivors
from cityfeeds.plans.messages import RECORD_COLUMNS, classify_messages
from cityfeeds.schemas import INCIDENT_KNOWN, struct_of


@dataclass
class NormalizeStreams:
    accepted: StreamingQuery
    rejected: StreamingQuery

    def await_all(self) -> None:
        self.accepted.awaitTermination()
        self.rejected.awaitTermination()


def _start(df: DataFrame, path: str, checkpoint_dir: str, available_now: bool, processing_time: str | None) -> StreamingQuery:
    """Append to a folder of Parquet files, each row exactly once."""
    w = df.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "1 minute")
    return w.start(path)


def start_normalize(messages: DataFrame, accepted_path: str, rejected_path: str, checkpoint_dir: str,
                    *, available_now: bool = True, processing_time: str | None = None) -> NormalizeStreams:
    """Normalise a message stream into two exactly-once Parquet file sinks.

    Accepted records (the eight fields, after ``msg_seq`` where the messages have
    it) go to ``accepted_path``; rejected messages with their raw text and reason
    go to ``rejected_path``. Each sink has its own checkpoint, so after a stop and
    restart every input row is written exactly once to exactly one sink.
    """
    classified = classify_messages(messages)
    offset = [c for c in messages.columns if c == "msg_seq"]
    accepted = classified.where(F.col("reason").isNull()).select(*offset, *RECORD_COLUMNS)
    rejected = classified.where(F.col("reason").isNotNull()).select(*messages.columns, "reason")
    return NormalizeStreams(
        _start(accepted, accepted_path, f"{checkpoint_dir}/accepted", available_now, processing_time),
        _start(rejected, rejected_path, f"{checkpoint_dir}/rejected", available_now, processing_time),
    )


def start_category_counts(messages: DataFrame, table_root: str, checkpoint_dir: str,
                          *, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Keep the records behind the distinct-incident counts per city and category as messages arrive.

    The stream stores records only. Which report of an incident survives (the first
    by start, city, code, ... nulls last) is decided when the counts are read, so a
    late report can move its incident. Read them with ``current_category_counts``.
    """
    records = classify_messages(messages).where(F.col("reason").isNull()).select(*RECORD_COLUMNS)
    return _start(records, table_root, checkpoint_dir, available_now, processing_time)


def current_category_counts(spark: SparkSession, table_root: str) -> DataFrame:
    """Incidents per city and category label, sorted by both."""
    return count_by_category(incident_survivors(read_or_empty(spark, table_root, struct_of(INCIDENT_KNOWN))))
