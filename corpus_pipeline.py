"""Turn raw documents into encoded training text, one Spark job after another.

Each stage is a function of ``(spark, docs, sf_dir)``. Its result is written as
Parquet and read again as the next stage's documents, so a stage can be rerun
on its own and a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityfeeds.llm.grouping import stored, unused
from cityfeeds.llm.near_duplicates import near_duplicates
from cityfeeds.llm.personal_data import mask_personal_data, personal_data
from cityfeeds.llm.piece_encoding import default_model, encode_pieces
from cityfeeds.llm.quality_rules import quality_verdicts
from cityfeeds.llm.source_mix import mix_sources


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Only the documents that the quality rules keep."""
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")
    of = unused("of", docs)
    kept = quality_verdicts(docs.select("doc_id", "text", "lang"), labels).where("kept").select(F.col("doc_id").alias(of))
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col(of)), "left_semi")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates; repeated rows count once."""
    of, text_of = unused("of", docs), unused("text_of", docs)
    others = near_duplicates(docs.select("doc_id", "text")).where("not kept").select(F.col("doc_id").alias(of), F.col("text_id").alias(text_of))
    same = (F.col("doc_id") == F.col(of)) & (F.xxhash64(F.coalesce("text", F.lit(""))) == F.col(text_of))
    return docs.join(others, same, "left_anti").distinct()


def mask_personal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    return mask_personal_data(docs, personal_data(docs.select("doc_id", "text")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the source mix takes it."""
    of, times, copy = (unused(name, docs) for name in ("of", "times", "copy"))
    copies = mix_sources(docs.select("doc_id", "text", "source")).groupBy(F.col("doc_id").alias(of)).agg(F.max("copies").alias(times))
    repeated = docs.join(copies.where(F.col(times) > 0), F.col("doc_id").eqNullSafe(F.col(of)))
    return repeated.withColumn(copy, F.explode(F.sequence(F.lit(1).cast("long"), F.col(times)))).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of each document of the mix, with their number and digests."""
    return encode_pieces(docs, default_model(), with_ids=True)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal),
    ("source_mix", mix),
    ("piece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline/{name}")
    return docs
