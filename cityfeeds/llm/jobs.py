"""Runnable jobs over a folder of corpus tables, one ``<name>.parquet`` each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityfeeds.llm.licenses import scan_licenses
from cityfeeds.llm.near_duplicates import near_duplicates
from cityfeeds.llm.page_text import page_texts
from cityfeeds.llm.personal_data import personal_data, personal_data_digests
from cityfeeds.llm.piece_encoding import default_model, encode_pieces
from cityfeeds.llm.quality_rules import quality_verdicts
from cityfeeds.llm.source_mix import mix_sources
from cityfeeds.llm.text_likelihood import text_likelihoods
from cityfeeds.llm.toxicity import toxicity_scores
from cityfeeds.llm.vector_duplicates import vector_duplicates
from cityfeeds.llm.word_encoding import default_file, word_encoding_digests


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that share 80% of their word pairs or more, grouped; one of each group is kept."""
    return near_duplicates(_table(spark, data_dir, "documents"), width=2).drop("text_id")


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of every document and whether rules with a bounded false rejection rate keep it."""
    return quality_verdicts(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies of every document in a mix whose sources weigh 5, 2, 1, repeating."""
    mixed = mix_sources(_table(spark, data_dir, "documents"), (5.0, 2.0, 1.0))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds emails, IP addresses, cards, phone numbers or values of learned labels."""
    return personal_data_digests(personal_data(_table(spark, data_dir, "documents")))


def piece_encoding(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Digests of every document's piece ids and of the text they decode to.

    The model is ``piece_bpe_32k.model`` in the folder that the environment
    variable TOKENIZER_DIR names, unless ``model_file`` says otherwise.
    """
    return encode_pieces(_table(spark, data_dir, "documents"), model_file or default_model())


def word_encoding(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Digests of every document's word tokens and of what they decode to.

    The tokenizer is ``word_bpe_49k.json`` in the folder that the environment
    variable TOKENIZER_DIR names, unless ``tokenizer_file`` says otherwise.
    """
    return word_encoding_digests(_table(spark, data_dir, "documents"), tokenizer_file or default_file())


def vector_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links between embeddings of one label with a cosine of 0.98 or more, and their groups."""
    return vector_duplicates(_table(spark, data_dir, "embeddings"), 0.98)


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a third of the documents, by checksum of the id, teaches nothing."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scored = toxicity_scores(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"), held_out)
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page, without menus, adverts, comments and markup."""
    return page_texts(_table(spark, data_dir, "pages"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence that each document states; the three last columns are null where it states none.

    A document is a file named by its id in the folder of its source. Sources without
    licence files have nothing to pass on to their documents.
    """
    documents = _table(spark, data_dir, "documents")
    files = documents.select(F.concat_ws("/", "source", F.col("doc_id").cast("string")).alias("path"), "text")
    found = scan_licenses(files)
    return found.select(F.regexp_extract("path", "[^/]*$", 0).cast(documents.schema["doc_id"].dataType).alias("doc_id"), "license", "score", "found_in")


def text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document; a seventh of them, by checksum of the id, teaches nothing."""
    return text_likelihoods(_table(spark, data_dir, "documents"), F.crc32(F.col("doc_id").cast("string")) % 7 == 2, group="lang")
