"""From crawled documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder), works on all that its predecessor kept,
and is written as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqsift.llm.language import fit_languages, has_language, language_of
from reqsift.llm.mixing import mix_sources
from reqsift.llm.near_duplicates import near_duplicates
from reqsift.llm.packing import pack_documents
from reqsift.llm.personal_data import fit_field, redacted
from reqsift.llm.queries import END_ID
from reqsift.llm.tables import written
from reqsift.llm.token_ids import tokenizer_path
from reqsift.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def small_batches(spark: SparkSession) -> None:
    """Send whole documents to Python a thousand at a time, so that a task's memory stays small beside long texts."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no known language; ``lang`` becomes the language found.

    If no document names its language there is nothing to learn from, and all are kept as they are.
    """
    small_batches(spark)
    trees = fit_languages(docs)
    if trees is None:
        return docs.select(*COLUMNS)
    found = docs.select(*COLUMNS, language_of(F.col("text"), trees).alias("found"))
    return found.where(has_language(F.col("found"))).withColumn("lang", F.col("found.lang")).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    small_batches(spark)
    dropped = near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*COLUMNS)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind."""
    small_batches(spark)
    clean = docs.withColumn("text", redacted(F.col("text"), fit_field(docs)))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep every document and repeat scarce ones, up to a quarter more tokens, so that sources and their languages come closer to equal parts."""
    return mix_sources(docs, ["source", "lang"], {}, share=1.25, most_epochs=2, least_epochs=1).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' token ids into training sequences."""
    small_batches(spark)
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"), END_ID)


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
