"""The training-data operators applied to whole tables, each a function of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reqsift.llm.collocations import collocations
from reqsift.llm.fingerprints import as_text, fingerprint, likeness
from reqsift.llm.language import fit_languages, language_of
from reqsift.llm.mixing import OTHER, mix_sources
from reqsift.llm.near_duplicates import near_duplicates
from reqsift.llm.near_vectors import near_vectors
from reqsift.llm.neighbours import with_next
from reqsift.llm.packing import pack_documents
from reqsift.llm.personal_data import KINDS, fit_field, personal_spans
from reqsift.llm.prefix_tokens import chars_within, prefix_counts
from reqsift.llm.search import search
from reqsift.llm.sharding import shard_documents
from reqsift.llm.tables import written
from reqsift.llm.token_files import read_token_files, write_token_files
from reqsift.llm.token_ids import tokenizer_path
from reqsift.llm.url_filter import Rule, judge_urls
from reqsift.session import run_folder
from reqsift.sources.tables import read_table

END_ID = 2
SHARDS = 40
TOKEN_LIMIT = 4096
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1, OTHER: 0.1}
URL_RULES = [
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
]


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, whose second half comes from the next document.

    ``near_edited`` shows what the fingerprint makes of a half-kept text, ``near_next`` of an unrelated one.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    printed = docs.withColumn("fingerprint", fingerprint(F.col("text")))
    pairs = with_next(printed, "doc_id", {"next_text": "text", "next_fingerprint": "fingerprint"}, tie="text")
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), n - half), F.substr("next_text", F.lit(1), half))
    pairs = pairs.select("doc_id", n.cast("long").alias("n_chars"), "fingerprint", "next_fingerprint", edited.alias("edited"))
    pairs = pairs.select("*", fingerprint(F.col("edited")).alias("edited_fingerprint"))
    return pairs.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("fingerprint")).alias("fingerprint"),
        as_text(F.col("edited_fingerprint")).alias("edited_fingerprint"),
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every crawled URL with its host, path and rule, and whether it is let in."""
    return judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to bit-plane files and describe what the files hold."""
    path = run_folder(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), path, tokenizer_path("byte_bpe_50k.json"), END_ID)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 4096 tokens."""
    pieces = pack_documents(read_table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"), END_ID)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a third of the documents is held out from learning."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    trees = fit_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), trees).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, and the one of each group that is kept."""
    return near_duplicates(read_table(spark, folder, "documents"))


def duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """How many near copies every embedding has, and the one of each group that is kept."""
    return near_vectors(read_table(spark, folder, "embeddings"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The training shard of every document, equal texts together and all shards with equally many rows."""
    sharded = shard_documents(read_table(spark, folder, "documents"), SHARDS)
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def source_family(source: Column) -> Column:
    """The domain of a source: its name up to its first digit ("src12" belongs to "src1")."""
    return F.coalesce(F.nullif(F.regexp_extract(source, r"^\D*\d?", 0), F.lit("")), F.lit("none"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A training mix of half the corpus's size: domains and sources in equal parts, languages by target weight."""
    docs = read_table(spark, folder, "documents").withColumn("domain", source_family(F.col("source")))
    mixed = mix_sources(docs, ["domain", "lang", "source"], {"lang": LANGUAGE_WEIGHTS}, share=0.5, most_epochs=4)
    return mixed.select("doc_id", "domain", "lang", "source", "n_tokens", "epoch")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """What personal data every document holds: counts and a digest of the patterns' finds, and all spans."""
    docs = read_table(spark, folder, "documents")
    found = docs.select("doc_id", personal_spans(F.col("text"), fit_field(docs)).alias("spans"))
    by_pattern = F.filter("spans", lambda s: s["by_pattern"])

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.transform(by_pattern, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(by_pattern), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations(read_table(spark, folder, "documents"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents closest to each benchmark item by its terms, to find leaked test passages."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), "item_id")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens of every document, and how many of its characters fit in 4096 tokens, from stored counts of all prefixes."""
    docs = read_table(spark, folder, "documents")
    counted = written(prefix_counts(docs, tokenizer_path("piece_bpe_32k.model")), "prefix-counts")
    over = F.col("n_tokens") > TOKEN_LIMIT
    fitting = F.when(over, chars_within(F.col("counts"), TOKEN_LIMIT)).otherwise(F.size("counts"))
    return counted.select("doc_id", "n_bytes", "n_tokens", over.alias("over_limit"), fitting.cast("long").alias("fitting_chars"))
