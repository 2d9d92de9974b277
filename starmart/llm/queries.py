"""Corpus jobs of ``(spark, data_root)`` over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.decontaminate import contaminated
from starmart.llm.exact_dedup import exact_duplicates
from starmart.llm.fuzzy_lines import drop_repeated_lines
from starmart.llm.language_id import fit_language_model, identify_language
from starmart.llm.near_dedup import near_duplicates
from starmart.llm.packing import pack_documents
from starmart.llm.simhash import simhash_duplicates
from starmart.llm.token_counts import prefix_tokens
from starmart.llm.token_files import read_token_set, write_token_set
from starmart.llm.tokens import tokenizer_file
from starmart.llm.warc import read_index, read_records, write_archives
from starmart.session import scratch_path
from starmart.sources.tables import read_table

#: Tokens in one training sequence.
SEQUENCE_TOKENS = 2048


def archive_pages(spark: SparkSession, data_root: str) -> DataFrame:
    """Archive every web page as a WARC record, then read all records back through the index."""
    path = scratch_path(spark, "web-archive")
    write_archives(read_table(spark, data_root, "pages"), path)
    return read_records(read_index(spark, path), path, with_payload=False).withColumnRenamed("id", "page_id")


def store_token_ids(spark: SparkSession, data_root: str) -> DataFrame:
    """Write the token ids of all documents to id files, then read them back and check-sum each document."""
    path = scratch_path(spark, "token-ids")
    write_token_set(read_table(spark, data_root, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return read_token_set(spark, path).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def exact_duplicate_documents(spark: SparkSession, data_root: str) -> DataFrame:
    """Which documents repeat another one's text but for white space, and which copy stays."""
    return exact_duplicates(read_table(spark, data_root, "documents"))


def near_duplicate_documents(spark: SparkSession, data_root: str) -> DataFrame:
    """Groups of documents that share at least three quarters of their five-word shingles."""
    return near_duplicates(read_table(spark, data_root, "documents"))


def documents_with_near_fingerprints(spark: SparkSession, data_root: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most four bits."""
    return simhash_duplicates(read_table(spark, data_root, "documents"))


def document_token_counts(spark: SparkSession, data_root: str) -> DataFrame:
    """Token count of every document and whether it exceeds 1,024 tokens."""
    return prefix_tokens(read_table(spark, data_root, "documents"), tokenizer_file("byte_bpe_50k.json"),
                         budget=1024, with_steps=False)


def document_languages(spark: SparkSession, data_root: str) -> DataFrame:
    """Predict every document's language with a model that a quarter of them had no part in."""
    docs = read_table(spark, data_root, "documents").select(
        "doc_id", "text", "lang", (F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2).alias("held_out"))
    model = fit_language_model(docs.where("not held_out"))
    return identify_language(docs.drop("lang"), model).drop("text")


def packed_documents(spark: SparkSession, data_root: str) -> DataFrame:
    """Pack the token ids of all documents into sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, data_root, "documents"), tokenizer_file("byte_bpe_50k.json"),
                          end_id=0, capacity=SEQUENCE_TOKENS)


def benchmark_copies(spark: SparkSession, data_root: str) -> DataFrame:
    """Documents that hold an exact or edited copy of a benchmark item."""
    return contaminated(read_table(spark, data_root, "documents"), read_table(spark, data_root, "benchmark"))


def documents_without_repeated_lines(spark: SparkSession, data_root: str) -> DataFrame:
    """All documents without the lines that nearly repeat an earlier line of the corpus."""
    return drop_repeated_lines(read_table(spark, data_root, "documents"))
