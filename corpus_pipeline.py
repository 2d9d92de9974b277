"""Cleaning a text corpus for language-model training, stage by stage.

Each stage takes the documents its predecessor kept and returns those that
stay, with the columns of the ``documents`` table; the last one returns them
packed into training sequences.  Every stage's result is stored before the next
one reads it, so executors lost later cost no repeated stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.decontaminate import contaminated
from starmart.llm.exact_dedup import exact_duplicates
from starmart.llm.language_id import UNKNOWN, fit_language_model, identify_language
from starmart.llm.near_dedup import near_duplicates
from starmart.llm.packing import pack_documents
from starmart.llm.shared import materialise, rows_without_keys, split_by_keys
from starmart.llm.tokens import tokenizer_file
from starmart.sources.tables import read_table

SEQUENCE_TOKENS = 2048


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be recognised: those without text or letters.

    If no document names its language, there is none to recognise and every text with letters stays.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    own = {name: f"{name} of the documents" for name in docs.columns if name != "text"}
    named = identify_language(docs.withColumnsRenamed(own), model).where(F.col("lang_pred") != UNKNOWN)
    return named.select(*[F.col(f"`{own.get(name, name)}`").alias(name) for name in docs.columns])


#: The added column that tells rows apart; documents may have a ``row_key`` of their own.
ROW_KEY = "row_key of the pipeline"


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add ``ROW_KEY``, which tells rows apart by id and text; rows without an id come last."""
    return docs.withColumn(ROW_KEY, F.struct(
        F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", F.lit(0)).alias("id"),
        F.coalesce(F.unhex(F.md5("text")), F.lit(b"")).alias("digest")))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with the same text but for white space, keep one; of repeated rows too."""
    keyed = with_row_key(docs)
    groups = materialise(exact_duplicates(keyed, ROW_KEY).where("group_size > 1").select(ROW_KEY, "kept"), "copies")
    maybe, alone = split_by_keys(keyed, groups.select(ROW_KEY), ROW_KEY)
    others = maybe.join(groups.select(ROW_KEY).distinct(), ROW_KEY, "left_anti").select(alone.columns)
    first = maybe.join(groups.where("kept").select(ROW_KEY).distinct(), ROW_KEY, "left_semi")
    return alone.union(others).union(first.dropDuplicates([ROW_KEY]).select(alone.columns)).select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicate documents, keep one."""
    keyed = with_row_key(docs)
    groups = near_duplicates(keyed, ROW_KEY).where("not kept").select(ROW_KEY).distinct()
    return rows_without_keys(keyed, materialise(groups, "near-copies"), ROW_KEY).select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a copy of a benchmark item."""
    keyed = with_row_key(docs)
    found = contaminated(keyed, read_table(spark, sf_dir, "benchmark"), ROW_KEY)
    found = materialise(found.select(ROW_KEY).distinct(), "contaminated")
    return rows_without_keys(keyed, found, ROW_KEY).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents' token ids into sequences of 2,048 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0, capacity=SEQUENCE_TOKENS,
                          with_ids=True)


STAGES = [
    ("language", known_language),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("benchmark copies", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
