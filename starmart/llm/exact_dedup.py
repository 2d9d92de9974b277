"""Exact duplicates by a tree merge of sorted digest runs.

Every task writes the digests of its documents as one sorted run.  The runs
then merge in rounds: in each round ``FAN_IN`` neighbouring runs become one,
and of every digest only the best row and the count survive, so a text copied
into a third of the corpus is reduced on every level and never gathers in one
task.  DataFrame expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.shared import materialise
from starmart.operators.skew import join_groups

FAN_IN = 8
WHITE_SPACE = " \t\n\x0b\f\r"


def without_white_space(text: Column) -> Column:
    """``text`` with every ASCII white-space character deleted; NULL counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for char in WHITE_SPACE:
        text = F.replace(text, F.lit(char), F.lit(""))
    return text


def digest_runs(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per document: id, digest and length of the normalised text, code points, run.

    ``run`` numbers the task that wrote the row; within a run rows are sorted by digest.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    normal = docs.select(F.col(id_col).alias("id"), F.char_length(text).alias("chars"),
                         without_white_space(F.col(text_col)).alias("normal"))
    keyed = normal.select("id", "chars", F.unhex(F.sha2("normal", 256)).alias("digest"),
                          F.octet_length("normal").alias("bytes"),
                          F.spark_partition_id().alias("run"))
    return materialise(keyed.sortWithinPartitions("digest", "bytes"), "digest-runs")


def merge_runs(runs: DataFrame) -> DataFrame:
    """Merge all runs into one row per text: ``keep`` (the id that stays) and ``copies``.

    The digest is verified by the text's length on every level.
    """
    best = F.struct((-F.col("chars")).alias("order"), F.col("id").isNull().alias("no_id"),
                    F.col("id").alias("id"))
    merged = runs.select("digest", "bytes", "run", best.alias("best"), F.lit(1).cast("long").alias("copies"))
    last_run = runs.agg(F.max("run")).first()[0] or 0
    while True:
        last_run //= FAN_IN
        merged = (merged.withColumn("run", (F.col("run") / FAN_IN).cast("int"))
                  .groupBy("digest", "bytes", "run")
                  .agg(F.min("best").alias("best"), F.sum("copies").alias("copies")))
        if last_run == 0:
            return merged.select("digest", "bytes", F.col("best.id").alias("keep"), "copies")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose texts are identical once ASCII white space is deleted.

    Of equal texts the one with the most code points stays, then the smallest
    id.  Returns one row per input row: the id, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256`` of the normalised text.  NULL and blank texts
    are one group of empty texts.  Rows repeating an id are counted as often as
    they come and share one ``kept`` value; a row without an id stays only if
    its whole group has none.  Other columns are ignored; no rows give no rows.
    """
    runs = digest_runs(docs, id_col, text_col)
    groups = merge_runs(runs)
    repeated = groups.where("copies > 1")
    joined = join_groups(runs, repeated, ["digest", "bytes"])
    alone = F.col("copies").isNull()
    keep = F.when(alone, F.col("id")).otherwise(F.col("keep"))
    return joined.select(
        F.col("id").alias(id_col), keep.alias("keep_id"),
        F.coalesce("copies", F.lit(1).cast("long")).alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
