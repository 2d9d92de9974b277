"""Code-to-label tables extracted from label description files, and decoding.

A label file holds blocks such as ``value i94cntyl`` followed by lines
``code = 'label'`` and ended by ``;``.  Extraction runs as Spark expressions
over one row per (file, block name), so files are processed in parallel and
no text passes through the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import strip_space

# Block names of the travel-record label files: countries, ports, arrival
# modes and states.
CODE_BLOCKS = ("i94cntyl", "i94prtl", "i94model", "i94addrl")

# Visa categories, which the label files do not carry.
VISA_CODES = (("1", "Business"), ("2", "Pleasure"), ("3", "Student"))
VISA_DOMAIN = "i94visa"


def code_tables(label_files: DataFrame, blocks: tuple[str, ...] = CODE_BLOCKS) -> DataFrame:
    """(file_name, domain, code, label) for every block of every file.

    Rules, in order: drop every tab; take the text from the block name's
    first occurrence up to the next ``;`` (even inside quotes); drop every
    single quote; split into lines and drop the first; keep lines with exactly
    one ``=``; strip both sides.  A repeated code keeps its last label.  A
    missing block name or terminator fails the job.
    """
    text = label_files.select("file_name", F.translate("content", "\t", "").alias("text"))
    per_block = text.withColumn("domain", F.explode(F.array(*[F.lit(b) for b in blocks])))
    start = F.expr("instr(text, domain)")
    with_start = per_block.withColumn(
        "start", F.when(start > 0, start).otherwise(F.raise_error(F.concat(
            F.lit("label block not found: "), F.col("domain"), F.lit(" in "), F.col("file_name")))))
    rest = F.expr("substr(text, start)")
    with_rest = with_start.withColumn("rest", rest)
    end = F.expr("instr(rest, ';')")
    with_end = with_rest.withColumn(
        "end", F.when(end > 0, end).otherwise(F.raise_error(F.concat(
            F.lit("label block has no ';' terminator: "), F.col("domain"), F.lit(" in "),
            F.col("file_name")))))
    block = F.translate(F.expr("substr(rest, 1, `end` - 1)"), "'", "")
    lines = with_end.select("file_name", "domain",
                            F.posexplode(F.split(block, "\n")).alias("pos", "line"))
    pairs = (lines.where(F.col("pos") > 0)
             .withColumn("parts", F.split("line", "=", -1))
             .where(F.size("parts") == 2)
             .select("file_name", "domain", "pos",
                     strip_space(F.col("parts")[0]).alias("code"),
                     strip_space(F.col("parts")[1]).alias("label")))
    return pairs.groupBy("file_name", "domain", "code").agg(
        F.max_by("label", "pos").alias("label"))


def inline_codes(spark: SparkSession, domain: str, pairs: tuple[tuple[str, str], ...]) -> DataFrame:
    """A literal code list in the code-table shape (domain, code, label)."""
    return spark.createDataFrame([(domain, c, lab) for c, lab in pairs],
                                 "domain string, code string, label string")


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows; a larger table is joined
    by shuffle instead.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def attach_label(df: DataFrame, codes: DataFrame, domain: str, key: Column,
                 out: str) -> DataFrame:
    """Left-join the label of ``key`` in ``domain``; a NULL or unknown code gives NULL."""
    lookup = codes.where(F.col("domain") == domain).select(
        F.col("code").alias(f"_code_{out}"), F.col("label").alias(out))
    keyed = df.withColumn(f"_key_{out}", key)
    return (keyed.join(lookup, keyed[f"_key_{out}"] == lookup[f"_code_{out}"], "left")
            .drop(f"_key_{out}", f"_code_{out}"))
