"""Whole-file text: one row per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_whole_text(spark: SparkSession, path: str, drop_chars: str = "\t") -> DataFrame:
    """(file_name, content) per file, with every character of ``drop_chars`` removed.

    Each file is read whole in its own task; line ends are kept.
    """
    df = spark.read.text(path, wholetext=True)
    return df.select(F.col("_metadata.file_name").alias("file_name"),
                     F.translate("value", drop_chars, "").alias("content"))
