"""Delimited text readers.

Every reader is ``spark.read.csv`` with explicit options, so files are split
and parsed in parallel by Spark.  ``read_skipping_lines`` handles files that
open with several non-data lines, which the CSV reader cannot skip by count.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_csv_raw(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """No header, no schema: every field as text in columns ``_c0``, ``_c1``, ..."""
    return spark.read.csv(path, sep=sep, header=False, inferSchema=False, escape='"')


def read_csv_header(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Column names from the first line, every field as text."""
    return spark.read.csv(path, sep=sep, header=True, inferSchema=False, escape='"')


def read_csv_infer(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Header plus type inference (one extra pass over the data to infer types)."""
    return spark.read.csv(path, sep=sep, header=True, inferSchema=True, escape='"')


def read_csv_delimited(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """A header and a non-comma separator, every field as text."""
    return spark.read.csv(path, sep=sep, header=True, inferSchema=False, escape='"')


def read_csv_schema(spark: SparkSession, path: str, schema: T.StructType | str,
                    sep: str = ",", header: bool = True) -> DataFrame:
    """Read under a declared schema: no inference pass, types fixed up front."""
    return spark.read.schema(schema).csv(path, sep=sep, header=header, escape='"')


def _drop_leading_lines(skip: int):
    """Per task, drop each file's first ``skip`` lines.

    A text scan yields a file's lines in order within the split that starts
    at offset 0, and a file's opening lines always fall in that split.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[str, int] = {}
        for pdf in batches:
            keep = []
            for path in pdf["file_path"]:
                n = seen.get(path, 0)
                seen[path] = n + 1
                keep.append(n >= skip)
            yield pdf.loc[keep, ["value"]]
    return run


def read_skipping_lines(spark: SparkSession, path: str, columns: Sequence[str], skip: int,
                        sep: str = ",") -> DataFrame:
    """Delimited files that each open with ``skip`` non-data lines.

    Lines are read in parallel splits; only the split at the start of each
    file drops lines, so one large file and many small files both scale.
    Fields bind to ``columns`` by position as text; empty fields are NULL.
    With at most one leading line the CSV reader itself skips it.
    """
    if skip <= 1:
        raw = spark.read.csv(path, sep=sep, header=skip == 1, inferSchema=False, escape='"',
                             enforceSchema=True, schema=", ".join(f"`{c}` string" for c in columns))
        return raw.select([F.when(F.col(f"`{c}`") != "", F.col(f"`{c}`")).alias(c) for c in columns])
    lines = spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"))
    # Only splits at the start of a file hold leading lines; the others stay in the JVM.
    opening = lines.where("block_start = 0").mapInPandas(_drop_leading_lines(skip), "value string")
    lines = opening.union(lines.where("block_start > 0").select("value"))
    ddl = ", ".join(f"`{c}` string" for c in columns)
    parsed = lines.select(F.from_csv("value", ddl, {"sep": sep, "escape": '"'}).alias("r")).select("r.*")
    return parsed.select([F.when(F.col(f"`{c}`") != "", F.col(f"`{c}`")).alias(c) for c in columns])
