"""JSON staging: map record keys to declared columns, by name or by JSON paths.

Records are read as text first and typed afterwards, so a numeric field
written as a string (``"39"``) or left empty does not silently turn the
whole field NULL, and key case differences do not lose columns.  A record that
is not valid JSON fails the read; none is skipped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.sources.paths import normalise_uri, render_template


def _typed(text: Column, dtype: T.DataType) -> Column:
    """Text to ``dtype``; empty text is NULL for every non-text type."""
    if isinstance(dtype, T.StringType):
        return text
    return F.when(text != "", text).cast(dtype)


def fields_by_name(fields: str, schema: T.StructType, case_insensitive: bool = True) -> list[Column]:
    """The schema's columns from a text map: each takes the value of the key equal to its name."""
    cols = []
    for f in schema.fields:
        if case_insensitive:
            lowered = f.name.lower()
            matches = F.map_values(F.map_filter(fields, lambda k, v: F.lower(k) == F.lit(lowered)))
            text = F.get(matches, 0)
        else:
            text = F.col(fields)[f.name]
        cols.append(_typed(text, f.dataType).alias(f.name))
    return cols


def read_json_by_name(spark: SparkSession, path: str, schema: T.StructType,
                      case_insensitive: bool = True, recursive: bool = False) -> DataFrame:
    """JSON lines whose keys match the schema's column names ('auto' mapping).

    Each record is parsed to a text map; a column takes the value of the key
    equal to its name (ignoring case when asked).  Missing keys give NULL.
    """
    reader = spark.read
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    m = F.from_json("value", "map<string,string>", {"mode": "FAILFAST"})
    records = reader.text(normalise_uri(path)).where(F.trim("value") != "").select(m.alias("m"))
    return records.select(fields_by_name("m", schema, case_insensitive))


def read_json_by_paths(spark: SparkSession, path: str, schema: T.StructType,
                       json_paths: Sequence[str]) -> DataFrame:
    """JSON records bound to columns through one JSON path per column, in order."""
    if len(json_paths) != len(schema.fields):
        raise ValueError(f"{len(json_paths)} JSON paths for {len(schema.fields)} columns")
    records = spark.read.option("mode", "FAILFAST").option("singleVariantColumn", "v").json(normalise_uri(path))
    return records.select([
        _typed(F.variant_get("v", p, "string"), f.dataType).alias(f.name)
        for p, f in zip(json_paths, schema.fields)
    ])


def read_json_paths_file(spark: SparkSession, path: str) -> list[str]:
    """The path list of a JSON paths file ``{"jsonpaths": [...]}`` (one small file)."""
    doc = spark.read.option("multiLine", "true").json(normalise_uri(path))
    return list(doc.select("jsonpaths").first()[0])


def read_day_slice(spark: SparkSession, base: str, template: str, run_date: dt.date,
                   schema: T.StructType, date_column: str = "log_date") -> DataFrame:
    """Read only the folder a run date selects through ``template``.

    The rendered folder is the only path listed, so other days' files are
    never opened; the run date becomes ``date_column``.
    """
    folder = f"{base.rstrip('/')}/{render_template(template, run_date)}"
    df = spark.read.schema(schema).option("mode", "FAILFAST").json(normalise_uri(folder))
    return df.withColumn(date_column, F.lit(run_date).cast("date"))
