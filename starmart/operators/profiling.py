"""Dataset profiling: missing values, cardinality, duplicates, completeness, schema.

A profile is computed in few scans: missing values and whole-row figures of
every column come from one aggregate, exact distinct values per column from
one narrow unpivot-and-deduplicate pass, and approximate ones from fixed-size
sketches.  Results are small DataFrames with one row per column or per table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.missing import any_missing, is_missing, present_value


def sql_type_name(dtype: T.DataType) -> str:
    """Upper-case SQL name of a type: STRING, INT, BIGINT, DOUBLE, DATE, ..."""
    return dtype.simpleString().upper()


def schema_rows(df: DataFrame) -> list[tuple[int, str, str]]:
    """(position from 1, column name, SQL type) for each column, from metadata only."""
    return [(i + 1, f.name, sql_type_name(f.dataType)) for i, f in enumerate(df.schema.fields)]


def schema_report(spark: SparkSession, tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """One row per column of each table: table_name, position, column_name, data_type."""
    rows = [(name, pos, col, typ) for name, df in tables for pos, col, typ in schema_rows(df)]
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string")


def _unpivot(wide: DataFrame, names: list[str], metrics: list[str]) -> DataFrame:
    """Turn one wide row of ``<metric>_<i>`` columns into one row per column name."""
    rows = F.explode(F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.lit(i + 1).alias("position"),
                 *[F.col(f"{m}_{i}").alias(m) for m in metrics])
        for i, name in enumerate(names)
    ])).alias("r")
    return wide.select(rows).select("r.*")


def approx_distinct(value: F.Column, dtype: T.DataType, lg_k: int = 14) -> F.Column:
    """HyperLogLog estimate of distinct values, from a DataSketches HLL sketch.

    The sketch is a fixed-size object (2^lg_k buckets; lg_k 14 gives about
    0.8% standard error), mergeable across partitions and days.  Values the
    sketch cannot take directly are hashed as text; -0.0 counts as 0.0.
    """
    if isinstance(dtype, (T.IntegerType, T.LongType, T.StringType, T.BinaryType)):
        v = value
    elif isinstance(dtype, (T.DoubleType, T.FloatType)):
        v = F.when(value == 0, F.lit(0.0)).otherwise(value).cast("string")
    else:
        v = value.cast("string")
    return F.hll_sketch_estimate(F.hll_sketch_agg(v, lg_k))


def _value_text(name: str, dtype: T.DataType) -> F.Column:
    """A non-missing value as text that is equal exactly when the values are equal."""
    v = present_value(name, dtype)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        v = F.when(v == 0, F.lit(0.0)).otherwise(v)
    return v.cast("string")


def distinct_counts(df: DataFrame) -> DataFrame:
    """Exact distinct non-missing values per column: (position, column_name, cardinality).

    The table is unpivoted into narrow (column, value) rows, deduplicated
    with partial aggregation and counted per column, so the shuffle carries
    two short fields per distinct value instead of one wide row per column.
    """
    spark = df.sparkSession
    texts = df.select([_value_text(f.name, f.dataType).alias(f.name) for f in df.schema.fields])
    values = texts.unpivot([], df.columns, "column_name", "value")
    counts = (values.where(F.col("value").isNotNull()).distinct()
              .groupBy("column_name").agg(F.count(F.lit(1)).alias("cardinality")))
    columns = spark.createDataFrame([(i + 1, c) for i, c in enumerate(df.columns)],
                                    "position int, column_name string")
    return (columns.join(counts, "column_name", "left")
            .select("position", "column_name",
                    F.coalesce("cardinality", F.lit(0)).cast("bigint").alias("cardinality")))


def _missing_aggregates(df: DataFrame) -> list:
    return [F.count_if(is_missing(f.name, f.dataType)).cast("bigint").alias(f"missing_{i}")
            for i, f in enumerate(df.schema.fields)]


def missing_counts(df: DataFrame) -> DataFrame:
    """Per column: position and the number of missing values, from one scan."""
    return _unpivot(df.agg(*_missing_aggregates(df)), df.columns, ["missing"])


def column_profile(df: DataFrame, approximate: bool = False, lg_k: int = 14) -> DataFrame:
    """Per column: position, missing count and distinct non-missing count.

    Missing means NULL, or NaN in floating columns.  Exact distinct counts
    come from ``distinct_counts``; with ``approximate`` they are HLL sketch
    estimates kept in one fixed-size sketch per column during the same scan
    that counts missing values.
    """
    if approximate:
        aggs = _missing_aggregates(df) + [
            approx_distinct(present_value(f.name, f.dataType), f.dataType, lg_k)
            .cast("bigint").alias(f"cardinality_{i}") for i, f in enumerate(df.schema.fields)]
        return _unpivot(df.agg(*aggs), df.columns, ["missing", "cardinality"])
    return (missing_counts(df).join(distinct_counts(df).drop("position"), "column_name")
            .select("column_name", "position", "missing", "cardinality"))


def profile_table(df: DataFrame) -> DataFrame:
    """Full profile: per column its position, type, missing and cardinality, with
    the table's rows, distinct rows and complete rows repeated on every row.

    Missing values, rows and complete rows come from one scan; distinct
    values per column from ``distinct_counts``; the distinct-row count is one
    more aggregate, run as a scalar subquery.
    """
    types = [sql_type_name(f.dataType) for f in df.schema.fields]
    distinct_rows = df.distinct().select(F.count(F.lit(1))).scalar()
    wide = df.agg(*_missing_aggregates(df),
                  F.count(F.lit(1)).cast("bigint").alias("rows"),
                  F.count_if(~any_missing(df)).cast("bigint").alias("complete_rows"))
    rows = F.explode(F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.lit(types[i]).alias("data_type"),
                 F.col(f"missing_{i}").alias("missing"))
        for i, name in enumerate(df.columns)
    ])).alias("r")
    per_column = wide.select(rows, "rows", distinct_rows.cast("bigint").alias("distinct_rows"),
                             "complete_rows").select("r.*", "rows", "distinct_rows",
                                                     "complete_rows")
    return per_column.join(distinct_counts(df), "column_name").select(
        "column_name", "position", "data_type", "missing", "cardinality",
        "rows", "distinct_rows", "complete_rows")


def column_cardinality(df: DataFrame, column: str) -> DataFrame:
    """One row: distinct non-missing values of one column."""
    f = df.schema[column]
    return df.agg(F.count_distinct(present_value(f.name, f.dataType)).cast("bigint")
                  .alias("cardinality"))


def drop_nulls(df: DataFrame) -> DataFrame:
    """Rows with a value (not NULL, not NaN) in every column; empty text is a value."""
    return df.where(~any_missing(df))


def duplicate_check(spark: SparkSession, tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Per table: rows, distinct whole rows, and whether no row repeats."""
    parts = []
    for name, df in tables:
        copies = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_copies"))
        parts.append(copies.agg(F.lit(name).alias("table_name"),
                                F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("rows"),
                                F.count(F.lit(1)).cast("bigint").alias("distinct_rows")))
    return _union(spark, parts, "table_name string, rows bigint, distinct_rows bigint").select(
        "table_name", "rows", "distinct_rows",
        (F.col("rows") == F.col("distinct_rows")).alias("no_duplicates"))


def completeness_check(spark: SparkSession, tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Per table: rows, rows with no missing value, and whether all are complete."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(~any_missing(df)).alias("complete_rows"))
        .select(F.lit(name).alias("table_name"), "rows", "complete_rows")
        for name, df in tables
    ]
    return _union(spark, parts, "table_name string, rows bigint, complete_rows bigint").select(
        "table_name", "rows", "complete_rows",
        (F.col("rows") == F.col("complete_rows")).alias("complete"))


def preview(df: DataFrame, order_by: str, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest ``order_by`` values (a per-partition top-n)."""
    return df.orderBy(F.col(order_by).asc()).limit(n)


def _union(spark: SparkSession, parts: list[DataFrame], empty_schema: str) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], empty_schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
