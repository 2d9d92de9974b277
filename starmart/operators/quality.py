"""Quality gates: constraint counts, non-empty checks, key audits, quarantine.

Each check is one aggregate per table (a single scan with partial
aggregation), returned as a small report DataFrame.  Only the gates that must
stop a load look at the report on the Spark driver, and it holds one row per rule
or per table, never per data row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.specs import TableSpec, longer_than, violation_columns

CONSTRAINT_SCHEMA = "table_name string, column_name string, rule string, violations bigint"
COUNT_SCHEMA = "table_name string, row_count bigint"


class LoadRejected(ValueError):
    """New rows break a NOT NULL or length rule; the target was left unchanged."""


class EmptyTable(ValueError):
    """A table that must hold rows is empty or could not be counted."""


def constraint_violations(spark: SparkSession,
                          tables: Sequence[tuple[TableSpec, DataFrame]]) -> DataFrame:
    """One row per (table, column, rule) with the number of offending rows."""
    parts: list[DataFrame] = []
    for spec, df in tables:
        rules = violation_columns(spec)
        if not rules:
            continue
        counts = df.agg(*[F.count_if(pred).alias(f"v{i}") for i, (_, _, pred) in enumerate(rules)])
        rows = F.explode(F.array(*[
            F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule"),
                     F.col(f"v{i}").alias("violations"))
            for i, (col, rule, _) in enumerate(rules)
        ])).alias("r")
        parts.append(counts.select(rows).select(
            F.lit(spec.name).alias("table_name"), "r.column_name", "r.rule",
            F.col("r.violations").cast("bigint").alias("violations")))
    if not parts:
        return spark.createDataFrame([], CONSTRAINT_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def row_counts(spark: SparkSession, tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """(table_name, row_count) for each named DataFrame, in list order."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), F.lit(i).alias("_order"), "row_count")
        for i, (name, df) in enumerate(tables)
    ]
    if not parts:
        return spark.createDataFrame([], COUNT_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("_order").drop("_order")


def require_rows(spark: SparkSession, tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Count each table and fail at the first one, in list order, with no rows.

    All tables are counted in one job; only if that job fails are they
    counted one by one, to name the first table that cannot be counted.
    Returns the counts as a DataFrame built from the checked figures.
    """
    if not tables:
        return spark.createDataFrame([], COUNT_SCHEMA)
    try:
        counts = [(r.table_name, r.row_count) for r in row_counts(spark, tables).collect()]
    except Exception:
        counts = []
        for name, df in tables:
            try:
                counts.append((name, df.agg(F.count(F.lit(1))).first()[0]))
            except Exception as exc:
                raise EmptyTable(f"data quality check failed: {name} could not be counted") from exc
    for name, n in counts:
        if not n:
            raise EmptyTable(f"data quality check failed: {name} returned no rows")
    return spark.createDataFrame([(name, int(n)) for name, n in counts], COUNT_SCHEMA)


def _key_text(col: F.Column, dtype: T.DataType) -> F.Column:
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return F.date_format(col, "yyyy-MM-dd HH:mm:ss") if isinstance(dtype, T.TimestampType) \
            else col.cast("string")
    return col.cast("string")


def key_audit(spark: SparkSession, tables: Sequence[tuple[TableSpec, DataFrame]]) -> DataFrame:
    """Key values occurring in more than one row, per table.  NULL keys are skipped."""
    parts: list[DataFrame] = []
    for spec, df in tables:
        if len(spec.key) != 1:
            continue
        key = spec.key[0]
        dtype = df.schema[key].dataType
        parts.append(
            df.where(F.col(key).isNotNull())
            .groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
            .where("occurrences > 1")
            .select(F.lit(spec.name).alias("table_name"),
                    _key_text(F.col(key), dtype).alias("key_value"),
                    F.col("occurrences").cast("bigint")))
    if not parts:
        return spark.createDataFrame([], "table_name string, key_value string, occurrences bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Rules a raw log row must satisfy before staging, checked in this order.
QUARANTINE_REASONS = ("bad_userid", "null_page", "page_case", "play_without_user", "too_long")


def quarantine_reason(log: DataFrame, max_length: int = 256) -> F.Column:
    """The first log rule a raw row breaks, or NULL when it breaks none."""
    from starmart.functions.text import is_ascii_digits, strip_space

    uid = strip_space("userid")
    no_user = F.col("userid").isNull() | (uid == "")
    # All-digit ids, nearly every row, skip the white-space regular expression.
    bad_userid = F.when(is_ascii_digits("userid"), F.lit(False)).otherwise(
        ~no_user & ~uid.rlike("^[0-9]+$"))
    no_user = F.when(is_ascii_digits("userid"), F.lit(False)).otherwise(no_user)
    page = F.col("page")
    too_long = F.lit(False)
    for f in log.schema.fields:
        if isinstance(f.dataType, T.StringType):
            too_long = too_long | F.coalesce(longer_than(F.col(f.name), max_length), F.lit(False))
    return (
        F.when(bad_userid, "bad_userid")
        .when(page.isNull(), "null_page")
        .when((F.lower(page) == "nextsong") & (page != "NextSong"), "page_case")
        .when((page == "NextSong") & (no_user | F.col("sessionid").isNull()), "play_without_user")
        .when(too_long, "too_long")
    )


def split_quarantine(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, offending rows with a ``reason`` column)."""
    tagged = log.withColumn("reason", quarantine_reason(log))
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())
