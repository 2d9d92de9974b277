"""Raw input tables stored as Parquet, one folder or file per table under a root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The raw inputs of the three workloads.
RAW_TABLES = (
    "log_events", "song_catalog", "payment", "immigration", "airport_codes",
    "city_temperatures", "city_demographics", "label_files",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))
