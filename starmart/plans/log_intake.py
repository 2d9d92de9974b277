"""Staging log files as they are: damaged lines set aside, unknown keys reported.

Every line is read and parsed once.  Sound records replace ``staging_events``,
damaged lines replace ``damaged_log_lines``, and both appear together.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.loaders import Warehouse
from starmart.operators.staging import event_columns
from starmart.plans.star_load import RAW_LOG_SCHEMA
from starmart.sources.json import fields_by_name
from starmart.sources.paths import DAY_FOLDERS, day_of_file, normalise_uri
from starmart.specs import STAGING_EVENTS, ColumnSpec, TableSpec

DAMAGED_LINES = TableSpec("damaged_log_lines", (ColumnSpec("log_date", T.DateType()), ColumnSpec("line", T.StringType())))


@dataclass(frozen=True)
class Intake:
    """What one run read: ``days`` counts lines, ``unknown_keys`` the records that use a key no column takes."""

    days: DataFrame
    unknown_keys: DataFrame


def stage_log_lines(wh: Warehouse, landing: str) -> Intake:
    """Stage all log files under ``landing``; neither damaged lines nor unknown keys stop the load.

    A line that is not one JSON object is damaged: none of its fields is staged
    and its whole text is kept with its log date.  Keys match columns whatever
    their letter case.  Lines of white space alone are no records.
    """
    lines = wh.spark.read.text(f"{normalise_uri(landing).rstrip('/')}/{DAY_FOLDERS}").where(F.trim("value") != "")
    records = lines.select(day_of_file().alias("log_date"), "value", F.from_json("value", "map<string,string>").alias("m"))
    sound, known = F.col("m").isNotNull(), [name.lower() for name in STAGING_EVENTS.names]
    fields = records.select(
        "log_date", F.when(~sound, F.col("value")).alias("line"),
        F.when(sound, STAGING_EVENTS.name).otherwise(DAMAGED_LINES.name).alias("table_name"),
        F.array_distinct(F.filter(F.map_keys("m"), lambda key: ~F.lower(key).isin(known))).alias("unknown"),
        *fields_by_name("m", RAW_LOG_SCHEMA))
    wh.create(STAGING_EVENTS, DAMAGED_LINES)
    versions, read = wh.prepare_split(
        fields.select("log_date", "line", "table_name", "unknown", *event_columns(fields)), STAGING_EVENTS, DAMAGED_LINES)
    wh.publish(replacing=versions)
    staged = F.col("table_name") == STAGING_EVENTS.name
    return Intake(
        read.groupBy("log_date").agg(F.count(F.lit(1)).alias("lines"), F.count_if(staged).alias("staged"),
                                     F.count_if(~staged).alias("set_aside")),
        read.select("log_date", F.explode("unknown").alias("json_key")).groupBy("log_date", "json_key").agg(
            F.count(F.lit(1)).alias("records")))
