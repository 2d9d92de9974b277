"""Dataset exploration jobs: profiles, checks and the travel-record reports.

Profiles answer the questions asked of a new dataset (how many rows, are
there repeats or gaps, how many distinct values per column) in one or two
scans per table.  The travel-record jobs decode arrival codes through the
label files and relate arrivals to city figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import codes, immigration, profiling, travel_reports
from starmart.sources.csv import read_csv_infer
from starmart.sources.tables import RAW_TABLES, read_table

# The label file whose code tables decode the arrival records.
PRIMARY_LABEL_FILE = "labels_release_1.sas"


def explore_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file with its header (types inferred) and profile every column."""
    return profiling.profile_table(read_csv_infer(spark, path))


def _raw(spark: SparkSession, root: str) -> list[tuple[str, DataFrame]]:
    return [(name, read_table(spark, root, name)) for name in RAW_TABLES]


def duplicate_check_job(spark: SparkSession, root: str) -> DataFrame:
    """Per raw table: rows, distinct rows and whether any row repeats."""
    return profiling.duplicate_check(spark, _raw(spark, root))


def completeness_check_job(spark: SparkSession, root: str) -> DataFrame:
    """Per raw table: rows, complete rows and whether every row is complete."""
    return profiling.completeness_check(spark, _raw(spark, root))


def schema_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Column names and types of every raw table."""
    return profiling.schema_report(spark, _raw(spark, root))


def column_cardinality_job(spark: SparkSession, root: str) -> DataFrame:
    """Number of distinct airport types."""
    return profiling.column_cardinality(read_table(spark, root, "airport_codes"), "type")


def table_cardinality_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-missing values of every arrival-record column."""
    return profiling.distinct_counts(read_table(spark, root, "immigration")).select(
        "column_name", "cardinality")


def approx_table_cardinality_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct values of every arrival-record column."""
    return profiling.column_profile(read_table(spark, root, "immigration"),
                                    approximate=True).select("column_name", "cardinality")


def null_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per arrival-record column."""
    return profiling.missing_counts(read_table(spark, root, "immigration")).select(
        "column_name", "missing")


def drop_nulls_job(spark: SparkSession, root: str) -> DataFrame:
    """Airports with a value in every column."""
    return profiling.drop_nulls(read_table(spark, root, "airport_codes"))


def preview_job(spark: SparkSession, root: str) -> DataFrame:
    """The five airports with the smallest ident."""
    return profiling.preview(read_table(spark, root, "airport_codes"), "ident", 5)


def code_tables_job(spark: SparkSession, root: str) -> DataFrame:
    """Code-to-label tables of every label file and block."""
    return codes.code_tables(read_table(spark, root, "label_files"))


def _lookup(spark: SparkSession, root: str) -> DataFrame:
    extracted = codes.code_tables(read_table(spark, root, "label_files"))
    return immigration.lookup_codes(spark, extracted, PRIMARY_LABEL_FILE)


def decode_immigration_job(spark: SparkSession, root: str) -> DataFrame:
    """Arrival records with the labels of their coded columns."""
    return immigration.decode_arrivals(read_table(spark, root, "immigration"),
                                       _lookup(spark, root))


def immigration_fact_job(spark: SparkSession, root: str) -> DataFrame:
    """Typed arrivals fact with real dates and integer codes."""
    return immigration.arrivals_fact(read_table(spark, root, "immigration"))


def immigration_arrivals_by_port_month_job(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per port and month, with the port's label."""
    return immigration.arrivals_by_port_month(read_table(spark, root, "immigration"),
                                              _lookup(spark, root))


def immigration_stay_length_job(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals, departures and stay length per visa category."""
    return immigration.stay_length(read_table(spark, root, "immigration"))


def city_demographics_wide_job(spark: SparkSession, root: str) -> DataFrame:
    """One row per city with a column per race count."""
    return immigration.city_demographics_wide(read_table(spark, root, "city_demographics"))


def arrivals_vs_demographics_job(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per port next to the population of the port's city."""
    return immigration.arrivals_vs_demographics(
        read_table(spark, root, "immigration"), _lookup(spark, root),
        read_table(spark, root, "city_demographics"))


def temperature_by_country_year_job(spark: SparkSession, root: str) -> DataFrame:
    """Yearly mean temperature per country."""
    return immigration.temperature_by_country_year(read_table(spark, root, "city_temperatures"))


def overstays_by_country_job(spark: SparkSession, root: str) -> DataFrame:
    """Visitors who left after their permitted stay, per country of citizenship."""
    return travel_reports.overstays(read_table(spark, root, "immigration"), _lookup(spark, root))


def state_travel_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals, airports and population per state."""
    return travel_reports.state_profile(
        _lookup(spark, root), read_table(spark, root, "immigration"),
        read_table(spark, root, "airport_codes"), read_table(spark, root, "city_demographics"))


def city_warming_trend_job(spark: SparkSession, root: str) -> DataFrame:
    """Degrees per decade by which each city warms."""
    return travel_reports.warming_trend(read_table(spark, root, "city_temperatures"))
