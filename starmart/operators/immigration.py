"""Travel records: a typed arrivals fact, decoded labels and reports.

Arrival files carry codes as doubles (``101.0``) and dates as day counts or
text.  Lookups against the code tables are left joins with a broadcast of the
code table once its size is checked; a hot port of entry then costs nothing
extra, since the large side is never shuffled by the code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import epoch_days_to_date, numeric_code_text
from starmart.functions.text import strip_space
from starmart.session import checkpoint_root
from starmart.operators.codes import (
    VISA_CODES,
    VISA_DOMAIN,
    attach_label,
    bounded_broadcast,
    inline_codes,
)

# About 10 MB of (domain, code, label) rows, the size Spark broadcasts by default.
CODE_TABLE_MAX_ROWS = 200_000


def arrivals_fact(immigration: DataFrame) -> DataFrame:
    """Arrival records with real dates and integer codes; NULL stays NULL."""
    return immigration.select(
        F.col("cicid").cast("bigint").alias("cicid"),
        epoch_days_to_date("arrdate").alias("arrival_date"),
        epoch_days_to_date("depdate").alias("departure_date"),
        F.col("i94cit").cast("int").alias("citizenship_code"),
        F.col("i94res").cast("int").alias("residence_code"),
        F.col("i94port").alias("port_code"),
        F.col("i94mode").cast("int").alias("mode_code"),
        F.col("i94addr").alias("state_code"),
        F.col("i94visa").cast("int").alias("visa_code"),
        F.col("i94bir").cast("int").alias("age"),
        "gender", "airline", "visatype",
        F.try_to_date("dtadfile", "yyyyMMdd").alias("file_date"),
        F.try_to_date("dtaddto", "MMddyyyy").alias("admitted_until"))


def lookup_codes(spark: SparkSession, codes: DataFrame, file_name: str) -> DataFrame:
    """One file's code tables plus the visa categories, as (domain, code, label).

    The table is checkpointed once (it is small and read by every lookup)
    and marked for broadcast when its size is within the bound.
    """
    checkpoint_root(spark)
    from_file = codes.where(F.col("file_name") == file_name).select("domain", "code", "label")
    table = from_file.unionByName(inline_codes(spark, VISA_DOMAIN, VISA_CODES)).checkpoint()
    return bounded_broadcast(table, CODE_TABLE_MAX_ROWS)


def decode_arrivals(immigration: DataFrame, lookup: DataFrame) -> DataFrame:
    """One row per arrival with the labels of its coded columns."""
    df = immigration.select("cicid", "i94cit", "i94res", "i94port", "i94mode", "i94addr",
                            "i94visa")
    for out, domain, key in (
        ("citizenship", "i94cntyl", numeric_code_text("i94cit")),
        ("residence", "i94cntyl", numeric_code_text("i94res")),
        ("port", "i94prtl", F.col("i94port")),
        ("mode", "i94model", numeric_code_text("i94mode")),
        ("state", "i94addrl", F.col("i94addr")),
        ("visa", VISA_DOMAIN, numeric_code_text("i94visa")),
    ):
        df = attach_label(df, lookup, domain, key, out)
    return df.select(F.col("cicid").cast("bigint").alias("cicid"), "citizenship", "residence",
                     "port", "mode", "state", "visa")


def arrivals_by_port_month(immigration: DataFrame, lookup: DataFrame) -> DataFrame:
    """Arrivals per (port, arrival month 'yyyy-MM') with the port's label.

    Counting happens before the label lookup, so the join sees one row per
    port and month.
    """
    counts = (immigration
              .groupBy(F.col("i94port").alias("port_code"),
                       F.date_format(epoch_days_to_date("arrdate"), "yyyy-MM").alias("arrival_month"))
              .agg(F.count(F.lit(1)).alias("arrivals")))
    labelled = attach_label(counts, lookup, "i94prtl", F.col("port_code"), "port_label")
    return labelled.select("port_code", "arrival_month", "port_label", "arrivals")


def visa_label(code: F.Column) -> F.Column:
    """Visa category of a numeric code; other values and NULL give NULL."""
    out = None
    for c, label in VISA_CODES:
        cond = code == F.lit(float(c))
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out


def stay_length(immigration: DataFrame) -> DataFrame:
    """Per visa category: arrivals, recorded departures, mean and longest stay in days."""
    stay = F.col("depdate") - F.col("arrdate")
    valid = F.col("depdate").isNotNull() & (F.col("depdate") >= F.col("arrdate"))
    return (immigration.withColumn("visa", visa_label(F.col("i94visa")))
            .withColumn("stay", F.when(valid, stay))
            .groupBy("visa").agg(
                F.count(F.lit(1)).alias("arrivals"),
                F.count("stay").alias("with_departure"),
                F.avg("stay").alias("avg_stay_days"),
                F.max("stay").cast("bigint").alias("max_stay_days")))


# Race groups reported by the city demographics, and their column names.
RACES = (
    ("Hispanic or Latino", "hispanic_or_latino"),
    ("White", "white"),
    ("Asian", "asian"),
    ("Black or African-American", "black_or_african_american"),
    ("American Indian and Alaska Native", "american_indian_and_alaska_native"),
)

CITY_FIGURES = ("state", "median_age", "total_population", "male_population",
                "female_population", "number_of_veterans", "foreign_born",
                "average_household_size")


def city_demographics_wide(demographics: DataFrame) -> DataFrame:
    """One row per (city, state_code): city figures and one count column per race.

    Exact repeated rows count once.  Each figure is the greatest non-NULL
    value among the city's rows; race columns sum ``count`` over rows of
    exactly that race (NULL when the city has none).  A fixed race list turns
    the pivot into conditional sums in one aggregate.
    """
    d = demographics.distinct()
    aggs = [F.max(c).alias(c) for c in CITY_FIGURES]
    aggs += [F.sum(F.when(F.col("race") == race, F.col("count"))).cast("bigint").alias(name)
             for race, name in RACES]
    return d.groupBy("city", "state_code").agg(*aggs).select(
        "city", "state_code", "state", "median_age",
        *[F.col(c).cast("bigint") for c in ("total_population", "male_population",
                                            "female_population", "number_of_veterans",
                                            "foreign_born")],
        "average_household_size", *[name for _, name in RACES])


def arrivals_vs_demographics(immigration: DataFrame, lookup: DataFrame,
                             demographics: DataFrame) -> DataFrame:
    """Arrivals per port next to the population of the port's city.

    A port label 'CITY, ST' splits at its last comma; the port matches the
    demographics city whose upper-cased name and state code equal the parts.
    """
    ports = (lookup.where(F.col("domain") == "i94prtl")
             .where(F.col("label").rlike(",")).select(
                 F.col("code").alias("port_code"),
                 strip_space(F.regexp_extract("label", r"^(.*),([^,]*)$", 1)).alias("city_part"),
                 strip_space(F.regexp_extract("label", r"^(.*),([^,]*)$", 2)).alias("state_part")))
    cities = (demographics.groupBy("city", "state_code")
              .agg(F.max("total_population").cast("bigint").alias("total_population"))
              .withColumn("city_upper", F.upper("city")))
    matched = ports.join(cities, (ports["city_part"] == cities["city_upper"])
                         & (ports["state_part"] == cities["state_code"]))
    arrivals = (immigration.groupBy(F.col("i94port").alias("port_code"))
                .agg(F.count(F.lit(1)).alias("arrivals")))
    return arrivals.join(matched, "port_code").select(
        "port_code", "city", "state_code", "arrivals", "total_population")


def temperature_by_country_year(temperatures: DataFrame) -> DataFrame:
    """Yearly mean of monthly city temperatures per country, with the value count."""
    t = temperatures.where(F.col("averagetemperature").isNotNull())
    return t.groupBy("country", F.year("dt").alias("year")).agg(
        F.avg("averagetemperature").alias("avg_temperature"),
        F.count(F.lit(1)).alias("months"))
