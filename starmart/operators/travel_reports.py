"""Travel reports: overstays, state profiles and the warming of cities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import epoch_days_to_date, numeric_code_text
from starmart.operators.codes import attach_label
from starmart.operators.immigration import city_demographics_wide

#: Country part of the region codes of airports in the country that the arrivals enter.
ENTRY_COUNTRY = "QX"


def overstays(immigration: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per country of citizenship: arrivals, limited stays, overstays and limited stays without departure.

    Leaving on the last permitted day is in time.
    """
    dated = immigration.select("i94cit", epoch_days_to_date("depdate").alias("left_on"),
                               F.try_to_date("dtaddto", "MMddyyyy").alias("until"))
    counts = dated.groupBy("i94cit").agg(
        F.count(F.lit(1)).alias("arrivals"), F.count("until").alias("limited"),
        F.count_if(F.col("left_on") > F.col("until")).alias("overstayed"),
        F.count_if(F.col("until").isNotNull() & F.col("left_on").isNull()).alias("not_departed"))
    return attach_label(counts, lookup, "i94cntyl", numeric_code_text("i94cit"), "citizenship").select(
        F.col("i94cit").cast("int").alias("citizenship_code"), "citizenship", "arrivals", "limited",
        "overstayed", "not_departed")


def state_profile(lookup: DataFrame, immigration: DataFrame, airports: DataFrame,
                  demographics: DataFrame) -> DataFrame:
    """Per state of the code tables: arrivals bound there, open airports, population and foreign-born."""
    states = lookup.where(F.col("domain") == "i94addrl").select(
        F.col("code").alias("state_code"), F.col("label").alias("state"))
    bound = immigration.groupBy(F.col("i94addr").alias("state_code")).agg(F.count(F.lit(1)).alias("arrivals"))
    prefix = f"{ENTRY_COUNTRY}-"
    open_airports = (airports.where(F.col("iso_region").startswith(prefix) & (F.col("type") != "closed"))
                     .groupBy(F.substring("iso_region", len(prefix) + 1, 1000).alias("state_code"))
                     .agg(F.count(F.lit(1)).alias("airports")))
    people = city_demographics_wide(demographics).groupBy("state_code").agg(
        F.sum("total_population").alias("population"), F.sum("foreign_born").alias("foreign_born"))
    joined = (states.join(bound, "state_code", "left").join(open_airports, "state_code", "left")
              .join(people, "state_code", "left"))
    return joined.fillna(0, ["arrivals", "airports"]).select(
        "state_code", "state", "arrivals", "airports", "population", "foreign_born")


def warming_trend(temperatures: DataFrame) -> DataFrame:
    """Per city: readings and the linear trend of its season-free temperatures, in degrees per decade.

    A reading's anomaly is its distance from the city's mean for that month of
    the year.  Anomalies add up to zero within each month, so the slope follows
    from one covariance per city and month, without joining the means back.
    """
    city = ["city", "country", "latitude", "longitude"]
    month = F.month("dt")
    # Years from 2000 on keep the squares small.
    read = temperatures.where(F.col("averagetemperature").isNotNull()).select(
        *city, month.alias("month"), (F.year("dt") - 2000 + (month - 1) / 12).alias("t"),
        F.col("averagetemperature").alias("degrees"))
    n = F.count(F.lit(1))
    months = read.groupBy(*city, "month").agg(
        n.alias("n"), (n * F.covar_pop("t", "degrees")).alias("together"), F.sum("t").alias("t_sum"),
        F.sum(F.col("t") * F.col("t")).alias("t_squares"), F.min("t").alias("first"), F.max("t").alias("last"))
    total = F.sum("n")
    spread = F.sum("t_squares") - F.sum("t_sum") * F.sum("t_sum") / total
    return months.groupBy(*city).agg(
        total.alias("readings"),
        F.when(F.min("first") < F.max("last"), 10 * F.sum("together") / spread).alias("trend_per_decade"))
