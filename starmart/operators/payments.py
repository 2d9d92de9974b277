"""Rental payments: repairing the text export and revenue reports.

The export carries money and times as text.  ``repair_payment_types`` turns
them into an exact DECIMAL amount and a UTC wall time; every report sums the
decimal, so totals are exact and do not depend on row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.text import date_prefix, parse_amount, parse_offset_timestamp, strip_space

PAYMENT_VIEW = "payment"


def repaired_columns() -> list[Column]:
    """The export's columns with their types repaired."""
    types = {"payment_id": "bigint", "customer_id": "bigint", "staff_id": "int", "rental_id": "bigint"}
    return [*[F.col(name).cast(kind).alias(name) for name, kind in types.items()],
            parse_amount("amount").alias("amount"), parse_offset_timestamp("payment_date").alias("paid_at")]


def repair_payment_types(payment: DataFrame) -> DataFrame:
    """Amount as DECIMAL(10,2) and ``paid_at`` as the UTC time; bad text gives NULL."""
    return payment.select(repaired_columns())


def payment_month(repaired: DataFrame) -> DataFrame:
    """Each repaired payment with its month of year (1-12, UTC), NULL if unknown."""
    return repaired.withColumn("month", F.month("paid_at"))


def declared_payment(payment_text: DataFrame) -> DataFrame:
    """Payments under the declared schema: amount DOUBLE, payment_date DATE.

    The amount is the text's number (surrounding spaces ignored), the date is
    the calendar date in the text's first ten characters; anything else NULL.
    """
    amount = strip_space("amount")
    numeric = amount.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    return payment_text.select(
        F.col("payment_id").cast("bigint"), F.col("customer_id").cast("bigint"),
        F.col("staff_id").cast("int"), F.col("rental_id").cast("bigint"),
        F.when(numeric, amount.cast("double")).alias("amount"),
        date_prefix("payment_date").alias("payment_date"))


MONTHLY_REVENUE_QUERY = f"""
SELECT month, CAST(sum(amount) AS DECIMAL(20,2)) AS revenue, count(*) AS payments
FROM {PAYMENT_VIEW}
GROUP BY month
"""

MONTHLY_REVENUE_TYPED_QUERY = f"""
SELECT month(payment_date) AS month,
       CAST(sum(CAST(amount AS DECIMAL(20,2))) AS DECIMAL(20,2)) AS revenue,
       count(*) AS payments
FROM {PAYMENT_VIEW}
GROUP BY month(payment_date)
"""

REVENUE_BY_STAFF_QUERY = f"""
SELECT staff_id, count(*) AS payments, CAST(sum(amount) AS DECIMAL(20,2)) AS revenue
FROM {PAYMENT_VIEW}
GROUP BY staff_id
"""


def query_payment_view(spark: SparkSession, rows: DataFrame, query: str) -> DataFrame:
    """Register ``rows`` as the ``payment`` view and answer ``query`` over it."""
    rows.createOrReplaceTempView(PAYMENT_VIEW)
    return spark.sql(query)


def revenue_running_by_day(repaired: DataFrame) -> DataFrame:
    """Daily revenue (0.00 when a day's amounts are all NULL) and its running total.

    The per-day aggregate leaves one row per date, so the running sum is a
    window over a few thousand rows at most, whatever the payment volume.
    """
    daily = (repaired.where(F.col("paid_at").isNotNull())
             .groupBy(F.to_date("paid_at").alias("pay_date"))
             .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(20,2)").alias("revenue")))
    running = Window.orderBy("pay_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cumulative_revenue",
                            F.sum("revenue").over(running).cast("decimal(20,2)"))


def top_customers_by_month(with_month: DataFrame, n: int = 5, spread: int = 64) -> DataFrame:
    """The ``n`` customers with the greatest revenue in each month, ranked from 1.

    Ranking runs in two steps so a month with very many customers is not
    ranked in one task: first within (month, hash bucket of the customer),
    keeping ``n`` per bucket, then within the month over those survivors.
    """
    revenue = (with_month.where(F.col("month").isNotNull() & F.col("amount").isNotNull())
               .groupBy("month", "customer_id")
               .agg(F.sum("amount").cast("decimal(20,2)").alias("revenue")))
    order = [F.col("revenue").desc(), F.col("customer_id").asc()]
    bucket = F.pmod(F.xxhash64("customer_id"), F.lit(spread))
    local = (revenue.withColumn("bucket", bucket)
             .withColumn("r", F.row_number().over(
                 Window.partitionBy("month", "bucket").orderBy(*order)))
             .where(F.col("r") <= n))
    ranked = local.withColumn("rank", F.row_number().over(
        Window.partitionBy("month").orderBy(*order)).cast("int"))
    return ranked.where(F.col("rank") <= n).select("month", "rank", "customer_id", "revenue")


def approx_monthly_customers(with_month: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per month (NULL month included), an HLL-sketch estimate of paying customers."""
    return with_month.groupBy("month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).cast("bigint")
        .alias("customers"))


def drop_duplicates(df: DataFrame) -> DataFrame:
    """Each distinct row once; NULLs compare equal and text is compared exactly."""
    return df.distinct()
