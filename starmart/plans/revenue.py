"""Payment jobs: repair the export, then revenue reports in SQL and DataFrames.

``monthly_revenue`` is the whole job a data team runs on a new export: read
the ';'-separated file with its header, repair the types, register the rows
as the ``payment`` view and answer the revenue question in SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starmart.operators import payments
from starmart.operators.loaders import Warehouse
from starmart.sources.csv import read_csv_delimited, read_csv_schema, read_skipping_lines
from starmart.sources.tables import read_table
from starmart.specs import ColumnSpec, TableSpec

# The export's layout under a declared schema: ids typed, text kept as text
# until the repair decides what is a number or a date.
PAYMENT_EXPORT_SCHEMA = T.StructType([
    T.StructField("payment_id", T.LongType()), T.StructField("customer_id", T.LongType()),
    T.StructField("staff_id", T.IntegerType()), T.StructField("rental_id", T.LongType()),
    T.StructField("amount", T.StringType()), T.StructField("payment_date", T.StringType()),
])


# Staging for payment files that open with comment and header lines: every
# field kept as text, bound by position.
PAYMENT_STAGING = TableSpec("staging_payments", tuple(
    ColumnSpec(f.name, T.StringType()) for f in PAYMENT_EXPORT_SCHEMA.fields))


def stage_payment_files(spark: SparkSession, path: str, skip_lines: int = 3, sep: str = ",",
                        wh: Warehouse | None = None) -> DataFrame:
    """Replace staging_payments with the rows of files that open with ``skip_lines``
    non-data lines; header and comment lines never become rows."""
    rows = read_skipping_lines(spark, path, PAYMENT_STAGING.names, skip_lines, sep)
    wh = wh or Warehouse(spark)
    wh.create(PAYMENT_STAGING)
    wh.replace(PAYMENT_STAGING, rows, validate=False)
    return wh.table(PAYMENT_STAGING)


def monthly_revenue(spark: SparkSession, export_path: str, sep: str = ";") -> DataFrame:
    """Revenue and payment count per month of year (UTC), NULL month included."""
    raw = read_csv_delimited(spark, export_path, sep)
    repaired = payments.payment_month(payments.repair_payment_types(raw))
    return payments.query_payment_view(spark, repaired, payments.MONTHLY_REVENUE_QUERY)


def read_payment_declared(spark: SparkSession, export_path: str, sep: str = ";") -> DataFrame:
    """The export under its declared schema: amount DOUBLE, payment_date DATE."""
    raw = read_csv_schema(spark, export_path, PAYMENT_EXPORT_SCHEMA, sep=sep, header=True)
    return payments.declared_payment(raw)


def monthly_revenue_typed(spark: SparkSession, export_path: str, sep: str = ";") -> DataFrame:
    """Revenue per month of the calendar date written in the export (local date)."""
    typed = read_payment_declared(spark, export_path, sep)
    return payments.query_payment_view(spark, typed, payments.MONTHLY_REVENUE_TYPED_QUERY)


def _repaired(spark: SparkSession, root: str) -> DataFrame:
    return payments.repair_payment_types(read_table(spark, root, "payment"))


def repair_payment_types_job(spark: SparkSession, root: str) -> DataFrame:
    """Exact amounts and UTC payment times from the stored export."""
    return _repaired(spark, root)


def payment_month_job(spark: SparkSession, root: str) -> DataFrame:
    """Each payment's id, UTC time and month of year."""
    return payments.payment_month(_repaired(spark, root)).select("payment_id", "paid_at", "month")


def sql_over_view_job(spark: SparkSession, root: str) -> DataFrame:
    """Payments and revenue per staff member, in SQL over the ``payment`` view."""
    return payments.query_payment_view(spark, _repaired(spark, root),
                                       payments.REVENUE_BY_STAFF_QUERY)


def revenue_running_by_day_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue with its running total."""
    return payments.revenue_running_by_day(_repaired(spark, root))


def top_customers_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    """Five customers with the highest revenue per month."""
    return payments.top_customers_by_month(payments.payment_month(_repaired(spark, root)))


def approx_monthly_customers_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct paying customers per month."""
    return payments.approx_monthly_customers(payments.payment_month(_repaired(spark, root)))


def drop_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct export row once."""
    return payments.drop_duplicates(read_table(spark, root, "payment"))
