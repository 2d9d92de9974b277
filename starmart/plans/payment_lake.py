"""The payments lake: every readable payment once, typed, in one folder per month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.loaders import Warehouse
from starmart.operators.payments import repaired_columns
from starmart.session import stored
from starmart.specs import ColumnSpec, TableSpec

PAYMENTS = TableSpec("payments", (
    ColumnSpec("payment_id", T.LongType()), ColumnSpec("customer_id", T.LongType()),
    ColumnSpec("staff_id", T.IntegerType()), ColumnSpec("rental_id", T.LongType()),
    ColumnSpec("amount", T.DecimalType(10, 2)), ColumnSpec("paid_at", T.TimestampNTZType()),
    ColumnSpec("payment_month", T.StringType())), key=("payment_id",))
RAW_COLUMNS = ("payment_id", "customer_id", "staff_id", "rental_id", "amount", "payment_date")
UNREADABLE_PAYMENTS = TableSpec("unreadable_payments", tuple(ColumnSpec(c, T.StringType()) for c in RAW_COLUMNS))


def deliver_payments(wh: Warehouse, export: DataFrame) -> DataFrame:
    """Merge an export (all columns as text) into the lake and return the published payments.

    Rows with one payment id are copies; a readable one is preferred.  Payments
    without a readable amount or time are set aside with their raw text, each
    once, until an export brings them in readable form.  Payments already in the
    lake are left as they are, only months that gain one are written anew, and
    both tables change together; delivering an export again changes neither.
    A payment without an id is told from others by its whole text.
    """
    wh.create(PAYMENTS, UNREADABLE_PAYMENTS)

    def key(row: str) -> F.Column:
        return F.coalesce(F.col(f"{row}.payment_id"), F.to_json(row)).alias("key")

    raw = F.struct(*[F.col(c).cast("string").alias(c) for c in RAW_COLUMNS])
    rows = export.select(raw.alias("raw"), F.struct(*repaired_columns()).alias("typed"))
    unreadable = F.col("typed.amount").isNull() | F.col("typed.paid_at").isNull() | F.col("typed.payment_id").isNull()
    best = rows.groupBy(key("raw")).agg(F.min(F.struct(unreadable.alias("unreadable"), "raw", "typed")).alias("best"))
    known = wh.table(PAYMENTS).select(F.col("payment_id").cast("string").alias("key"))
    new = stored(best.join(known, "key", "left_anti").select("key", "best.*"), "new-payments")

    waiting = wh.table(UNREADABLE_PAYMENTS).select(F.struct(*RAW_COLUMNS).alias("raw"))
    waiting = waiting.select(key("raw"), "raw")
    readable = new.where("not unreadable").select("typed.*", F.date_format("typed.paid_at", "yyyy-MM").alias("payment_month"))
    months = [r[0] for r in readable.select("payment_month").distinct().collect()]
    added = new.where("unreadable").join(waiting, "key", "left_anti").select("key", "raw")
    if not months and added.isEmpty():
        return wh.table(PAYMENTS)
    merged = readable.unionByName(wh.table(PAYMENTS).where(F.col("payment_month").isin(months)))
    aside = waiting.union(added).join(new.where("not unreadable"), "key", "left_anti").select("raw.*")
    wh.publish(*(wh.prepare_slices(PAYMENTS, merged, "payment_month") if months else []),
               replacing=[wh.prepare(UNREADABLE_PAYMENTS, aside)])
    return wh.table(PAYMENTS)
