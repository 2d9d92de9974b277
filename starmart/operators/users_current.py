"""The users_current table: one row per user with the latest play's attributes.

MERGE is not available for plain Parquet tables, so a merge rewrites the
(small, one-row-per-user) table: current rows plus the new slice's per-user
summaries are reduced by an associative ``max``, written to scratch and
swapped in.  Merging slices in any order, or one slice twice, gives the same
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from starmart.operators import listening
from starmart.operators.loaders import Warehouse
from starmart.specs import ColumnSpec, TableSpec

# The stored table keeps the latest play's full time for later comparisons.
USERS_CURRENT = TableSpec("users_current", (
    ColumnSpec("userid", T.IntegerType()),
    ColumnSpec("latest", T.StructType([
        T.StructField("ts", T.LongType()), T.StructField("level", T.StringType()),
        T.StructField("firstname", T.StringType()), T.StructField("lastname", T.StringType()),
        T.StructField("gender", T.StringType())])),
), key=("userid",))


def merge_users_current(wh: Warehouse, staged_slice: DataFrame) -> None:
    """Merge one slice of staged log rows into users_current."""
    wh.create(USERS_CURRENT)
    merged = listening.merge_latest(wh.table(USERS_CURRENT),
                                    listening.latest_user_rows(staged_slice))
    wh.replace(USERS_CURRENT, merged, validate=False)


def users_current(wh: Warehouse) -> DataFrame:
    """users_current as userid, first_name, last_name, gender, level, updated_at."""
    wh.create(USERS_CURRENT)
    return listening.users_current_view(wh.table(USERS_CURRENT))
