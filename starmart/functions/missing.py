"""One definition of a missing value, shared by every profile and check.

A value is missing when it is NULL, or NaN in a floating-point column.  Empty
text is a value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def is_missing(name: str, dtype: T.DataType) -> Column:
    c = F.col(f"`{name}`")
    if is_floating(dtype):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def present_value(name: str, dtype: T.DataType) -> Column:
    """The column's value with NaN turned into NULL, so counts skip both."""
    c = F.col(f"`{name}`")
    if is_floating(dtype):
        return F.when(~F.isnan(c), c)
    return c


def any_missing(df: DataFrame) -> Column:
    """True when any column of the row is missing."""
    preds = [is_missing(f.name, f.dataType) for f in df.schema.fields]
    out = F.lit(False)
    for p in preds:
        out = out | p
    return out
