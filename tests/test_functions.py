"""Column expressions on hand-built values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starmart.functions import (
    epoch_days_to_date,
    epoch_ms_to_start_time,
    numeric_code_text,
    parse_amount,
    parse_offset_timestamp,
    strip_space,
)
from starmart.functions.text import date_prefix, is_ascii_digits


def one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("out")).first().out


def test_strip_space_removes_unicode_white_space(spark):
    assert one(spark, strip_space("s"), " \t x y\r\n　", "s string") == "x y"
    assert one(spark, strip_space("s"), "", "s string") == ""


def test_epoch_ms_truncates_to_seconds(spark):
    assert one(spark, epoch_ms_to_start_time("t"), 1541105830796, "t bigint") == \
        dt.datetime(2018, 11, 1, 20, 57, 10)
    assert one(spark, epoch_days_to_date("d"), 24140.0, "d double") == \
        dt.date(1960, 1, 1) + dt.timedelta(days=24140)


def test_offset_timestamps(spark):
    cases = {
        "2026-01-31 23:30:00-05": dt.datetime(2026, 2, 1, 4, 30),
        "2026-03-01 10:00:00.123456+02": dt.datetime(2026, 3, 1, 8, 0, 0, 123456),
        "2026-02-30 10:00:00+00": None,
        "2026-03-01": None,
        "N/A": None,
        "": None,
    }
    for text, expected in cases.items():
        assert one(spark, parse_offset_timestamp("s"), text, "s string") == expected, text


def test_amounts_and_dates(spark):
    assert str(one(spark, parse_amount("s"), " 10.99 ", "s string")) == "10.99"
    assert str(one(spark, parse_amount("s"), "-4.99", "s string")) == "-4.99"
    assert one(spark, parse_amount("s"), "4,99", "s string") is None
    assert one(spark, date_prefix("s"), "2026-01-31 23:30:00-05", "s string") == dt.date(2026, 1, 31)
    assert one(spark, date_prefix("s"), "2026-02-30", "s string") is None


def test_numeric_codes_and_digits(spark):
    assert one(spark, numeric_code_text("c"), 101.0, "c double") == "101"
    assert one(spark, numeric_code_text("c"), None, "c double") is None
    assert one(spark, is_ascii_digits("s"), "0123", "s string") is True
    assert one(spark, is_ascii_digits("s"), " 12", "s string") is False
    assert one(spark, is_ascii_digits("s"), "", "s string") is False
    assert one(spark, F.lit(1), 1, "i int") == 1
