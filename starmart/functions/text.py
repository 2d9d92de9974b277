"""Text repair and parsing expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Unicode counts as white space, plus the ASCII information
# separators 0x1C-0x1F that Python's str.strip() also removes.
_WS = r"[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_EDGE_WS = rf"^{_WS}+|{_WS}+$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_space(col: Column | str) -> Column:
    """Remove leading and trailing white space of any kind, carriage returns included."""
    return F.regexp_replace(_c(col), _EDGE_WS, "")


def round_whole(col: Column | str) -> Column:
    """Round half away from zero to a whole number, as DECIMAL(18,0)."""
    return _c(col).cast("decimal(18,0)")


def is_ascii_digits(col: Column | str) -> Column:
    """True for non-empty text made only of 0-9, tested without a regular expression."""
    c = _c(col)
    return (F.length(c) > 0) & (F.length(F.translate(c, "0123456789", "")) == 0)


def digits_to_int(col: Column | str, what: str = "value", stripped: bool = False) -> Column:
    """Digits (surrounding white space ignored) to INT; empty or NULL to NULL.

    Any other text raises, failing the job that evaluates it.  Text that is
    already all ASCII digits (nearly every row) is cast directly; only other
    text goes through the white-space strip, which needs a regular expression.
    Pass ``stripped`` when the white space was already removed.
    """
    raw = _c(col)
    only_digits = is_ascii_digits(raw)
    s = raw if stripped else strip_space(col)
    return (
        F.when(raw.isNull(), F.lit(None).cast("int"))
        .when(only_digits, raw.cast("int"))
        .when(s == "", F.lit(None).cast("int"))
        .when(s.rlike("^[0-9]+$"), s.cast("int"))
        .otherwise(F.raise_error(F.concat(F.lit(f"{what} is not a whole number: "), raw)))
        .cast("int")
    )


def parse_amount(col: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """Money text (white space ignored, optional leading minus) to DECIMAL; else NULL."""
    s = strip_space(col)
    return F.when(s.rlike(r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"),
                  s.try_cast(f"decimal({precision},{scale})"))


_OFFSET_TS = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2}(?:\.\d{1,6})?)([+-]\d{2})$"


def parse_offset_timestamp(col: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss[.ffffff]±HH`` to the UTC wall time as TIMESTAMP_NTZ.

    Anything else, including impossible calendar dates, gives NULL.
    """
    s = _c(col)
    ok = s.rlike(_OFFSET_TS)

    def part(i: int) -> Column:
        return F.regexp_extract(s, _OFFSET_TS, i)

    local = F.try_make_timestamp_ntz(
        part(1).cast("int"), part(2).cast("int"), part(3).cast("int"),
        part(4).cast("int"), part(5).cast("int"), part(6).cast("decimal(8,6)"))
    offset_hours = part(7).cast("int")
    return F.when(ok, F.timestamp_add("HOUR", -offset_hours, local))


def date_prefix(col: Column | str) -> Column:
    """The calendar date written in the first ten characters (``yyyy-MM-dd``), else NULL."""
    s = F.substring(_c(col), 1, 10)
    return F.when(s.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(s, "yyyy-MM-dd"))


def numeric_code_text(col: Column | str) -> Column:
    """A numeric code written as a whole number (101.0 gives '101') for label lookup."""
    c = _c(col)
    return F.when(c == F.floor(c), c.cast("bigint").cast("string")).otherwise(c.cast("string"))
