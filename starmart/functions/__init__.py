"""Column expressions shared by the jobs.

Every function here returns a built-in Spark ``Column`` expression, so it runs
inside whole-stage code generation with no Python in the row path.
"""

from starmart.functions.calendar import (
    calendar_parts,
    epoch_days_to_date,
    epoch_ms_to_start_time,
    iso_week,
    weekday_sunday_zero,
)
from starmart.functions.keys import play_id
from starmart.functions.missing import any_missing, is_missing
from starmart.functions.text import (
    digits_to_int,
    numeric_code_text,
    parse_amount,
    parse_offset_timestamp,
    round_whole,
    strip_space,
)

__all__ = [
    "any_missing",
    "calendar_parts",
    "digits_to_int",
    "epoch_days_to_date",
    "epoch_ms_to_start_time",
    "is_missing",
    "iso_week",
    "numeric_code_text",
    "parse_amount",
    "parse_offset_timestamp",
    "play_id",
    "round_whole",
    "strip_space",
    "weekday_sunday_zero",
]
