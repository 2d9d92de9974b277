"""Staging: raw listening log and song catalog to the typed staging tables.

Staging copies text unchanged and converts numbers: counters become INT,
seconds and coordinates are rounded half away from zero to whole numbers, and
the textual user id becomes an integer.  A user id that is not digits fails
the job, so a bad file never reaches the staging table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import digits_to_int, round_whole
from starmart.specs import STAGING_EVENTS, STAGING_SONGS, TableSpec


def _by_name(df: DataFrame, spec: TableSpec, case_insensitive: bool) -> dict[str, str]:
    """Map each spec column to the input column of the same name."""
    found: dict[str, str] = {}
    lookup = {(c.lower() if case_insensitive else c): c for c in df.columns}
    for name in spec.names:
        key = name.lower() if case_insensitive else name
        if key not in lookup:
            raise ValueError(f"input for {spec.name} lacks column {name}")
        found[name] = lookup[key]
    return found


def event_columns(log: DataFrame) -> list[Column]:
    """The staging_events columns of a raw log."""
    src = _by_name(log, STAGING_EVENTS, case_insensitive=True)

    def col(name: str):
        return F.col(f"`{src[name]}`")

    exprs = []
    for c in STAGING_EVENTS.columns:
        if c.name in ("length", "registration"):
            e = round_whole(col(c.name))
        elif c.name == "userid":
            e = digits_to_int(col("userid"), "userid")
        else:
            e = col(c.name).cast(c.dtype)
        exprs.append(e.alias(c.name))
    return exprs


def stage_events(log: DataFrame) -> DataFrame:
    """One typed staging_events row per log row; repeated rows stay."""
    return log.select(event_columns(log))


def stage_songs(catalog: DataFrame) -> DataFrame:
    """One typed staging_songs row per catalog record; repeated records stay."""
    src = _by_name(catalog, STAGING_SONGS, case_insensitive=False)
    exprs = []
    for c in STAGING_SONGS.columns:
        col = F.col(f"`{src[c.name]}`")
        if c.name in ("artist_latitude", "artist_longitude", "duration"):
            e = round_whole(col)
        else:
            e = col.cast(c.dtype)
        exprs.append(e.alias(c.name))
    return catalog.select(exprs)
