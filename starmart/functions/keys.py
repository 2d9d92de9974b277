"""Surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def play_id(sessionid: Column | str, start_time: Column | str) -> Column:
    """Lower-case hex MD5 of the session id followed directly by the start time.

    The time is written ``yyyy-MM-dd HH:mm:ss`` from a zone-free timestamp, so
    the key does not change with the session time zone.  A NULL part gives a
    NULL key, as string concatenation with NULL does in SQL.
    """
    s = F.col(sessionid) if isinstance(sessionid, str) else sessionid
    t = F.col(start_time) if isinstance(start_time, str) else start_time
    # A zone-free timestamp of whole seconds casts to exactly yyyy-MM-dd HH:mm:ss.
    return F.md5(F.concat(s.cast("string"), t.cast("string")))
