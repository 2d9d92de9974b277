"""Table specs: the declared shape of every staging, fact and dimension table.

A spec carries what a warehouse DDL declares and Parquet cannot enforce:
column order (loads bind by position), NOT NULL columns, maximum text
lengths and the declared primary key.  ``conform`` binds any DataFrame to a
spec by position with explicit casts, the way ``INSERT INTO t SELECT ...``
binds a SELECT without a column list.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    dtype: T.DataType
    not_null: bool = False
    max_length: int | None = None


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[ColumnSpec, ...]
    key: tuple[str, ...] = ()
    # Extra partition columns the stored table carries after the declared ones.
    # Columns each written file is sorted by, so Parquet row-group statistics
    # let range filters on them skip data.
    sort_within: tuple[str, ...] = ()

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    def ddl_columns(self) -> str:
        cols = self.columns
        return ", ".join(f"`{c.name}` {c.dtype.simpleString()}" for c in cols)


def _col(name: str, dtype: T.DataType, not_null: bool = False, max_length: int | None = None):
    if isinstance(dtype, T.StringType) and max_length is None:
        max_length = 256
    return ColumnSpec(name, dtype, not_null, max_length)


S, I, L = T.StringType(), T.IntegerType(), T.LongType()
D18 = T.DecimalType(18, 0)
TS = T.TimestampNTZType()

# The star schema's declared tables.  Text columns are varchar(256) except
# songplays.playid, which is varchar(32); numeric(18,0) keeps no fraction.
STAGING_EVENTS = TableSpec("staging_events", (
    _col("artist", S), _col("auth", S), _col("firstname", S), _col("gender", S),
    _col("iteminsession", I), _col("lastname", S), _col("length", D18), _col("level", S),
    _col("location", S), _col("method", S), _col("page", S), _col("registration", D18),
    _col("sessionid", I), _col("song", S), _col("status", I), _col("ts", L),
    _col("useragent", S), _col("userid", I),
))

STAGING_SONGS = TableSpec("staging_songs", (
    _col("num_songs", I), _col("artist_id", S), _col("artist_name", S),
    _col("artist_latitude", D18), _col("artist_longitude", D18), _col("artist_location", S),
    _col("song_id", S), _col("title", S), _col("duration", D18), _col("year", I),
))

SONGPLAYS = TableSpec("songplays", (
    _col("playid", S, True, 32), _col("start_time", TS, True), _col("userid", I, True),
    _col("level", S), _col("songid", S), _col("artistid", S), _col("sessionid", I),
    _col("location", S), _col("user_agent", S),
), key=("playid",),
    sort_within=("start_time",))

USERS = TableSpec("users", (
    _col("userid", I, True), _col("first_name", S), _col("last_name", S),
    _col("gender", S), _col("level", S),
), key=("userid",))

SONGS = TableSpec("songs", (
    _col("songid", S, True), _col("title", S), _col("artistid", S), _col("year", I),
    _col("duration", D18),
), key=("songid",))

ARTISTS = TableSpec("artists", (
    _col("artistid", S, True), _col("name", S), _col("location", S),
    _col("lattitude", D18), _col("longitude", D18),
))

TIME = TableSpec("time", (
    _col("start_time", TS, True), _col("hour", I), _col("day", I), _col("week", I),
    _col("month", S), _col("year", I), _col("weekday", S),
), key=("start_time",), sort_within=("start_time",))

STAR_TABLES = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)
STAGING_TABLES = (STAGING_EVENTS, STAGING_SONGS)
ALL_TABLES = STAR_TABLES + STAGING_TABLES


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Bind ``df``'s columns to ``spec`` by position, renaming and casting each.

    The column count must match, as in an INSERT without a column list.
    """
    if len(df.columns) != len(spec.columns):
        raise ValueError(
            f"{spec.name} has {len(spec.columns)} columns but the input has {len(df.columns)}")
    positional = df.toDF(*[f"_pos{i}" for i in range(len(df.columns))])
    return positional.select([
        F.col(f"_pos{i}").cast(c.dtype).alias(c.name) for i, c in enumerate(spec.columns)
    ])


def violation_columns(spec: TableSpec) -> list[tuple[str, str, Column]]:
    """(column, rule, predicate) for every NOT NULL and max_length rule of a spec."""
    rules: list[tuple[str, str, Column]] = []
    for c in spec.columns:
        if c.not_null:
            rules.append((c.name, "not_null", F.col(c.name).isNull()))
    for c in spec.columns:
        if isinstance(c.dtype, T.StringType) and c.max_length is not None:
            rules.append((c.name, "max_length", longer_than(F.col(c.name), c.max_length)))
    return rules


def longer_than(text: Column, n: int) -> Column:
    """More than ``n`` characters (code points).

    Text of at most ``n`` bytes cannot hold more than ``n`` characters, so the
    byte length, which needs no scan, is checked first and characters are
    counted only for longer text.  NULL is never longer.
    """
    return (F.octet_length(text) > F.lit(n)) & (F.char_length(text) > F.lit(n))
