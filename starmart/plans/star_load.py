"""The star-schema load: staging, fact, dimensions, checks, and day-by-day loads.

``build_star`` is the whole run.  The other jobs are the pieces a data team
runs on their own: stage one input, build one table, refresh the fact, load a
single day's log slice idempotently, or catch up over every pending day.

Every job writes through a ``Warehouse`` (a folder of Parquet tables) and
returns the rows the written table holds.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators import star
from starmart.operators.loaders import Prepared, Warehouse
from starmart.operators.quality import (
    LoadRejected,
    constraint_violations,
    key_audit,
    require_rows,
    split_quarantine,
)
from starmart.operators.staging import stage_events, stage_songs
from starmart.sources.json import read_json_by_name, read_json_by_paths, read_json_paths_file
from starmart.sources.tables import read_table
from starmart.specs import (
    ARTISTS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAR_TABLES,
    TIME,
    USERS,
    ColumnSpec,
    TableSpec,
)

# Layout of the raw listening log and song catalog records (log_date, the
# file's day, is carried by the folder and is not part of a record).
RAW_LOG_SCHEMA = T.StructType([
    T.StructField(n, t) for n, t in (
        ("artist", T.StringType()), ("auth", T.StringType()), ("firstname", T.StringType()),
        ("gender", T.StringType()), ("iteminsession", T.LongType()), ("lastname", T.StringType()),
        ("length", T.DoubleType()), ("level", T.StringType()), ("location", T.StringType()),
        ("method", T.StringType()), ("page", T.StringType()), ("registration", T.DoubleType()),
        ("sessionid", T.LongType()), ("song", T.StringType()), ("status", T.LongType()),
        ("ts", T.LongType()), ("useragent", T.StringType()), ("userid", T.StringType()))])
RAW_CATALOG_SCHEMA = T.StructType([
    T.StructField(n, t) for n, t in (
        ("num_songs", T.LongType()), ("artist_id", T.StringType()),
        ("artist_latitude", T.DoubleType()), ("artist_longitude", T.DoubleType()),
        ("artist_location", T.StringType()), ("artist_name", T.StringType()),
        ("song_id", T.StringType()), ("title", T.StringType()), ("duration", T.DoubleType()),
        ("year", T.LongType()))])

def _concurrently(*calls):
    """Run independent Spark jobs from a few threads so their stages can share the cluster."""
    with ThreadPoolExecutor(max_workers=min(4, len(calls))) as pool:
        futures = [pool.submit(c) for c in calls]
        return [f.result() for f in futures]


def load_staging(wh: Warehouse, log: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replace both staging tables; each is replaced only once its new rows are valid."""
    wh.create(STAGING_EVENTS, STAGING_SONGS)
    _concurrently(lambda: wh.replace(STAGING_EVENTS, stage_events(log), validate=False),
                  lambda: wh.replace(STAGING_SONGS, stage_songs(catalog), validate=False))
    return wh.table(STAGING_EVENTS), wh.table(STAGING_SONGS)


def log_days(log: DataFrame) -> list[dt.date]:
    """The log dates of a raw log that carries them."""
    if "log_date" not in log.columns:
        return []
    return sorted(r[0] for r in log.select("log_date").where("log_date is not null").distinct().collect())


def build_star(spark: SparkSession, log: DataFrame, catalog: DataFrame,
               wh: Warehouse | None = None) -> DataFrame:
    """Stage both inputs, build and check the five tables, then load them.

    All five tables' new rows are materialised and checked before any target
    changes; a NOT NULL or length violation rejects the whole run.  Independent
    preparations are submitted together so their jobs can overlap.  The fact
    is appended (a repeated run repeats its rows, and so the time rows);
    staging and the other dimensions are replaced.  The log's days count as
    loaded, so a later day load does not add them again.  Returns each target's
    row count in load order, after failing at the first empty table.
    """
    wh = wh or Warehouse(spark)
    wh.create(*STAR_TABLES)
    staged_events, staged_songs = load_staging(wh, log, catalog)

    fact, users, songs, artists = _concurrently(
        lambda: wh.prepare(SONGPLAYS, star.songplays(staged_events, staged_songs)),
        lambda: wh.prepare(USERS, star.users(staged_events)),
        lambda: wh.prepare(SONGS, star.songs(staged_songs)),
        lambda: wh.prepare(ARTISTS, star.artists(staged_songs)))
    all_fact = wh.table(SONGPLAYS).unionByName(fact.rows.select(SONGPLAYS.names))
    dims = [users, songs, artists, wh.prepare(TIME, star.time_dim(all_fact))]
    wh.require_valid(fact, *dims)

    wh.publish(fact, replacing=dims, days=log_days(log))
    return require_rows(spark, [(spec.name, wh.table(spec)) for spec in STAR_TABLES])


def stage_from_json(spark: SparkSession, events_path: str, songs_path: str,
                    events_json_paths: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Raw log and catalog from JSON files, shaped like the raw tables.

    Events bind to columns through a JSON paths file when one is given (one
    path per column, in order), otherwise by key name ignoring case; catalog
    records bind by exact key name.  Nested day folders are read recursively.
    """
    log_schema = RAW_LOG_SCHEMA
    if events_json_paths:
        log = read_json_by_paths(spark, events_path, log_schema,
                                 read_json_paths_file(spark, events_json_paths))
    else:
        log = read_json_by_name(spark, events_path, log_schema, recursive=True)
    catalog = read_json_by_name(spark, songs_path, RAW_CATALOG_SCHEMA, case_insensitive=False,
                                recursive=True)
    return log, catalog


def build_star_from_json(spark: SparkSession, events_path: str, songs_path: str,
                         events_json_paths: str | None = None,
                         wh: Warehouse | None = None) -> DataFrame:
    """The whole load run from JSON log and song files."""
    log, catalog = stage_from_json(spark, events_path, songs_path, events_json_paths)
    return build_star(spark, log, catalog, wh)


def build_star_job(spark: SparkSession, root: str) -> DataFrame:
    """Whole load run over the raw tables under ``root``, into a fresh warehouse."""
    return build_star(spark, read_table(spark, root, "log_events"),
                      read_table(spark, root, "song_catalog"))


def _staged_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return (stage_events(read_table(spark, root, "log_events")),
            stage_songs(read_table(spark, root, "song_catalog")))


def stage_events_job(spark: SparkSession, root: str) -> DataFrame:
    """Stage the raw listening log into staging_events and return the table."""
    wh = Warehouse(spark)
    wh.create(STAGING_EVENTS)
    wh.replace(STAGING_EVENTS, stage_events(read_table(spark, root, "log_events")), validate=False)
    return wh.table(STAGING_EVENTS)


def stage_songs_job(spark: SparkSession, root: str) -> DataFrame:
    """Stage the raw song catalog into staging_songs and return the table."""
    wh = Warehouse(spark)
    wh.create(STAGING_SONGS)
    wh.replace(STAGING_SONGS, stage_songs(read_table(spark, root, "song_catalog")), validate=False)
    return wh.table(STAGING_SONGS)


def songplays_fact_job(spark: SparkSession, root: str) -> DataFrame:
    """Build the fact from the raw tables and append it to a fresh songplays table."""
    events, songs = _staged_inputs(spark, root)
    wh = Warehouse(spark)
    wh.create(SONGPLAYS)
    wh.append(SONGPLAYS, star.songplays(events, songs), validate=False)
    return wh.table(SONGPLAYS)


def _replace_dimension(spark: SparkSession, spec: TableSpec, rows: DataFrame) -> DataFrame:
    wh = Warehouse(spark)
    wh.create(spec)
    wh.replace(spec, rows, validate=False)
    return wh.table(spec)


def users_dimension_job(spark: SparkSession, root: str) -> DataFrame:
    """Replace the users table with the distinct user attributes of plays."""
    return _replace_dimension(spark, USERS, star.users(
        stage_events(read_table(spark, root, "log_events"))))


def songs_dimension_job(spark: SparkSession, root: str) -> DataFrame:
    """Replace the songs table with the catalog's distinct song records."""
    return _replace_dimension(spark, SONGS, star.songs(
        stage_songs(read_table(spark, root, "song_catalog"))))


def artists_dimension_job(spark: SparkSession, root: str) -> DataFrame:
    """Replace the artists table with the catalog's distinct artist attributes."""
    return _replace_dimension(spark, ARTISTS, star.artists(
        stage_songs(read_table(spark, root, "song_catalog"))))


def time_dimension_job(spark: SparkSession, root: str) -> DataFrame:
    """Load the fact, then replace the time table with calendar parts of its rows."""
    events, songs = _staged_inputs(spark, root)
    wh = Warehouse(spark)
    wh.create(SONGPLAYS, TIME)
    wh.append(SONGPLAYS, star.songplays(events, songs), validate=False)
    wh.replace(TIME, star.time_dim(wh.table(SONGPLAYS)), validate=False)
    return wh.table(TIME)


def star_tables(spark: SparkSession, root: str) -> list[tuple[TableSpec, DataFrame]]:
    """The five star tables' rows, built from the raw tables without loading them."""
    events, songs = _staged_inputs(spark, root)
    fact = star.songplays(events, songs)
    return [(SONGPLAYS, fact), (USERS, star.users(events)), (SONGS, star.songs(songs)),
            (ARTISTS, star.artists(songs)), (TIME, star.time_dim(fact))]


def constraint_check_job(spark: SparkSession, root: str) -> DataFrame:
    """NOT NULL and length violation counts of the five star tables' new rows."""
    return constraint_violations(spark, star_tables(spark, root))


def require_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the five built star tables, failing at the first empty one."""
    return require_rows(spark, [(spec.name, df) for spec, df in star_tables(spark, root)])


def key_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Declared keys that repeat in the built star tables (artists has no key)."""
    return key_audit(spark, star_tables(spark, root))


def reload_songplays(spark: SparkSession, events: DataFrame, songs: DataFrame,
                     wh: Warehouse, runs: int = 2, days: Iterable[dt.date] = ()) -> DataFrame:
    """Fully refresh the fact ``runs`` times; each run replaces every row.

    ``days`` are the log days that ``events`` covers: day loads skip them
    afterwards, and load any other day anew.
    """
    wh.create(SONGPLAYS)
    for _ in range(runs):
        wh.replace(SONGPLAYS, star.songplays(events, songs), days=days)
    return wh.table(SONGPLAYS)


def reload_songplays_job(spark: SparkSession, root: str) -> DataFrame:
    """Two consecutive full refreshes leave each fact row exactly once."""
    events, songs = _staged_inputs(spark, root)
    return reload_songplays(spark, events, songs, Warehouse(spark),
                            days=log_days(read_table(spark, root, "log_events")))


def append_users_twice_job(spark: SparkSession, root: str) -> DataFrame:
    """Append the users dimension twice onto an empty table; every row appears twice."""
    users = star.users(stage_events(read_table(spark, root, "log_events")))
    wh = Warehouse(spark)
    wh.create(USERS)
    wh.append(USERS, users, validate=False)
    wh.append(USERS, users, validate=False)
    return wh.table(USERS)


def clear_staging_job(spark: SparkSession, root: str) -> DataFrame:
    """Stage the log, then clear staging_events; the empty table keeps its schema."""
    wh = Warehouse(spark)
    wh.create(STAGING_EVENTS)
    wh.replace(STAGING_EVENTS, stage_events(read_table(spark, root, "log_events")), validate=False)
    wh.clear(STAGING_EVENTS)
    return wh.table(STAGING_EVENTS)


def stage_events_json_paths(wh: Warehouse, events_path: str, json_paths_file: str) -> DataFrame:
    """Replace staging_events from JSON files, each column's place in a record given by a paths file.

    Invalid JSON, or another number of paths than columns, fails the load and
    leaves the table's previous rows.
    """
    names = [c.name for c in STAGING_EVENTS.columns]
    schema = T.StructType([RAW_LOG_SCHEMA[n] for n in names])
    wh.create(STAGING_EVENTS)
    log = read_json_by_paths(wh.spark, events_path, schema, read_json_paths_file(wh.spark, json_paths_file))
    wh.replace(STAGING_EVENTS, stage_events(log), validate=False)
    return wh.table(STAGING_EVENTS)


TIME_FROM_SONGPLAYS_QUERY = """
SELECT start_time, hour(start_time), day(start_time), weekofyear(start_time), month(start_time),
       year(start_time), dayofweek(start_time) - 1
FROM songplays
"""


def load_from_sql_job(spark: SparkSession, root: str) -> DataFrame:
    """Load SELECTs over the warehouse's own tables into declared tables, binding columns by position.

    The staged log gives the fact its plays, and the fact gives the time table its rows.
    """
    wh = Warehouse(spark)
    wh.create(STAGING_EVENTS, STAGING_SONGS, SONGPLAYS, TIME)
    load_staging(wh, read_table(spark, root, "log_events"), read_table(spark, root, "song_catalog"))
    wh.append(SONGPLAYS, star.songplays(wh.table(STAGING_EVENTS), wh.table(STAGING_SONGS)), validate=False)
    wh.load_sql(TIME, TIME_FROM_SONGPLAYS_QUERY, replace=True)
    return wh.table(TIME)


# ---------------------------------------------------------------------------
# Day-by-day loading of the fact.


#: Slices of the fact whose names start so were written by a stream.
STREAM_SLICE = "batch "


def _day_slice(day: dt.date) -> str:
    return f"day {day.isoformat()}"


def refuse_streamed(wh: Warehouse) -> None:
    """Raise when a stream feeds the fact: it covers days that a day load would repeat."""
    if any(name.startswith(STREAM_SLICE) for name in wh.slices(SONGPLAYS)):
        raise LoadRejected("songplays is fed by a stream, whose plays a day load would repeat")


def load_day(wh: Warehouse, day_log: DataFrame, staged_songs: DataFrame, day: dt.date) -> bool:
    """Load one log day's plays into the fact, exactly once.

    Publishing the rows and recording the day are one step, so a finished day
    is skipped and an interrupted one is loaded anew.  Days that a full load
    covered count as finished.  Returns whether this call loaded the day.
    """
    refuse_streamed(wh)
    if day in wh.days(SONGPLAYS):
        return False
    _publish_day(wh, _prepare_day(wh, day_log, staged_songs, day), day)
    return True


def _prepare_day(wh: Warehouse, day_log: DataFrame, staged_songs: DataFrame, day: dt.date) -> Prepared:
    return wh.prepare(SONGPLAYS, star.songplays(stage_events(day_log), staged_songs), _day_slice(day))


def _prepare_days(wh: Warehouse, day_logs: list[tuple[dt.date, DataFrame]],
                  staged_songs: DataFrame) -> dict[dt.date, Prepared]:
    """Write the plays of several days in one pass, which reads the catalog once for all of them."""
    events = [stage_events(log).withColumn("slice", F.lit(_day_slice(day))) for day, log in day_logs]
    plays = star.songplays_traced(reduce(DataFrame.unionAll, events), staged_songs, keep=("slice",))
    found = {p.slice_name: p for p in wh.prepare_slices(SONGPLAYS, plays.select(*SONGPLAYS.names, "slice"), "slice")}
    return {day: found.get(_day_slice(day)) or _prepare_day(wh, log.limit(0), staged_songs, day)
            for day, log in day_logs}


def _publish_day(wh: Warehouse, prepared: Prepared, day: dt.date) -> None:
    wh.publish(prepared, days=[day])


def backfill(wh: Warehouse, day_logs: Iterable[tuple[dt.date, DataFrame]],
             staged_songs: DataFrame, prepare_ahead: int = 31) -> DataFrame:
    """Load every pending day in ascending order, skipping finished days.

    Up to ``prepare_ahead`` upcoming days are written as versions in one pass,
    but days are published strictly one at a time in ascending order; a stop
    leaves only unpublished versions, which the next run ignores.  If a pass
    fails, its days are written singly, so those before the faulty one are loaded.
    """
    wh.create(SONGPLAYS)
    refuse_streamed(wh)
    loaded = wh.days(SONGPLAYS)
    pending = [(d, log) for d, log in sorted(day_logs, key=lambda p: p[0]) if d not in loaded]
    for at in range(0, len(pending), max(1, prepare_ahead)):
        ahead = pending[at:at + max(1, prepare_ahead)]
        try:
            prepared = _prepare_days(wh, ahead, staged_songs)
        except PySparkException:
            prepared = {}
        for day, log in ahead:
            _publish_day(wh, prepared.get(day) or _prepare_day(wh, log, staged_songs, day), day)
    return wh.table(SONGPLAYS)


def day_rows(wh: Warehouse, day: dt.date) -> DataFrame:
    """The fact rows one day's load produced."""
    return wh.slice(SONGPLAYS, _day_slice(day))


def materialise_songs(wh: Warehouse, catalog: DataFrame) -> DataFrame:
    """Stage the catalog once into staging_songs, for reuse by every day's load."""
    wh.create(STAGING_SONGS)
    wh.replace(STAGING_SONGS, stage_songs(catalog), validate=False)
    return wh.table(STAGING_SONGS)


def quarantine_and_stage(spark: SparkSession, log: DataFrame, wh: Warehouse) -> DataFrame:
    """Set aside log rows that break the log's rules, then stage only the others.

    The offending rows, each with the first rule it breaks, replace the
    quarantine_events table; the clean rows replace staging_events.  Both
    appear together.  Returns the quarantine table.
    """
    clean, bad = split_quarantine(log)
    quarantine = TableSpec("quarantine_events", tuple(
        ColumnSpec(f.name, f.dataType) for f in bad.schema.fields))
    wh.create(quarantine, STAGING_EVENTS)
    wh.publish(replacing=[wh.prepare(quarantine, bad), wh.prepare(STAGING_EVENTS, stage_events(clean))])
    return wh.table(quarantine)


def quarantine_bad_events_job(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine rule-breaking raw log rows and stage the rest."""
    return quarantine_and_stage(spark, read_table(spark, root, "log_events"), Warehouse(spark))
