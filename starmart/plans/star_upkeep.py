"""Keeping a loaded star current: new log days, refreshes, late song records, erasure, questions in SQL.

Each change to the stored tables is prepared beside them and then published as
one step, so a stop leaves either the old state or the new one, and running the
job again finishes or finds nothing to do.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import star
from starmart.operators.loaders import Warehouse
from starmart.operators.quality import row_counts
from starmart.operators.staging import stage_events, stage_songs
from starmart.plans.star_load import load_staging, log_days, refuse_streamed
from starmart.session import scratch_path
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
)


class OlderCopiesRemain(RuntimeError):
    """Erased rows are still readable in folders that another application wrote."""


def load_new_days(wh: Warehouse, log: DataFrame, catalog: DataFrame) -> list[dt.date]:
    """Add the plays of all log days that are not loaded yet and bring the dimensions up to date.

    ``log`` carries ``log_date``; rows without one are never loaded.  Only the
    new days are read: their plays join the fact, the calendar parts of these
    plays the time table, and users not seen before the users table.  The songs
    and artists follow the whole catalog.  Returns the days loaded by this call.
    """
    wh.create(*STAR_TABLES)
    refuse_streamed(wh)
    loaded = wh.days(SONGPLAYS)
    days = [day for day in log_days(log) if day not in loaded]
    if not days:
        return []
    events, songs = stage_events(log.where(F.col("log_date").isin(days))), stage_songs(catalog)
    fact = wh.prepare(SONGPLAYS, star.songplays(events, songs))
    users = wh.prepare(USERS, star.users(events).subtract(wh.table(USERS)))
    time = wh.prepare(TIME, star.time_dim(fact.rows))
    catalog_tables = [wh.prepare(SONGS, star.songs(songs)), wh.prepare(ARTISTS, star.artists(songs))]
    wh.publish(fact, users, time, replacing=catalog_tables, days=days, only_new_days=True)
    return days


def refresh_star(wh: Warehouse, log: DataFrame, catalog: DataFrame) -> None:
    """Rebuild all five tables from ``log`` and ``catalog``.

    The log's days then count as loaded and no others, so day loads add exactly what is missing.
    """
    wh.create(*STAR_TABLES)
    events, songs = stage_events(log), stage_songs(catalog)
    fact = wh.prepare(SONGPLAYS, star.songplays(events, songs))
    wh.publish(replacing=[fact, wh.prepare(USERS, star.users(events)), wh.prepare(SONGS, star.songs(songs)),
                          wh.prepare(ARTISTS, star.artists(songs)), wh.prepare(TIME, star.time_dim(fact.rows))],
               days=log_days(log))


def add_song_records(wh: Warehouse, records: DataFrame, delivery: str) -> bool:
    """Correct the fact for catalog records that arrive after the plays they belong to.

    Each stored play gains a row per new record that it matches, and one that
    matched nothing before loses its row without a song.  Only plays that a new
    record matches are looked at, and only versions of the fact that hold a row
    to be removed are rewritten.  ``staging_events`` must hold the log of all
    loaded plays.  The records join ``staging_songs``, songs and artists under the
    name of their ``delivery``; a delivery that is known already changes nothing.
    Returns whether this call added it.
    """
    wh.create(STAGING_SONGS, SONGS, ARTISTS)
    if delivery in wh.slices(STAGING_SONGS):
        return False
    new = wh.prepare(STAGING_SONGS, stage_songs(records), delivery)

    def keys(songs: DataFrame) -> DataFrame:
        return songs.select(F.col("title").alias("song"), F.col("artist_name").alias("artist"),
                            F.col("duration").alias("length")).distinct()

    matched = wh.table(STAGING_EVENTS).join(keys(new.rows), ["song", "artist", "length"], "left_semi")
    without_song = matched.join(keys(wh.table(STAGING_SONGS)), ["song", "artist", "length"], "left_anti")
    lost = star.songplays(without_song, wh.table(STAGING_SONGS))
    rewritten = wh.versions_holding(SONGPLAYS, lost.select("start_time").distinct())
    stored, no_song = wh.rows_in(SONGPLAYS, rewritten), F.col("songid").isNull()
    corrected = stored.where(~no_song).unionAll(stored.where(no_song).exceptAll(lost))
    fact = wh.prepare(SONGPLAYS, corrected.unionAll(star.songplays(matched, new.rows)))
    songs = wh.prepare(SONGS, star.songs(new.rows).subtract(wh.table(SONGS)))
    artists = wh.prepare(ARTISTS, star.artists(new.rows).subtract(wh.table(ARTISTS)))
    wh.publish(fact, new, songs, artists, dropping=rewritten)
    return True


def erase_users(wh: Warehouse, userids: DataFrame) -> DataFrame:
    """Remove all rows of some users from the staged log, the fact, the users and the time table.

    ``userids`` has the column ``userid``.  Only versions that hold their rows
    are rewritten; the time table then follows the remaining plays.  Replaced
    versions are deleted.  Those that another application wrote are not this
    one's to delete: if any remain, ``OlderCopiesRemain`` names them once the
    tables themselves are clean.  Returns rows removed and left per table.

    The ids are held until the end and counted first: Spark then knows that they
    are few and sends them to the tables' rows instead of shuffling these.
    """
    userids = userids.distinct().persist()
    try:
        userids.count()
        return _erase(wh, userids)
    finally:
        userids.unpersist()


def _erase(wh: Warehouse, userids: DataFrame) -> DataFrame:
    specs = (STAGING_EVENTS, SONGPLAYS, USERS, TIME)
    wh.create(*specs)
    before = [wh.count(spec) for spec in specs]
    rewritten, cleaned, times = [], [], []
    for spec in specs[:3]:
        held = wh.versions_holding(spec, userids)
        if held:
            left = wh.prepare(spec, wh.rows_in(spec, held).join(userids, "userid", "left_anti").select(spec.names))
            rewritten, cleaned = rewritten + held, [*cleaned, left]
            if spec is SONGPLAYS:
                plays = wh.rows_outside(SONGPLAYS, held).unionAll(left.rows)
                times = [wh.prepare(TIME, star.time_dim(plays))]
    if rewritten:
        wh.publish(*cleaned, replacing=times, dropping=rewritten)
    after = [wh.count(spec) for spec in specs]
    wh.remove_superseded_versions()
    older = wh.superseded_versions()
    if older:
        raise OlderCopiesRemain(f"delete these replaced versions of other applications: {', '.join(older)}")
    return wh.spark.createDataFrame(
        [(spec.name, was - left, left) for spec, was, left in zip(specs, before, after)],
        "table_name string, rows_removed bigint, rows_left bigint")


def cancelled_users(wh: Warehouse) -> DataFrame:
    """Ids of users whose cancellation was confirmed in the staged log."""
    return wh.table(STAGING_EVENTS).where(
        (F.col("page") == "Cancellation Confirmation") & F.col("userid").isNotNull()).select("userid").distinct()


#: Plays and listeners per month, listener group and decade of the song.  Ids that
#: repeat in a dimension are merged first, so that no play counts twice.
TASTES_QUERY = """
WITH listener AS (SELECT userid, max(gender) AS gender FROM users GROUP BY userid),
     song AS (SELECT songid, max(year) AS year FROM songs GROUP BY songid)
SELECT substring(CAST(p.start_time AS STRING), 1, 7) AS play_month, l.gender, p.level,
       CAST(nullif(s.year, 0) - nullif(s.year, 0) % 10 AS INT) AS decade,
       count(*) AS plays, count(DISTINCT p.userid) AS listeners
FROM songplays p
LEFT JOIN listener l ON p.userid = l.userid
LEFT JOIN song s ON p.songid = s.songid
GROUP BY ALL
"""


# ---------------------------------------------------------------------------
# Jobs over the raw tables, each in a warehouse of its own.


def _counts(wh: Warehouse) -> dict[str, int]:
    return {r.table_name: r.row_count for r in row_counts(
        wh.spark, [(spec.name, wh.table(spec)) for spec in STAR_TABLES]).collect()}


def refresh_between_day_loads_job(spark: SparkSession, root: str, first: dt.date = dt.date(2026, 2, 1),
                                  refreshed: dt.date = dt.date(2026, 2, 15)) -> DataFrame:
    """Load the days before ``first``, rebuild all before ``refreshed``, then ask for every day.

    Returns the row count of each star table after each of the three steps.
    """
    log, catalog = read_table(spark, root, "log_events"), read_table(spark, root, "song_catalog")
    wh = Warehouse(spark)
    rows = []
    load_new_days(wh, log.where(F.col("log_date") < F.lit(first)), catalog)
    rows += [(1, *count) for count in _counts(wh).items()]
    refresh_star(wh, log.where(F.col("log_date") < F.lit(refreshed)), catalog)
    rows += [(2, *count) for count in _counts(wh).items()]
    load_new_days(wh, log, catalog)
    rows += [(3, *count) for count in _counts(wh).items()]
    return spark.createDataFrame(rows, "step int, table_name string, row_count bigint")


def resume_in_new_application_job(spark: SparkSession, root: str, until: dt.date = dt.date(2026, 2, 15)) -> DataFrame:
    """Load the days before ``until``, then go on from what storage holds, knowing only its location.

    Returns per star table the rows found by the second application and those it leaves.
    """
    log, catalog = read_table(spark, root, "log_events"), read_table(spark, root, "song_catalog")
    location = scratch_path(spark, "star")
    load_new_days(Warehouse(spark, location), log.where(F.col("log_date") < F.lit(until)), catalog)
    second = Warehouse(spark, location)
    found = _counts(second)
    load_new_days(second, log, catalog)
    return spark.createDataFrame([(name, found[name], count) for name, count in _counts(second).items()],
                                 "table_name string, rows_found bigint, row_count bigint")


def _log_and_fact(wh: Warehouse, log: DataFrame, catalog: DataFrame) -> None:
    events, songs = load_staging(wh, log, catalog)
    wh.create(SONGPLAYS)
    wh.append(SONGPLAYS, star.songplays(events, songs), validate=False, days=log_days(log))


def late_song_records_job(spark: SparkSession, root: str) -> DataFrame:
    """Load the fact with the songs of unknown year alone, then correct it for all others."""
    catalog = read_table(spark, root, "song_catalog")
    wh = Warehouse(spark)
    early = F.coalesce(F.col("year") == 0, F.lit(False))
    _log_and_fact(wh, read_table(spark, root, "log_events"), catalog.where(early))
    add_song_records(wh, catalog.where(~early), "songs with a year")
    return wh.table(SONGPLAYS)


def erase_cancelled_users_job(spark: SparkSession, root: str) -> DataFrame:
    """Erase every user who cancelled from the loaded tables."""
    wh = Warehouse(spark)
    _log_and_fact(wh, read_table(spark, root, "log_events"), read_table(spark, root, "song_catalog"))
    wh.replace(USERS, star.users(wh.table(STAGING_EVENTS)), validate=False)
    wh.replace(TIME, star.time_dim(wh.table(SONGPLAYS)), validate=False)
    return erase_users(wh, cancelled_users(wh))


def tastes_by_listener_group_job(spark: SparkSession, root: str) -> DataFrame:
    """From which decades are the songs that each group of listeners plays?"""
    wh = Warehouse(spark)
    load_new_days(wh, read_table(spark, root, "log_events"), read_table(spark, root, "song_catalog"))
    return wh.sql(TASTES_QUERY)
