"""The star schema: one fact (songplays) and four dimensions.

Each builder is a pure DataFrame transform over the staged tables; writing is
the loaders' job.  Plans stay declarative so Catalyst prunes columns, pushes
the play filter below the join and lets adaptive execution choose the join
strategy from runtime sizes (and split a hot song's partition when skewed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import calendar_parts, epoch_ms_to_start_time, play_id
from starmart.specs import SONGPLAYS

PLAY_PAGE = "NextSong"


def plays(staged_events: DataFrame) -> DataFrame:
    """Song plays: staged rows whose page is exactly 'NextSong'."""
    return staged_events.where(F.col("page") == F.lit(PLAY_PAGE))


def with_start_time(events: DataFrame) -> DataFrame:
    return events.withColumn("start_time", epoch_ms_to_start_time("ts"))


def songplays_traced(staged_events: DataFrame, staged_songs: DataFrame,
                     salt_buckets: int = 1, keep: tuple[str, ...] = ()) -> DataFrame:
    """The fact's columns plus the play's own song, artist and length text.

    Every play keeps one row per matching catalog record (repeats included),
    or one row with NULL ids when nothing matches on title, artist name and
    rounded duration.  NULL never matches.

    By default adaptive execution broadcasts a small catalog or splits a hot
    song's partition at run time.  ``salt_buckets`` > 1 spreads every song's
    plays over that many join partitions by a hash of the play, and repeats
    each catalog record once per bucket, so a song holding a large share of
    all plays is joined by many tasks whatever the session settings.
    ``keep`` names further columns of the events to return.
    """
    p = with_start_time(plays(staged_events)).select(
        "start_time", "ts", "userid", "level", "sessionid", "iteminsession", "location",
        "useragent", "song", "artist", "length", *keep)
    catalog = staged_songs.select(
        F.col("title").alias("_title"), F.col("artist_name").alias("_artist_name"),
        F.col("duration").alias("_duration"), "song_id", "artist_id")
    cond = ((p["song"] == catalog["_title"]) & (p["artist"] == catalog["_artist_name"])
            & (p["length"] == catalog["_duration"]))
    if salt_buckets > 1:
        p = p.withColumn("_salt", F.pmod(
            F.xxhash64("ts", "sessionid", "iteminsession", "userid"), F.lit(salt_buckets)))
        catalog = catalog.withColumn(
            "_salt_c", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salt_buckets - 1).cast("long"))))
        cond = cond & (p["_salt"] == catalog["_salt_c"])
    joined = p.join(catalog, cond, "left")
    return joined.select(
        play_id("sessionid", "start_time").alias("playid"),
        "start_time", "userid", "level",
        F.col("song_id").alias("songid"), F.col("artist_id").alias("artistid"),
        "sessionid", "location", F.col("useragent").alias("user_agent"),
        "song", "artist", "length", *keep)


def songplays(staged_events: DataFrame, staged_songs: DataFrame,
              salt_buckets: int = 1) -> DataFrame:
    """The songplays fact in its declared column order."""
    return songplays_traced(staged_events, staged_songs, salt_buckets).select(SONGPLAYS.names)


def users(staged_events: DataFrame) -> DataFrame:
    """Distinct user attributes seen on plays; a user on two levels has two rows."""
    return (plays(staged_events)
            .select(F.col("userid"), F.col("firstname").alias("first_name"),
                    F.col("lastname").alias("last_name"), "gender", "level")
            .distinct())


def songs(staged_songs: DataFrame) -> DataFrame:
    """Distinct song records of the catalog."""
    return (staged_songs
            .select(F.col("song_id").alias("songid"), "title",
                    F.col("artist_id").alias("artistid"), "year", "duration")
            .distinct())


def artists(staged_songs: DataFrame) -> DataFrame:
    """Distinct artist attributes of the catalog (``lattitude`` is the declared name)."""
    return (staged_songs
            .select(F.col("artist_id").alias("artistid"), F.col("artist_name").alias("name"),
                    F.col("artist_location").alias("location"),
                    F.col("artist_latitude").alias("lattitude"),
                    F.col("artist_longitude").alias("longitude"))
            .distinct())


def time_dim(fact: DataFrame) -> DataFrame:
    """Calendar parts of every fact row, repeats kept (the key may repeat)."""
    return fact.select(calendar_parts("start_time"))
