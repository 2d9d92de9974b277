"""Listening reports over the raw log and catalog under a data root.

Each ``*_job(spark, root)`` reads the raw tables it needs and returns the
report as a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import digits_to_int
from starmart.operators import companions, listening, song_reports, star
from starmart.operators.loaders import Warehouse
from starmart.operators.staging import stage_events, stage_songs
from starmart.sources.tables import read_table
from starmart.operators.users_current import merge_users_current, users_current


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "log_events")


def _staged(spark: SparkSession, root: str) -> DataFrame:
    return stage_events(_log(spark, root))


def _traced_fact(spark: SparkSession, root: str) -> DataFrame:
    return star.songplays_traced(_staged(spark, root),
                                 stage_songs(read_table(spark, root, "song_catalog")))


def row_count_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the listening log, repeats included."""
    return listening.row_count(_log(spark, root))


def top_songs_job(spark: SparkSession, root: str) -> DataFrame:
    """Ten most played songs by logged title and artist."""
    return listening.top_songs(_log(spark, root))


def top_artists_job(spark: SparkSession, root: str) -> DataFrame:
    """Ten catalog artists with the most songplays rows."""
    return listening.top_artists(_traced_fact(spark, root))


def daily_active_users_job(spark: SparkSession, root: str) -> DataFrame:
    """Listeners, plays and paying listeners per day."""
    return listening.daily_active_users(_staged(spark, root))


def plays_by_hour_weekday_job(spark: SparkSession, root: str) -> DataFrame:
    """Time-dimension rows per weekday and hour."""
    fact = _traced_fact(spark, root)
    return listening.plays_by_hour_weekday(star.time_dim(fact))


def unmatched_plays_job(spark: SparkSession, root: str) -> DataFrame:
    """Logged songs whose plays found no catalog record."""
    return listening.unmatched_plays(_traced_fact(spark, root))


def level_conversions_job(spark: SparkSession, root: str) -> DataFrame:
    """Users who moved from a free play to a later paid play."""
    return listening.level_conversions(_staged(spark, root))


def churned_users_job(spark: SparkSession, root: str) -> DataFrame:
    """Users who cancelled, when, on which level and plays before."""
    return listening.churned_users(_staged(spark, root))


def song_catalog_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    """Songs with disagreeing records and artists with several locations."""
    return listening.song_catalog_conflicts(read_table(spark, root, "song_catalog"))


def approx_distinct_listeners_per_day_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct listeners per day."""
    return listening.approx_distinct_listeners_per_day(_staged(spark, root))


def approx_play_length_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate play-length quantiles per subscription level."""
    return listening.approx_play_length_quantiles(_log(spark, root))


def approx_top_songs_job(spark: SparkSession, root: str) -> DataFrame:
    """Songs holding at least one percent of all plays."""
    return listening.heavy_hitter_songs(_log(spark, root), 0.01)


def sessions_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """One summary row per listening session."""
    return listening.sessions_summary(_log(spark, root), digits_to_int("userid", "userid"))


def users_level_history_job(spark: SparkSession, root: str) -> DataFrame:
    """One row per spell a user spent on one level."""
    return listening.level_history(_staged(spark, root))


def upsert_users_latest_job(spark: SparkSession, root: str) -> DataFrame:
    """Merge the log into users_current: one row per user with the attributes of the latest play."""
    wh = Warehouse(spark)
    merge_users_current(wh, _staged(spark, root))
    return users_current(wh)


def weekly_retention_job(spark: SparkSession, root: str) -> DataFrame:
    """Share of each first-play-week cohort still listening in later weeks."""
    return listening.weekly_retention(_staged(spark, root))


def catalog_match_rate_by_day_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily share of plays that found a catalog record: a check on the catalog's coverage."""
    return listening.catalog_match_rate_by_day(
        _staged(spark, root), stage_songs(read_table(spark, root, "song_catalog")))


def song_skips_job(spark: SparkSession, root: str) -> DataFrame:
    """How often listeners skip each song."""
    return song_reports.song_skips(_log(spark, root))


def artist_payouts_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly royalty statement per artist."""
    return song_reports.artist_payouts(_log(spark, root))


def rescued_plays_job(spark: SparkSession, root: str) -> DataFrame:
    """Catalog songs proposed for plays that narrowly missed them."""
    return song_reports.rescued_plays(_traced_fact(spark, root),
                                      stage_songs(read_table(spark, root, "song_catalog")))


def songs_played_together_job(spark: SparkSession, root: str) -> DataFrame:
    """The five songs most often played in the same sessions as each song."""
    return companions.songs_played_together(_log(spark, root))
