"""Reports on songs and artists: skips, royalty shares and catalog near misses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import epoch_ms_to_start_time
from starmart.operators.skew import join_groups
from starmart.operators.staging import stage_events
from starmart.operators.star import plays

_HOUR_MS = 3_600_000
#: Seconds by which a catalog record's duration may differ from a play it is proposed for.
LENGTH_TOLERANCE = 2


def next_play_times(played: DataFrame) -> DataFrame:
    """Per session and play time ``ts``, the session's next later play time (NULL for the last).

    Times are ordered within each hour of a session; the last one of an hour
    takes the first of the session's next hour with plays, so a session of any
    size is spread over many tasks.
    """
    times = played.select("sessionid", "ts", F.floor(F.col("ts") / _HOUR_MS).alias("hour")).distinct()
    hours = times.groupBy("sessionid", "hour").agg(F.min("ts").alias("first_ts"))
    hours = hours.select("sessionid", "hour", F.lead("first_ts").over(
        Window.partitionBy("sessionid").orderBy("hour")).alias("next_hour_ts"))
    within = Window.partitionBy("sessionid", "hour").orderBy("ts")
    return (times.withColumn("next_ts", F.lead("ts").over(within)).join(hours, ["sessionid", "hour"])
            .select("sessionid", "ts", F.coalesce("next_ts", "next_hour_ts").alias("next_ts")))


def song_skips(log: DataFrame) -> DataFrame:
    """Per logged song and artist: plays, those followed by another play, and those it cut short.

    A play is skipped when the session's next play starts before the song's
    length has passed.  Exact repeated log rows count once.
    """
    played = plays(stage_events(plays(log).distinct())).select("sessionid", "ts", "song", "artist", "length")
    named = played.dropna(subset=["song", "artist", "length"])
    cut_short = F.col("next_ts") - F.col("ts") < F.col("length") * 1000
    return named.join(next_play_times(played), ["sessionid", "ts"]).groupBy("song", "artist").agg(
        F.count(F.lit(1)).alias("plays"), F.count("next_ts").alias("followed"),
        F.count_if(cut_short).alias("skipped"))


def artist_payouts(log: DataFrame) -> DataFrame:
    """Monthly royalty statement: each paying listener's fee, split by their plays of each artist.

    A listener with paid plays in a month pays one unit for it, so a month's
    payouts add up to its number of paying listeners.  Exact repeated log rows
    count once.
    """
    paid = plays(log).where((F.col("level") == "paid") & F.col("artist").isNotNull()).distinct()
    month = F.date_format(epoch_ms_to_start_time("ts"), "yyyy-MM").alias("payout_month")
    shares = (stage_events(paid).where(F.col("userid").isNotNull())
              .groupBy(month, "userid", "artist").agg(F.count(F.lit(1)).alias("plays")))
    listeners = shares.groupBy("payout_month", "userid").agg(F.sum("plays").alias("all_plays"))
    split = join_groups(shares, listeners, ["payout_month", "userid"], "inner")
    return split.groupBy("payout_month", "artist").agg(
        F.count(F.lit(1)).alias("listeners"), F.sum("plays").alias("plays"),
        F.sum(F.col("plays") / F.col("all_plays")).alias("payout"))


def rescued_plays(traced_fact: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """Propose a catalog song for plays that missed it by letter case, outer spaces or a few seconds.

    Of several candidates the one closest in length wins, then the smallest
    song id.  Plays are counted per logged song, artist and length before the
    join, so a popular song is one row there.
    """
    def plain(name: str):
        return F.lower(F.trim(name))

    missed = (traced_fact.where(F.col("songid").isNull()).dropna(subset=["song", "artist", "length"])
              .groupBy("song", "artist", "length").agg(F.count(F.lit(1)).alias("plays"))
              .withColumns({"_title": plain("song"), "_name": plain("artist")}))
    catalog = staged_songs.select(plain("title").alias("_title"), plain("artist_name").alias("_name"),
                                  "song_id", "duration").distinct()
    off = (F.col("duration") - F.col("length")).cast("int")
    best = F.min(F.struct(F.abs(off).alias("distance"), "song_id", off.alias("off")))
    return (missed.join(catalog, ["_title", "_name"]).where(F.abs(off) <= LENGTH_TOLERANCE)
            .groupBy("song", "artist", "length", "plays").agg(best.alias("best"))
            .select("song", "artist", "length", "plays", F.col("best.song_id").alias("songid"),
                    F.col("best.off").alias("seconds_off")))
