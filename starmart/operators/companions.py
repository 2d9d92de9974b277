"""Songs that are played in the same listening sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.skew import join_groups
from starmart.operators.star import PLAY_PAGE
from starmart.session import stored

#: Songs of one session that a task pairs with all others of it; larger sessions are split.
SESSION_PART = 1000


def songs_played_together(log: DataFrame, companions: int = 5, session_part: int = SESSION_PART) -> DataFrame:
    """Per song, the ``companions`` other songs that share the most sessions with it.

    A song is a distinct (``song``, ``artist``) text pair of a play.  How often
    or when it was played in a session does not matter.  Equal companions are
    ordered by title, then artist.  Songs are numbered in that order first, so
    pairs are counted as two numbers each, once for both songs, partly before they are shuffled.  The
    pairs of a session with more than ``session_part`` songs are made by several
    tasks, each for a part of its songs.
    """
    plays = log.where((F.col("page") == PLAY_PAGE) & F.col("song").isNotNull() & F.col("artist").isNotNull()
                      & F.col("sessionid").isNotNull()).select("sessionid", "song", "artist").distinct()
    songs = stored(plays.select("song", "artist").distinct().sort("song", "artist")
                   .withColumn("id", F.monotonically_increasing_id()), "songs")
    heard = stored(plays.join(songs, ["song", "artist"]).select("sessionid", "id"), "session-songs")
    large = heard.groupBy("sessionid").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > session_part)
    large = large.select("sessionid", F.ceil(F.col("n") / session_part).cast("int").alias("parts"))
    sized = join_groups(heard, large, ["sessionid"]).select(
        "sessionid", "id", F.coalesce("parts", F.lit(1)).alias("parts"))

    one = sized.select("sessionid", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int").alias("part"), F.col("id").alias("a"))
    other = sized.select("sessionid", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
                         F.col("id").alias("b"))
    counted = one.join(other, ["sessionid", "part"]).where("a < b").groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("sessions"))
    both = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    shared = counted.select(F.explode(both).alias("pair"), "sessions").select("pair.*", "sessions")
    rank = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("sessions"), "b"))
    best = shared.withColumn("rank", rank).where(F.col("rank") <= companions)
    return (best.join(songs.toDF("song", "artist", "a"), "a")
            .join(songs.toDF("other_song", "other_artist", "b"), "b")
            .select("song", "artist", "rank", "other_song", "other_artist", "sessions"))
