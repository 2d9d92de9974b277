"""Listening analytics over the log and the star tables.

Every report is built from aggregates (partial on the map side, so a user or
song holding a large share of the rows is pre-combined before the shuffle)
and from joins against per-user or per-day summaries.  No report gathers one
user's whole history into a single task: where order matters
(``level_history``) plays are ordered only within short time buckets and
only one summary row per bucket is ordered per user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.skew import join_groups
from starmart.functions import epoch_ms_to_start_time
from starmart.operators.star import PLAY_PAGE


def _plays(log: DataFrame) -> DataFrame:
    return log.where(F.col("page") == F.lit(PLAY_PAGE))


def row_count(log: DataFrame) -> DataFrame:
    """One row: the number of rows, repeats included."""
    return log.agg(F.count(F.lit(1)).alias("rows"))


def _ranked_top(counts: DataFrame, n: int, order: list) -> DataFrame:
    """The ``n`` first rows of ``counts`` under ``order``, numbered from 1.

    ``orderBy().limit()`` plans as a per-partition top-n followed by a merge
    of those few rows, so no full sort or single-task shuffle happens.
    """
    top = counts.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_songs(log: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most played (song, artist) pairs as logged, ranked from 1."""
    counts = (_plays(log).where(F.col("song").isNotNull())
              .groupBy("song", "artist").agg(F.count(F.lit(1)).alias("plays")))
    order = [F.col("plays").desc(), F.col("song").asc(), F.col("artist").asc_nulls_first()]
    return _ranked_top(counts, n, order).select("rank", "song", "artist", "plays")


def top_artists(fact: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` catalog artists with the most fact rows, ranked from 1."""
    counts = (fact.where(F.col("artistid").isNotNull())
              .groupBy("artistid").agg(F.count(F.lit(1)).alias("plays")))
    order = [F.col("plays").desc(), F.col("artistid").asc()]
    return _ranked_top(counts, n, order).select("rank", "artistid", "plays")


def daily_active_users(staged_events: DataFrame) -> DataFrame:
    """Per play date: distinct listeners, plays and distinct paying listeners."""
    p = _plays(staged_events).withColumn(
        "play_date", F.to_date(epoch_ms_to_start_time("ts")))
    per_user = p.groupBy("play_date", "userid").agg(
        F.count(F.lit(1)).alias("plays"), F.max(F.col("level").eqNullSafe("paid")).alias("paid"))
    known = F.col("userid").isNotNull()
    return per_user.groupBy("play_date").agg(
        F.count("userid").alias("users"), F.sum("plays").alias("plays"),
        F.count_if(known & F.col("paid")).alias("paid_users"))


def approx_distinct_listeners_per_day(staged_events: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per play date, a HyperLogLog estimate of distinct listeners.

    Each day keeps one fixed-size, mergeable HLL sketch whatever the log's
    size; lg_k 14 (about 0.8% standard error) keeps estimates well inside 5%.
    """
    p = _plays(staged_events).withColumn(
        "play_date", F.to_date(epoch_ms_to_start_time("ts")))
    return p.groupBy("play_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("userid", lg_k)).cast("bigint").alias("users"))


def plays_by_hour_weekday(time_rows: DataFrame) -> DataFrame:
    """Number of time-dimension rows per (weekday, hour)."""
    return time_rows.groupBy("weekday", "hour").agg(F.count(F.lit(1)).alias("plays"))


def unmatched_plays(traced_fact: DataFrame) -> DataFrame:
    """Logged (song, artist) pairs whose plays matched no catalog record."""
    return (traced_fact.where(F.col("songid").isNull())
            .groupBy("song", "artist").agg(F.count(F.lit(1)).alias("plays")))


def level_conversions(staged_events: DataFrame) -> DataFrame:
    """Users with a free play followed later by a paid play.

    first_free is the earliest free play; converted_at the earliest paid play
    after it.  Both come from aggregates: the per-user first free time is a
    one-row-per-user summary joined back to the paid plays.
    """
    p = _plays(staged_events).where(F.col("userid").isNotNull()).select("userid", "ts", "level")
    first_free = (p.where(F.col("level") == "free")
                  .groupBy("userid").agg(F.min("ts").alias("free_ts")))
    converted = (join_groups(p.where(F.col("level") == "paid"), first_free, ["userid"], "inner")
                 .where(F.col("ts") > F.col("free_ts"))
                 .groupBy("userid", "free_ts").agg(F.min("ts").alias("paid_ts")))
    return converted.select(
        "userid",
        epoch_ms_to_start_time("free_ts").alias("first_free"),
        epoch_ms_to_start_time("paid_ts").alias("converted_at"))


CANCEL_PAGE = "Cancellation Confirmation"


def churned_users(staged_events: DataFrame) -> DataFrame:
    """Users who confirmed a cancellation: when, on which level, plays before it."""
    e = staged_events.where(F.col("userid").isNotNull())
    cancels = (e.where(F.col("page") == CANCEL_PAGE).groupBy("userid").agg(
        F.min("ts").alias("cancel_ts"),
        # Level of the earliest cancellation row; the greatest level on a tie.
        F.max_by("level", F.struct((-F.col("ts")).alias("neg_ts"), F.col("level"))).alias("level"),
    ))
    before = (join_groups(_plays(e).select("userid", "ts"), cancels.select("userid", "cancel_ts"), ["userid"], "inner")
              .where(F.col("ts") < F.col("cancel_ts"))
              .groupBy("userid").agg(F.count(F.lit(1)).alias("plays_before")))
    return (cancels.join(before, "userid", "left")
            .select("userid", epoch_ms_to_start_time("cancel_ts").alias("cancelled_at"), "level",
                    F.coalesce("plays_before", F.lit(0)).cast("bigint").alias("plays_before")))


CATALOG_COLUMNS = ("num_songs", "artist_id", "artist_latitude", "artist_longitude",
                   "artist_location", "artist_name", "song_id", "title", "duration", "year")


def song_catalog_conflicts(catalog: DataFrame) -> DataFrame:
    """Songs with disagreeing records and artists with several location texts."""
    songs = (catalog.select(*CATALOG_COLUMNS).distinct()
             .groupBy("song_id").agg(F.count(F.lit(1)).alias("versions"))
             .where("versions > 1")
             .select(F.lit("song").alias("kind"), F.col("song_id").alias("id"), "versions"))
    locations = (catalog.select("artist_id", "artist_location").distinct()
                 .groupBy("artist_id").agg(F.count(F.lit(1)).alias("versions"))
                 .where("versions > 1")
                 .select(F.lit("artist_location").alias("kind"), F.col("artist_id").alias("id"),
                         "versions"))
    return songs.unionByName(locations)


def sessions_summary(log: DataFrame, staged_userid) -> DataFrame:
    """One row per (session, user): time span, distinct events and plays.

    ``staged_userid`` is the expression turning the log's text user id into
    the staged integer.  Exact repeated rows count once.  Repeats are removed
    by a shuffle on the whole row, which spreads evenly whatever the
    sessions' sizes, and the per-session figures then combine on the map
    side, so even a session holding a large share of the log is never
    gathered into one task unreduced.
    """
    distinct_rows = log.distinct()
    s = distinct_rows.withColumn("uid", staged_userid)
    g = s.groupBy("sessionid", "uid").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("page") == PLAY_PAGE).alias("plays"))
    first = epoch_ms_to_start_time("first_ts")
    last = epoch_ms_to_start_time("last_ts")
    return g.select(
        F.col("sessionid").cast("bigint").alias("sessionid"), F.col("uid").alias("userid"),
        first.alias("first_event"), last.alias("last_event"),
        _whole_seconds_between("first_ts", "last_ts").alias("duration_seconds"),
        F.col("events").cast("bigint"), F.col("plays").cast("bigint"))


def _whole_seconds_between(first_ms: str, last_ms: str) -> F.Column:
    """Seconds between two epoch-ms times, each first truncated to whole seconds."""
    a, b = F.col(first_ms), F.col(last_ms)
    return (((b - b % 1000) - (a - a % 1000)) / 1000).cast("bigint")


def _level_rank(level: F.Column) -> F.Column:
    """Order of levels at an equal time: free first, then paid, then any other."""
    return F.when(level == "free", 0).when(level == "paid", 1).otherwise(2)


def level_history(staged_events: DataFrame, bucket_ms: int = 60_000) -> DataFrame:
    """Slowly changing users dimension: one row per spell on one level.

    Plays are ordered per user by (ts, free before paid).  A spell starts at a
    play whose level differs from the previous play's.  No task holds a
    user's whole history: plays are ordered only within (user, time bucket),
    which finds the changes inside each bucket, and each bucket is reduced to
    its first and last play; ordering those summaries per user finds the
    changes at bucket boundaries.  Spell starts are few, so the final per-user
    ordering that sets ``valid_to`` is small.
    """
    order = ["ts", "lrank", "level"]
    p = (_plays(staged_events).where(F.col("userid").isNotNull())
         .select("userid", "ts", "level").distinct()
         .withColumn("lrank", _level_rank(F.col("level")))
         .withColumn("bucket", F.floor(F.col("ts") / F.lit(bucket_ms))))
    in_bucket = Window.partitionBy("userid", "bucket").orderBy(*order)
    inner_starts = (p.withColumn("prev_level", F.lag("level").over(in_bucket))
                    .where(F.col("prev_level").isNotNull() & (F.col("prev_level") != F.col("level")))
                    .select("userid", "level", "ts", "lrank"))

    key = F.struct(*order)
    summary = p.groupBy("userid", "bucket").agg(
        F.min(key).alias("first"), F.max_by("level", key).alias("last_level"))
    per_user = Window.partitionBy("userid").orderBy("bucket")
    boundary_starts = (summary.withColumn("prior", F.lag("last_level").over(per_user))
                       .where(F.col("prior").isNull() | (F.col("prior") != F.col("first.level")))
                       .select("userid", F.col("first.level").alias("level"),
                               F.col("first.ts").alias("ts"), F.col("first.lrank").alias("lrank")))

    starts = inner_starts.unionByName(boundary_starts)
    spells = Window.partitionBy("userid").orderBy(*order)
    nxt = F.lead("ts").over(spells)
    return starts.select(
        "userid", "level",
        epoch_ms_to_start_time("ts").alias("valid_from"),
        epoch_ms_to_start_time(nxt).alias("valid_to"),
        nxt.isNull().alias("is_current"))


def latest_user_rows(staged_events: DataFrame) -> DataFrame:
    """Per user, the attributes of the latest play (ts, then level and names).

    ``max`` over a struct compares field by field with NULL lowest, so this is
    one associative aggregate: merging slices in any order gives one answer.
    """
    p = _plays(staged_events).where(F.col("userid").isNotNull())
    return p.groupBy("userid").agg(F.max(F.struct(
        F.col("ts"), F.col("level"), F.col("firstname"), F.col("lastname"),
        F.col("gender"))).alias("latest"))


def merge_latest(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge two per-user ``latest`` summaries, keeping each user's later play."""
    return (current.unionByName(incoming).groupBy("userid")
            .agg(F.max("latest").alias("latest")))


def users_current_view(latest: DataFrame) -> DataFrame:
    """The users_current columns from a per-user ``latest`` summary."""
    return latest.select(
        "userid", F.col("latest.firstname").alias("first_name"),
        F.col("latest.lastname").alias("last_name"), F.col("latest.gender").alias("gender"),
        F.col("latest.level").alias("level"),
        epoch_ms_to_start_time("latest.ts").alias("updated_at"))


def approx_play_length_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of played length per level.

    ``percentile_approx`` keeps a bounded summary per group; its rank error
    is at most n / ``accuracy``.
    """
    p = _plays(log).where(F.col("length").isNotNull())
    q = F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy)
    return (p.groupBy("level").agg(F.count(F.lit(1)).alias("plays"), q.alias("q"))
            .select("level", "plays", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def heavy_hitter_songs(log: DataFrame, share: float = 0.01) -> DataFrame:
    """(song, artist) pairs holding at least ``share`` of all plays, with counts.

    Counting is a partial aggregation (each task pre-combines its rows), so
    the shuffle carries one row per pair per task; the counts are exact,
    which meets any approximate bound.
    """
    p = _plays(log).where(F.col("song").isNotNull())
    total = p.select(F.count(F.lit(1))).scalar()
    counts = p.groupBy("song", "artist").agg(F.count(F.lit(1)).alias("plays"))
    return counts.where(F.col("plays") >= F.lit(share) * total).select("song", "artist", "plays")


def weekly_retention(staged_events: DataFrame) -> DataFrame:
    """Listener retention by first-play week (weeks start on Monday, UTC).

    For each cohort (users whose first play falls in a week) and each later
    week: how many of the cohort played that week, and their share of the
    cohort.  Built from one row per (user, week), so a heavy listener costs
    no more than a light one after the first aggregation.
    """
    weeks = (_plays(staged_events).where(F.col("userid").isNotNull())
             .select("userid", F.to_date(F.date_trunc("week", epoch_ms_to_start_time("ts")))
                     .alias("week"))
             .distinct())
    cohorts = weeks.groupBy("userid").agg(F.min("week").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (weeks.join(cohorts, "userid")
              .withColumn("weeks_since",
                          (F.datediff("week", "cohort_week") / 7).cast("int"))
              .groupBy("cohort_week", "weeks_since").agg(F.count(F.lit(1)).alias("users")))
    return (active.join(sizes, "cohort_week")
            .select("cohort_week", "weeks_since", "users", "cohort_size",
                    (F.col("users") / F.col("cohort_size")).alias("retention")))


def catalog_match_rate_by_day(staged_events: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """Per play date: plays, plays that matched at least one catalog record, and the rate.

    Matching uses the fact's rule (title, artist name, rounded duration),
    against the catalog's distinct keys so repeated records do not count twice.
    """
    keys = staged_songs.select(F.col("title").alias("_t"), F.col("artist_name").alias("_a"),
                               F.col("duration").alias("_d"), F.lit(True).alias("_hit")).distinct()
    p = _plays(staged_events).select("song", "artist", "length", "ts")
    matched = p.join(keys, (p["song"] == keys["_t"]) & (p["artist"] == keys["_a"])
                     & (p["length"] == keys["_d"]), "left")
    return (matched.groupBy(F.to_date(epoch_ms_to_start_time("ts")).alias("play_date"))
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.count("_hit").alias("matched_plays"))
            .withColumn("match_rate", F.col("matched_plays") / F.col("plays")))
