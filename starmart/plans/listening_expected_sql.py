"""SQL stating the expected results of the listening reports, for checking them on another engine.

Standalone DuckDB queries over the raw tables registered under their own
names.  ``start_time`` is ``ts`` truncated to whole seconds from the epoch,
and the staged user id is the trimmed text as an integer (empty gives NULL).
"""

_START = "make_timestamp(({ms} // 1000) * 1000000)"
_UID = "CAST(NULLIF(trim(userid), '') AS INTEGER)"

ROW_COUNT_SQL = "SELECT count(*) AS rows FROM log_events"

TOP_SONGS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, song, artist NULLS FIRST) AS INTEGER) AS rank,
       song, artist, count(*) AS plays
FROM log_events
WHERE page = 'NextSong' AND song IS NOT NULL
GROUP BY song, artist
ORDER BY rank
LIMIT 10"""

DAILY_ACTIVE_USERS_SQL = f"""
WITH p AS (
  SELECT CAST({_START.format(ms='ts')} AS DATE) AS play_date, {_UID} AS userid, level
  FROM log_events WHERE page = 'NextSong'
)
SELECT play_date, count(DISTINCT userid) AS users, count(*) AS plays,
       count(DISTINCT userid) FILTER (WHERE level = 'paid') AS paid_users
FROM p GROUP BY play_date"""

LEVEL_CONVERSIONS_SQL = f"""
WITH p AS (
  SELECT {_UID} AS userid, ts, level FROM log_events WHERE page = 'NextSong'
), u AS (
  SELECT * FROM p WHERE userid IS NOT NULL
), first_free AS (
  SELECT userid, min(ts) AS free_ts FROM u WHERE level = 'free' GROUP BY userid
), converted AS (
  SELECT u.userid, f.free_ts, min(u.ts) AS paid_ts
  FROM u JOIN first_free f USING (userid)
  WHERE u.level = 'paid' AND u.ts > f.free_ts
  GROUP BY u.userid, f.free_ts
)
SELECT userid, {_START.format(ms='free_ts')} AS first_free,
       {_START.format(ms='paid_ts')} AS converted_at
FROM converted"""

CHURNED_USERS_SQL = f"""
WITH e AS (
  SELECT {_UID} AS userid, ts, level, page FROM log_events
), c AS (
  SELECT userid, min(ts) AS cts FROM e
  WHERE page = 'Cancellation Confirmation' AND userid IS NOT NULL GROUP BY userid
), cl AS (
  SELECT c.userid, c.cts, max(e.level) AS level
  FROM c JOIN e ON e.userid = c.userid AND e.ts = c.cts AND e.page = 'Cancellation Confirmation'
  GROUP BY c.userid, c.cts
), pb AS (
  SELECT c.userid, count(e.ts) AS n
  FROM c LEFT JOIN e ON e.userid = c.userid AND e.page = 'NextSong' AND e.ts < c.cts
  GROUP BY c.userid
)
SELECT cl.userid, {_START.format(ms='cl.cts')} AS cancelled_at, cl.level, pb.n AS plays_before
FROM cl JOIN pb USING (userid)"""

SONG_CATALOG_CONFLICTS_SQL = """
SELECT 'song' AS kind, song_id AS id, count(*) AS versions
FROM (SELECT DISTINCT * FROM song_catalog) GROUP BY song_id HAVING count(*) > 1
UNION ALL
SELECT 'artist_location', artist_id, count(*)
FROM (SELECT DISTINCT artist_id, artist_location FROM song_catalog)
GROUP BY artist_id HAVING count(*) > 1"""

SESSIONS_SUMMARY_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM log_events),
s AS (SELECT sessionid, {_UID} AS uid, ts, page FROM d)
SELECT sessionid, uid AS userid,
       {_START.format(ms='min(ts)')} AS first_event, {_START.format(ms='max(ts)')} AS last_event,
       max(ts) // 1000 - min(ts) // 1000 AS duration_seconds,
       count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM s GROUP BY sessionid, uid"""

_LEVEL_ORDER = "ts, CASE level WHEN 'free' THEN 0 WHEN 'paid' THEN 1 ELSE 2 END, level"

USERS_LEVEL_HISTORY_SQL = f"""
WITH p AS (
  SELECT DISTINCT {_UID} AS userid, ts, level FROM log_events WHERE page = 'NextSong'
), o AS (
  SELECT *, lag(level) OVER (PARTITION BY userid ORDER BY {_LEVEL_ORDER}) AS prev
  FROM p WHERE userid IS NOT NULL
), s AS (
  SELECT * FROM o WHERE prev IS NULL OR prev <> level
), w AS (
  SELECT userid, level, ts, lead(ts) OVER (PARTITION BY userid ORDER BY {_LEVEL_ORDER}) AS nts
  FROM s
)
SELECT userid, level, {_START.format(ms='ts')} AS valid_from, {_START.format(ms='nts')} AS valid_to,
       nts IS NULL AS is_current
FROM w"""

UPSERT_USERS_LATEST_SQL = f"""
WITH p AS (
  SELECT {_UID} AS userid, ts, level, firstname, lastname, gender
  FROM log_events WHERE page = 'NextSong'
), r AS (
  SELECT *, row_number() OVER (
    PARTITION BY userid
    ORDER BY ts DESC, level DESC NULLS LAST, firstname DESC NULLS LAST,
             lastname DESC NULLS LAST, gender DESC NULLS LAST) AS rn
  FROM p WHERE userid IS NOT NULL
)
SELECT userid, firstname AS first_name, lastname AS last_name, gender, level,
       {_START.format(ms='ts')} AS updated_at
FROM r WHERE rn = 1"""

PLAYS_PER_HOUR_SQL = f"""
SELECT date_trunc('hour', {_START.format(ms='ts')}) AS window_start,
       date_trunc('hour', {_START.format(ms='ts')}) + INTERVAL 1 HOUR AS window_end,
       count(*) AS plays
FROM log_events WHERE page = 'NextSong'
GROUP BY 1, 2"""

DISTINCT_LOG_ROWS_SQL = "SELECT DISTINCT * FROM log_events"

WEEKLY_RETENTION_SQL = f"""
WITH weeks AS (
  SELECT DISTINCT {_UID} AS userid,
         CAST(date_trunc('week', {_START.format(ms='ts')}) AS DATE) AS week
  FROM log_events WHERE page = 'NextSong' AND {_UID} IS NOT NULL
), cohorts AS (
  SELECT userid, min(week) AS cohort_week FROM weeks GROUP BY userid
), sizes AS (
  SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY cohort_week
), active AS (
  SELECT c.cohort_week, CAST((w.week - c.cohort_week) / 7 AS INTEGER) AS weeks_since,
         count(*) AS users
  FROM weeks w JOIN cohorts c USING (userid) GROUP BY 1, 2
)
SELECT a.cohort_week, a.weeks_since, a.users, s.cohort_size,
       a.users / s.cohort_size AS retention
FROM active a JOIN sizes s USING (cohort_week)"""

CATALOG_MATCH_RATE_BY_DAY_SQL = f"""
WITH keys AS (
  SELECT DISTINCT title, artist_name, CAST(duration AS DECIMAL(18,0)) AS duration FROM song_catalog
), p AS (
  SELECT song, artist, CAST(length AS DECIMAL(18,0)) AS length,
         CAST({_START.format(ms='ts')} AS DATE) AS play_date
  FROM log_events WHERE page = 'NextSong'
), m AS (
  SELECT p.play_date, k.title IS NOT NULL AS hit
  FROM p LEFT JOIN keys k ON p.song = k.title AND p.artist = k.artist_name AND p.length = k.duration
)
SELECT play_date, count(*) AS plays, count(*) FILTER (WHERE hit) AS matched_plays,
       count(*) FILTER (WHERE hit) / count(*) AS match_rate
FROM m GROUP BY play_date"""

SONG_SKIPS_SQL = """
WITH p AS (
  SELECT sessionid, ts, song, artist, round(length) AS length
  FROM (SELECT DISTINCT * FROM log_events) WHERE page = 'NextSong'
), followed AS (
  SELECT *, min(ts) OVER (PARTITION BY sessionid ORDER BY ts
                          RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_ts
  FROM p
)
SELECT song, artist, count(*) AS plays, count(next_ts) AS followed,
       count(*) FILTER (WHERE next_ts < ts + 1000 * length) AS skipped
FROM followed WHERE song IS NOT NULL AND artist IS NOT NULL AND length IS NOT NULL
GROUP BY song, artist"""

ARTIST_PAYOUTS_SQL = f"""
WITH p AS (
  SELECT strftime({_START.format(ms='ts')}, '%Y-%m') AS payout_month, {_UID} AS userid, artist
  FROM (SELECT DISTINCT * FROM log_events)
  WHERE page = 'NextSong' AND level = 'paid' AND artist IS NOT NULL
), shares AS (
  SELECT *, 1.0::DOUBLE / count(*) OVER (PARTITION BY payout_month, userid) AS share
  FROM p WHERE userid IS NOT NULL
)
SELECT payout_month, artist, count(DISTINCT userid) AS listeners, count(*) AS plays, sum(share) AS payout
FROM shares GROUP BY payout_month, artist"""

RESCUED_PLAYS_SQL = """
WITH p AS (
  SELECT song, artist, CAST(round(length) AS BIGINT) AS length FROM log_events WHERE page = 'NextSong'
), s AS (
  SELECT title, artist_name, song_id, CAST(round(duration) AS BIGINT) AS duration FROM song_catalog
), missed AS (
  SELECT song, artist, length, count(*) AS plays FROM p
  WHERE song IS NOT NULL AND artist IS NOT NULL AND length IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM s WHERE s.title = p.song AND s.artist_name = p.artist AND s.duration = p.length)
  GROUP BY song, artist, length
)
SELECT song, artist, length, plays, song_id AS songid, duration - length AS seconds_off
FROM missed JOIN s ON lower(trim(title)) = lower(trim(song)) AND lower(trim(artist_name)) = lower(trim(artist))
                  AND abs(duration - length) <= 2
QUALIFY row_number() OVER (PARTITION BY song, artist, length
                           ORDER BY abs(duration - length), song_id, duration - length) = 1"""

SONGS_PLAYED_TOGETHER_SQL = """
WITH heard AS (
  SELECT DISTINCT sessionid, song, artist FROM log_events
  WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL
), shared AS (
  SELECT a.song, a.artist, b.song AS other_song, b.artist AS other_artist, count(*) AS sessions
  FROM heard a JOIN heard b ON a.sessionid = b.sessionid AND (a.song, a.artist) <> (b.song, b.artist)
  GROUP BY ALL
)
SELECT song, artist, CAST(row_number() OVER (PARTITION BY song, artist
         ORDER BY sessions DESC, other_song, other_artist) AS INTEGER) AS rank, other_song, other_artist, sessions
FROM shared QUALIFY rank <= 5"""
