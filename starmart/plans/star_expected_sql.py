"""SQL stating the expected results of the star-schema jobs, for checking them on another engine.

Each constant is a standalone query over the raw tables registered as views
under their own names (log_events, song_catalog).  It states in plain SQL
what the matching Spark job returns.  The SQL is written for DuckDB: integer
division is ``//`` and ``dayofweek`` already counts Sunday as 0.
"""

# Staged log rows: numbers typed, length and registration rounded half away
# from zero to whole numbers, the textual user id as an integer.
_STAGED_EVENTS = """
staged_events AS (
  SELECT artist, auth, firstname, gender, CAST(iteminsession AS INTEGER) AS iteminsession,
         lastname, CAST(length AS DECIMAL(18,0)) AS length, level, location, method, page,
         CAST(registration AS DECIMAL(18,0)) AS registration,
         CAST(sessionid AS INTEGER) AS sessionid, song, CAST(status AS INTEGER) AS status,
         ts, useragent, CAST(NULLIF(trim(userid), '') AS INTEGER) AS userid
  FROM log_events
)"""

_STAGED_SONGS = """
staged_songs AS (
  SELECT CAST(num_songs AS INTEGER) AS num_songs, artist_id, artist_name,
         CAST(artist_latitude AS DECIMAL(18,0)) AS artist_latitude,
         CAST(artist_longitude AS DECIMAL(18,0)) AS artist_longitude,
         artist_location, song_id, title, CAST(duration AS DECIMAL(18,0)) AS duration,
         CAST(year AS INTEGER) AS year
  FROM song_catalog
)"""

_PLAYS = """
plays AS (
  SELECT *, make_timestamp((ts // 1000) * 1000000) AS start_time
  FROM staged_events WHERE page = 'NextSong'
)"""

_FACT = """
songplays AS (
  SELECT md5(CAST(p.sessionid AS VARCHAR) || strftime(p.start_time, '%Y-%m-%d %H:%M:%S')) AS playid,
         p.start_time, p.userid, p.level, s.song_id AS songid, s.artist_id AS artistid,
         p.sessionid, p.location, p.useragent AS user_agent,
         p.song, p.artist
  FROM plays p
  LEFT JOIN staged_songs s
    ON p.song = s.title AND p.artist = s.artist_name AND p.length = s.duration
)"""

_USERS = """
users AS (
  SELECT DISTINCT userid, firstname AS first_name, lastname AS last_name, gender, level
  FROM plays
)"""

_SONGS = """
songs AS (
  SELECT DISTINCT song_id AS songid, title, artist_id AS artistid, year, duration
  FROM staged_songs
)"""

_ARTISTS = """
artists AS (
  SELECT DISTINCT artist_id AS artistid, artist_name AS name, artist_location AS location,
         artist_latitude AS lattitude, artist_longitude AS longitude
  FROM staged_songs
)"""

_TIME = """
time_dim AS (
  SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour,
         CAST(day(start_time) AS INTEGER) AS day, CAST(week(start_time) AS INTEGER) AS week,
         CAST(month(start_time) AS VARCHAR) AS month, CAST(year(start_time) AS INTEGER) AS year,
         CAST(dayofweek(start_time) AS VARCHAR) AS weekday
  FROM songplays
)"""

STAR_TABLES_CTE = ",".join([_STAGED_EVENTS, _STAGED_SONGS, _PLAYS, _FACT, _USERS, _SONGS, _ARTISTS, _TIME])
_FACT_COLUMNS = "playid, start_time, userid, level, songid, artistid, sessionid, location, user_agent"

STAGE_EVENTS_SQL = f"WITH {_STAGED_EVENTS} SELECT * FROM staged_events"

STAGE_SONGS_SQL = f"WITH {_STAGED_SONGS} SELECT * FROM staged_songs"

SONGPLAYS_FACT_SQL = f"WITH {STAR_TABLES_CTE} SELECT {_FACT_COLUMNS} FROM songplays"

USERS_DIMENSION_SQL = f"WITH {STAR_TABLES_CTE} SELECT * FROM users"

SONGS_DIMENSION_SQL = f"WITH {STAR_TABLES_CTE} SELECT * FROM songs"

ARTISTS_DIMENSION_SQL = f"WITH {STAR_TABLES_CTE} SELECT * FROM artists"

TIME_DIMENSION_SQL = f"WITH {STAR_TABLES_CTE} SELECT * FROM time_dim"

STAR_ROW_COUNTS_SQL = f"""WITH {STAR_TABLES_CTE}
SELECT 'songplays' AS table_name, count(*) AS row_count FROM songplays
UNION ALL SELECT 'users', count(*) FROM users
UNION ALL SELECT 'songs', count(*) FROM songs
UNION ALL SELECT 'artists', count(*) FROM artists
UNION ALL SELECT 'time', count(*) FROM time_dim"""

CONSTRAINT_CHECK_SQL = f"""WITH {STAR_TABLES_CTE}
SELECT 'songplays' AS table_name, 'playid' AS column_name, 'not_null' AS rule,
       count(*) FILTER (WHERE playid IS NULL) AS violations FROM songplays
UNION ALL SELECT 'songplays', 'start_time', 'not_null', count(*) FILTER (WHERE start_time IS NULL) FROM songplays
UNION ALL SELECT 'songplays', 'userid', 'not_null', count(*) FILTER (WHERE userid IS NULL) FROM songplays
UNION ALL SELECT 'songplays', 'playid', 'max_length', count(*) FILTER (WHERE length(playid) > 32) FROM songplays
UNION ALL SELECT 'songplays', 'level', 'max_length', count(*) FILTER (WHERE length(level) > 256) FROM songplays
UNION ALL SELECT 'songplays', 'songid', 'max_length', count(*) FILTER (WHERE length(songid) > 256) FROM songplays
UNION ALL SELECT 'songplays', 'artistid', 'max_length', count(*) FILTER (WHERE length(artistid) > 256) FROM songplays
UNION ALL SELECT 'songplays', 'location', 'max_length', count(*) FILTER (WHERE length(location) > 256) FROM songplays
UNION ALL SELECT 'songplays', 'user_agent', 'max_length', count(*) FILTER (WHERE length(user_agent) > 256) FROM songplays
UNION ALL SELECT 'users', 'userid', 'not_null', count(*) FILTER (WHERE userid IS NULL) FROM users
UNION ALL SELECT 'users', 'first_name', 'max_length', count(*) FILTER (WHERE length(first_name) > 256) FROM users
UNION ALL SELECT 'users', 'last_name', 'max_length', count(*) FILTER (WHERE length(last_name) > 256) FROM users
UNION ALL SELECT 'users', 'gender', 'max_length', count(*) FILTER (WHERE length(gender) > 256) FROM users
UNION ALL SELECT 'users', 'level', 'max_length', count(*) FILTER (WHERE length(level) > 256) FROM users
UNION ALL SELECT 'songs', 'songid', 'not_null', count(*) FILTER (WHERE songid IS NULL) FROM songs
UNION ALL SELECT 'songs', 'songid', 'max_length', count(*) FILTER (WHERE length(songid) > 256) FROM songs
UNION ALL SELECT 'songs', 'title', 'max_length', count(*) FILTER (WHERE length(title) > 256) FROM songs
UNION ALL SELECT 'songs', 'artistid', 'max_length', count(*) FILTER (WHERE length(artistid) > 256) FROM songs
UNION ALL SELECT 'artists', 'artistid', 'not_null', count(*) FILTER (WHERE artistid IS NULL) FROM artists
UNION ALL SELECT 'artists', 'artistid', 'max_length', count(*) FILTER (WHERE length(artistid) > 256) FROM artists
UNION ALL SELECT 'artists', 'name', 'max_length', count(*) FILTER (WHERE length(name) > 256) FROM artists
UNION ALL SELECT 'artists', 'location', 'max_length', count(*) FILTER (WHERE length(location) > 256) FROM artists
UNION ALL SELECT 'time', 'start_time', 'not_null', count(*) FILTER (WHERE start_time IS NULL) FROM time_dim
UNION ALL SELECT 'time', 'month', 'max_length', count(*) FILTER (WHERE length(month) > 256) FROM time_dim
UNION ALL SELECT 'time', 'weekday', 'max_length', count(*) FILTER (WHERE length(weekday) > 256) FROM time_dim"""

KEY_AUDIT_SQL = f"""WITH {STAR_TABLES_CTE}
SELECT 'songplays' AS table_name, playid AS key_value, count(*) AS occurrences
FROM songplays WHERE playid IS NOT NULL GROUP BY playid HAVING count(*) > 1
UNION ALL
SELECT 'users', CAST(userid AS VARCHAR), count(*) FROM users
WHERE userid IS NOT NULL GROUP BY userid HAVING count(*) > 1
UNION ALL
SELECT 'songs', songid, count(*) FROM songs
WHERE songid IS NOT NULL GROUP BY songid HAVING count(*) > 1
UNION ALL
SELECT 'time', strftime(start_time, '%Y-%m-%d %H:%M:%S'), count(*) FROM time_dim
WHERE start_time IS NOT NULL GROUP BY start_time HAVING count(*) > 1"""

APPEND_USERS_TWICE_SQL = f"WITH {STAR_TABLES_CTE} SELECT * FROM users UNION ALL SELECT * FROM users"

CLEAR_STAGING_SQL = f"WITH {_STAGED_EVENTS} SELECT * FROM staged_events WHERE false"

INCREMENTAL_SONGPLAYS_SQL = f"""WITH {_STAGED_EVENTS.replace("FROM log_events", "FROM log_events WHERE log_date = DATE '2026-02-15'")},
{_STAGED_SONGS}, {_PLAYS}, {_FACT}
SELECT {_FACT_COLUMNS} FROM songplays"""

TOP_ARTISTS_SQL = f"""WITH {STAR_TABLES_CTE}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, artistid) AS INTEGER) AS rank,
       artistid, count(*) AS plays
FROM songplays WHERE artistid IS NOT NULL
GROUP BY artistid
ORDER BY rank LIMIT 10"""

PLAYS_BY_HOUR_WEEKDAY_SQL = f"""WITH {STAR_TABLES_CTE}
SELECT weekday, hour, count(*) AS plays FROM time_dim GROUP BY weekday, hour"""

UNMATCHED_PLAYS_SQL = f"""WITH {STAR_TABLES_CTE}
SELECT song, artist, count(*) AS plays FROM songplays WHERE songid IS NULL GROUP BY song, artist"""

QUARANTINE_BAD_EVENTS_SQL = r"""
WITH tagged AS (
  SELECT *,
    CASE
      WHEN NOT (userid IS NULL OR trim(userid) = '' OR regexp_matches(trim(userid), '^[0-9]+$')) THEN 'bad_userid'
      WHEN page IS NULL THEN 'null_page'
      WHEN lower(page) = 'nextsong' AND page <> 'NextSong' THEN 'page_case'
      WHEN page = 'NextSong' AND (userid IS NULL OR trim(userid) = '' OR sessionid IS NULL) THEN 'play_without_user'
      WHEN coalesce(length(artist) > 256, false) OR coalesce(length(auth) > 256, false)
        OR coalesce(length(firstname) > 256, false) OR coalesce(length(gender) > 256, false)
        OR coalesce(length(lastname) > 256, false) OR coalesce(length(level) > 256, false)
        OR coalesce(length(location) > 256, false) OR coalesce(length(method) > 256, false)
        OR coalesce(length(page) > 256, false) OR coalesce(length(song) > 256, false)
        OR coalesce(length(useragent) > 256, false) OR coalesce(length(userid) > 256, false)
        THEN 'too_long'
    END AS reason
  FROM log_events
)
SELECT * FROM tagged WHERE reason IS NOT NULL"""
