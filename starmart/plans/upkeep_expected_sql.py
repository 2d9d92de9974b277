"""SQL stating the expected results of the star's upkeep jobs, written for DuckDB over the raw tables."""

from starmart.plans.star_expected_sql import STAR_ROW_COUNTS_SQL, STAR_TABLES_CTE


def _counts_before(day: str | None) -> str:
    log = f"(SELECT * FROM log_events WHERE log_date < DATE '{day}')" if day else "log_events"
    return STAR_ROW_COUNTS_SQL.replace("FROM log_events", f"FROM {log}")


REFRESH_BETWEEN_DAY_LOADS_SQL = f"""
SELECT 1 AS step, * FROM ({_counts_before('2026-02-01')})
UNION ALL SELECT 2, * FROM ({_counts_before('2026-02-15')})
UNION ALL SELECT 3, * FROM ({_counts_before(None)})
"""

RESUME_IN_NEW_APPLICATION_SQL = f"""
SELECT table_name, found.row_count AS rows_found, total.row_count
FROM ({_counts_before('2026-02-15')}) found JOIN ({_counts_before(None)}) total USING (table_name)
"""

ERASE_CANCELLED_USERS_SQL = f"""WITH {STAR_TABLES_CTE},
gone AS (SELECT DISTINCT userid FROM staged_events WHERE page = 'Cancellation Confirmation' AND userid IS NOT NULL),
rows_of AS (
  SELECT 'staging_events' AS table_name, userid FROM staged_events
  UNION ALL SELECT 'songplays', userid FROM songplays
  UNION ALL SELECT 'users', userid FROM users
  UNION ALL SELECT 'time', userid FROM songplays)
SELECT table_name, count(gone.userid) AS rows_removed, count(*) - count(gone.userid) AS rows_left
FROM rows_of LEFT JOIN gone USING (userid) GROUP BY table_name
"""

TASTES_BY_LISTENER_GROUP_SQL = f"""WITH {STAR_TABLES_CTE}
SELECT strftime(start_time, '%Y-%m') AS play_month,
       (SELECT max(gender) FROM users u WHERE u.userid = p.userid) AS gender, level,
       (SELECT CASE WHEN max(year) <> 0 THEN max(year) // 10 * 10 END FROM songs s WHERE s.songid = p.songid) AS decade,
       count(*) AS plays, count(DISTINCT userid) AS listeners
FROM songplays p GROUP BY ALL
"""
