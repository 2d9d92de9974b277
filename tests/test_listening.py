"""Listening reports against expected-result SQL, and approximate reports against exact counts."""

from __future__ import annotations

import pytest

from starmart.plans import listening_reports as jobs
from starmart.plans import listening_expected_sql as ref
from starmart.plans import star_expected_sql as star_ref
from tests.oracle import assert_matches_sql, duckdb_rows

INPUTS = ["log_events", "song_catalog"]

CASES = [
    (jobs.row_count_job, ref.ROW_COUNT_SQL),
    (jobs.top_songs_job, ref.TOP_SONGS_SQL),
    (jobs.top_artists_job, star_ref.TOP_ARTISTS_SQL),
    (jobs.daily_active_users_job, ref.DAILY_ACTIVE_USERS_SQL),
    (jobs.plays_by_hour_weekday_job, star_ref.PLAYS_BY_HOUR_WEEKDAY_SQL),
    (jobs.unmatched_plays_job, star_ref.UNMATCHED_PLAYS_SQL),
    (jobs.level_conversions_job, ref.LEVEL_CONVERSIONS_SQL),
    (jobs.churned_users_job, ref.CHURNED_USERS_SQL),
    (jobs.song_catalog_conflicts_job, ref.SONG_CATALOG_CONFLICTS_SQL),
    (jobs.sessions_summary_job, ref.SESSIONS_SUMMARY_SQL),
    (jobs.users_level_history_job, ref.USERS_LEVEL_HISTORY_SQL),
    (jobs.upsert_users_latest_job, ref.UPSERT_USERS_LATEST_SQL),
    (jobs.weekly_retention_job, ref.WEEKLY_RETENTION_SQL),
    (jobs.catalog_match_rate_by_day_job, ref.CATALOG_MATCH_RATE_BY_DAY_SQL),
    (jobs.song_skips_job, ref.SONG_SKIPS_SQL),
    (jobs.artist_payouts_job, ref.ARTIST_PAYOUTS_SQL),
    (jobs.rescued_plays_job, ref.RESCUED_PLAYS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_expected_sql(spark, sf_mid, job, sql):
    assert_matches_sql(job(spark, sf_mid), sql, sf_mid, INPUTS)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_expected_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir, INPUTS)


def test_approx_listeners_within_five_percent(spark, sf_mid):
    exact = {r[0]: r[1] for r in duckdb_rows(ref.DAILY_ACTIVE_USERS_SQL, sf_mid, INPUTS)}
    approx = {r.play_date: r.users for r in jobs.approx_distinct_listeners_per_day_job(spark, sf_mid).collect()}
    assert set(approx) == set(exact)
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n


def test_approx_quantiles_within_rank_bound(spark, sf_mid):
    rows = duckdb_rows("SELECT level, length FROM log_events WHERE page = 'NextSong' AND length IS NOT NULL",
                       sf_mid, INPUTS)
    groups: dict = {}
    for level, length in rows:
        groups.setdefault(level, []).append(length)
    out = {r.level: r for r in jobs.approx_play_length_quantiles_job(spark, sf_mid).collect()}
    assert set(out) == set(groups)
    for level, values in groups.items():
        values.sort()
        n = len(values)
        assert out[level].plays == n
        for q, got in ((0.5, out[level].p50), (0.9, out[level].p90), (0.99, out[level].p99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, "estimate must be a value of the group"
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_heavy_hitters_meet_bounds(spark, sf_mid):
    rows = duckdb_rows("SELECT song, artist, count(*) FROM log_events WHERE page = 'NextSong' "
                       "AND song IS NOT NULL GROUP BY song, artist", sf_mid, INPUTS)
    n = sum(r[2] for r in rows)
    exact = {(r[0], r[1]): r[2] for r in rows}
    got = {(r.song, r.artist): r.plays for r in jobs.approx_top_songs_job(spark, sf_mid).collect()}
    for pair, c in exact.items():
        if c >= 0.01 * n:
            assert pair in got
    for pair, c in got.items():
        assert exact[pair] >= 0.009 * n
        assert abs(c - exact[pair]) <= 0.001 * n
