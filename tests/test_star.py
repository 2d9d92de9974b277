"""Star-schema jobs against their expected-result SQL, plus the load invariants."""

from __future__ import annotations

import pytest

from starmart.operators.quality import LoadRejected
from starmart.plans import star_load
from starmart.plans import star_expected_sql as ref
from tests.oracle import assert_matches_sql

STAR_INPUTS = ["log_events", "song_catalog"]

CASES = [
    (star_load.stage_events_job, ref.STAGE_EVENTS_SQL),
    (star_load.stage_songs_job, ref.STAGE_SONGS_SQL),
    (star_load.songplays_fact_job, ref.SONGPLAYS_FACT_SQL),
    (star_load.users_dimension_job, ref.USERS_DIMENSION_SQL),
    (star_load.songs_dimension_job, ref.SONGS_DIMENSION_SQL),
    (star_load.artists_dimension_job, ref.ARTISTS_DIMENSION_SQL),
    (star_load.time_dimension_job, ref.TIME_DIMENSION_SQL),
    (star_load.build_star_job, ref.STAR_ROW_COUNTS_SQL),
    (star_load.require_rows_job, ref.STAR_ROW_COUNTS_SQL),
    (star_load.constraint_check_job, ref.CONSTRAINT_CHECK_SQL),
    (star_load.key_audit_job, ref.KEY_AUDIT_SQL),
    (star_load.reload_songplays_job, ref.SONGPLAYS_FACT_SQL),
    (star_load.append_users_twice_job, ref.APPEND_USERS_TWICE_SQL),
    (star_load.clear_staging_job, ref.CLEAR_STAGING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_star_job_matches_expected_sql(spark, sf_mid, job, sql):
    assert_matches_sql(job(spark, sf_mid), sql, sf_mid, STAR_INPUTS)


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_quarantine_matches_expected_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_matches_sql(star_load.quarantine_bad_events_job(spark, root),
                       ref.QUARANTINE_BAD_EVENTS_SQL, root, STAR_INPUTS)


KEEPS_NULL_KEYS = [
    (star_load.songplays_fact_job, ref.SONGPLAYS_FACT_SQL), (star_load.users_dimension_job, ref.USERS_DIMENSION_SQL),
    (star_load.time_dimension_job, ref.TIME_DIMENSION_SQL), (star_load.append_users_twice_job, ref.APPEND_USERS_TWICE_SQL)]


@pytest.mark.parametrize("job,sql", KEEPS_NULL_KEYS, ids=[c[0].__name__ for c in KEEPS_NULL_KEYS])
def test_single_table_jobs_keep_rows_without_keys(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir, STAR_INPUTS)


@pytest.mark.parametrize("job", [star_load.build_star_job, star_load.reload_songplays_job])
def test_full_loads_reject_rows_without_keys(spark, odd_dir, job):
    with pytest.raises(LoadRejected):
        job(spark, odd_dir).collect()
