"""Physical plans: no cartesian products or nested-loop joins, no per-row Python,
and filters and column selection pushed into the Parquet scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from starmart.plans import exploration, listening_reports, revenue, star_load

JOBS = [
    star_load.constraint_check_job, star_load.key_audit_job,
    listening_reports.top_songs_job, listening_reports.top_artists_job,
    listening_reports.daily_active_users_job, listening_reports.level_conversions_job,
    listening_reports.churned_users_job, listening_reports.sessions_summary_job,
    listening_reports.users_level_history_job, listening_reports.approx_top_songs_job,
    listening_reports.weekly_retention_job, listening_reports.catalog_match_rate_by_day_job,
    revenue.top_customers_by_month_job, revenue.revenue_running_by_day_job,
    exploration.decode_immigration_job, exploration.duplicate_check_job,
    exploration.table_cardinality_job, exploration.arrivals_vs_demographics_job,
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_has_no_cartesian_product_or_row_python(spark, sf_small, job):
    plan = plan_text(job(spark, sf_small))
    for op in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert op not in plan


def test_play_filter_and_columns_reach_the_scan(spark, sf_small):
    plan = plan_text(listening_reports.top_songs_job(spark, sf_small))
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong), IsNotNull(song)]" in plan
    assert "ReadSchema: struct<artist:string,page:string,song:string>" in plan


def test_fact_join_without_broadcast_keeps_plays_on_the_splittable_side(spark, sf_small):
    from starmart.operators import star
    from starmart.operators.staging import stage_events, stage_songs
    from starmart.sources.tables import read_table

    events = stage_events(read_table(spark, sf_small, "log_events"))
    songs = stage_songs(read_table(spark, sf_small, "song_catalog"))
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plain = plan_text(star.songplays(events, songs))
        salted = plan_text(star.songplays(events, songs, salt_buckets=8))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "SortMergeJoin" in plain and "LeftOuter" in plain
    left_keys = next(line for line in plain.splitlines() if line.startswith("Left keys"))
    assert "song" in left_keys and "artist" in left_keys and "length" in left_keys
    salted_keys = next(line for line in salted.splitlines() if line.startswith("Left keys"))
    assert "_salt" in salted_keys
