"""Streaming jobs: files arrive in two deliveries; the results equal the batch jobs."""

from __future__ import annotations

import json
import os
import shutil
import time

import pytest
from pyspark.sql import functions as F

from starmart.operators import star
from starmart.operators.loaders import Warehouse
from starmart.operators.staging import stage_events, stage_songs
from starmart.sources.tables import read_table
from starmart.streaming import logs as streaming
from tests.oracle import assert_same_rows


@pytest.fixture()
def deliveries(spark, sf_small, tmp_out):
    """The small log as JSON day folders, and a function delivering the next days."""
    log = read_table(spark, sf_small, "log_events")
    staging = os.path.join(tmp_out, "by_date")
    log.write.partitionBy("log_date").json(staging)
    days = sorted(d for d in os.listdir(staging) if d.startswith("log_date="))
    landing = os.path.join(tmp_out, "landing")

    def deliver(chunk):
        for d in chunk:
            y, m, dd = d.split("=")[1].split("-")
            target = os.path.join(landing, "log_data", y, m, dd)
            os.makedirs(os.path.dirname(target), exist_ok=True)
            shutil.move(os.path.join(staging, d), target)

    half = len(days) // 2
    return log, landing, [days[:half], days[half:]], deliver


def test_stream_songplays_equals_batch_after_restart(spark, sf_small, tmp_out, deliveries):
    log, landing, chunks, deliver = deliveries
    schema = log.drop("log_date").schema
    songs = stage_songs(read_table(spark, sf_small, "song_catalog"))
    wh, ck = Warehouse(spark), os.path.join(tmp_out, "ck")
    for chunk in chunks:
        deliver(chunk)
        # Each run opens the table anew, as a restarted application does.
        out = streaming.stream_songplays(spark, landing, schema, songs, Warehouse(spark, wh.location), ck)
    again = streaming.stream_songplays(spark, landing, schema, songs, Warehouse(spark, wh.location), ck)
    batch = star.songplays(stage_events(log), songs)
    assert_same_rows([tuple(r) for r in out.collect()], [tuple(r) for r in batch.collect()])
    assert again.count() == out.count()


def test_stream_hourly_counts_and_dedup(spark, tmp_out, deliveries):
    log, landing, chunks, deliver = deliveries
    schema = log.drop("log_date").schema
    hourly_sink, hourly_ck = os.path.join(tmp_out, "h"), os.path.join(tmp_out, "hck")
    dedup_sink, dedup_ck = os.path.join(tmp_out, "d"), os.path.join(tmp_out, "dck")
    for chunk in chunks:
        deliver(chunk)
        hourly = streaming.stream_plays_per_hour(spark, landing, schema, hourly_sink, hourly_ck)
        clean = streaming.stream_dedup_events(spark, landing, schema, dedup_sink, dedup_ck)
    start = star.with_start_time(log.where(F.col("page") == "NextSong"))
    expected = (start.groupBy(F.date_trunc("hour", F.col("start_time").cast("timestamp")))
                .count().collect())
    assert sorted(r[1] for r in expected) == sorted(r.plays for r in hourly.collect())
    assert clean.select(*log.columns).exceptAll(log.distinct()).count() == 0
    assert clean.count() == log.distinct().count()


def test_stream_users_latest_matches_batch_merge(spark, tmp_out, deliveries):
    from starmart.operators.users_current import merge_users_current, users_current

    log, landing, chunks, deliver = deliveries
    schema = log.drop("log_date").schema
    location, ck = Warehouse(spark).location, os.path.join(tmp_out, "uck")
    for chunk in chunks:
        deliver(chunk)
        streamed = streaming.stream_users_latest(spark, landing, schema, Warehouse(spark, location), ck)
    batch_wh = Warehouse(spark)
    merge_users_current(batch_wh, stage_events(log))
    assert sorted(tuple(r) for r in streamed.collect()) == \
        sorted(tuple(r) for r in users_current(batch_wh).collect())


def write_events(folder, day, events, modified=None):
    """Made-up log records as one JSON-lines file of a day's folder."""
    target = os.path.join(folder, "log_data", *day.split("-"))
    os.makedirs(target, exist_ok=True)
    path = os.path.join(target, "part.json")
    with open(path, "w") as file:
        file.writelines(json.dumps(e) + "\n" if isinstance(e, dict) else e for e in events)
    if modified:
        os.utime(path, (modified, modified))


PLAY = {"page": "NextSong", "sessionid": 1, "userid": "7", "level": "free", "song": "x", "artist": "y", "length": 1.0}


def test_streams_lose_no_late_old_or_userless_row(spark, sf_small, tmp_out):
    schema = read_table(spark, sf_small, "log_events").drop("log_date").schema
    songs = stage_songs(read_table(spark, sf_small, "song_catalog"))
    landing, wh = os.path.join(tmp_out, "landing"), Warehouse(spark)
    hour = 3_600_000
    start = 1_767_225_600_000  # 2026-01-01
    arrivals = [("2026-01-10", [dict(PLAY, ts=start + 216 * hour), dict(PLAY, ts=start + 216 * hour)], None),
                ("2026-01-05", [dict(PLAY, ts=start + 96 * hour)], time.time() - 30 * 86_400),
                ("2026-01-11", [dict(PLAY, ts=start + 1, userid=None)], None)]
    for day, events, modified in arrivals:
        write_events(landing, day, events, modified)
        fact = streaming.stream_songplays(spark, landing, schema, songs, wh, f"{tmp_out}/c1")
        hourly = streaming.stream_plays_per_hour(spark, landing, schema, f"{tmp_out}/h", f"{tmp_out}/c2")
        clean = streaming.stream_dedup_events(spark, landing, schema, f"{tmp_out}/d", f"{tmp_out}/c3")
    assert fact.count() == 4 and fact.where("userid is null").count() == 1
    assert sorted(r.plays for r in hourly.collect()) == [1, 1, 2]
    assert sorted(str(r.log_date) for r in clean.collect()) == ["2026-01-05", "2026-01-10", "2026-01-11"]


def test_new_rows_are_found_with_one_shuffle_of_each_side(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (2, None), (3, None)], "n int, t string")
    known = spark.createDataFrame([(None, "b"), (2, None), (2, None), (4, "d")], "n int, t string")
    new = streaming.distinct_new_rows(rows, known)
    assert sorted(map(tuple, new.collect())) == [(1, "a"), (3, None)]
    assert new._jdf.queryExecution().sparkPlan().toString().count("Join") == 0
    assert new._jdf.queryExecution().executedPlan().initialPlan().toString().count("Exchange") == 1


def test_damaged_record_stops_the_stream(spark, sf_small, tmp_out):
    schema = read_table(spark, sf_small, "log_events").drop("log_date").schema
    songs = stage_songs(read_table(spark, sf_small, "song_catalog"))
    write_events(tmp_out, "2026-01-01", [dict(PLAY, ts=1), '{"page": "NextSong", "ts": 2, "use'])
    with pytest.raises(Exception, match="MALFORMED|Malformed"):
        streaming.stream_songplays(spark, tmp_out, schema, songs, Warehouse(spark), f"{tmp_out}/c")
