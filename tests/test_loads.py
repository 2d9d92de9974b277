"""Load semantics on small hand-built rows: keys, matching, rejection, idempotent days."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.operators import star
from starmart.operators.loaders import Warehouse
from starmart.operators.quality import EmptyTable, LoadRejected, require_rows
from starmart.operators.staging import stage_events, stage_songs
from starmart.plans import star_load
from starmart.specs import SONGPLAYS, STAGING_EVENTS, USERS

LOG_DDL = ("artist string, auth string, firstname string, gender string, iteminsession bigint, "
           "lastname string, length double, level string, location string, method string, "
           "page string, registration double, sessionid bigint, song string, status bigint, "
           "ts bigint, useragent string, userid string, log_date date")
CATALOG_DDL = ("num_songs bigint, artist_id string, artist_latitude double, artist_longitude double, "
               "artist_location string, artist_name string, song_id string, title string, "
               "duration double, year bigint")


def log_row(**kw):
    # Made-up listening events for the tests.
    row = dict(artist="Band", auth="Logged In", firstname="Ann", gender="F", iteminsession=0,
               lastname="Lee", length=246.4, level="free", location="Town, ST", method="PUT",
               page="NextSong", registration=1.5e12, sessionid=139, song="Tune", status=200,
               ts=1541105830796, useragent="agent", userid="39", log_date=dt.date(2018, 11, 1))
    row.update(kw)
    return tuple(row[k] for k in (
        "artist", "auth", "firstname", "gender", "iteminsession", "lastname", "length", "level",
        "location", "method", "page", "registration", "sessionid", "song", "status", "ts",
        "useragent", "userid", "log_date"))


def catalog_row(**kw):
    row = dict(num_songs=1, artist_id="AR1", artist_latitude=35.5, artist_longitude=-90.4,
               artist_location="Town", artist_name="Band", song_id="SO1", title="Tune",
               duration=245.6, year=2000)
    row.update(kw)
    return tuple(row[k] for k in ("num_songs", "artist_id", "artist_latitude", "artist_longitude",
                                  "artist_location", "artist_name", "song_id", "title",
                                  "duration", "year"))


def test_play_key_is_zone_free(spark):
    log = spark.createDataFrame([log_row()], LOG_DDL)
    songs = spark.createDataFrame([catalog_row()], CATALOG_DDL)
    for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        r = star.songplays(stage_events(log), stage_songs(songs)).collect()[0]
        assert r.playid == "7c122907c0ab33d1ffb8ba9511af6bd1"
        assert r.start_time == dt.datetime(2018, 11, 1, 20, 57, 10)
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_matching_uses_rounded_lengths_and_exact_text(spark):
    log = spark.createDataFrame([
        log_row(length=246.4, ts=1_000_000_000_000),           # 246 vs 246: match
        log_row(length=246.5, ts=1_000_000_001_000),           # 247 vs 246: no match
        log_row(song=None, ts=1_000_000_002_000),              # NULL song: kept, no ids
        log_row(song="tune", ts=1_000_000_003_000),            # case differs: no match
        log_row(page="Home", ts=1_000_000_004_000),            # not a play
        log_row(page="nextsong", ts=1_000_000_005_000),        # not a play
        log_row(page=None, ts=1_000_000_006_000),              # not a play
    ], LOG_DDL)
    songs = spark.createDataFrame([catalog_row(duration=245.6)], CATALOG_DDL)
    fact = star.songplays(stage_events(log), stage_songs(songs)).orderBy("start_time").collect()
    assert [r.songid for r in fact] == ["SO1", None, None, None]
    users = star.users(stage_events(log)).collect()
    assert len(users) == 1


def test_two_catalog_records_give_two_fact_rows(spark):
    log = spark.createDataFrame([log_row()], LOG_DDL)
    songs = spark.createDataFrame([catalog_row(), catalog_row(artist_location="Elsewhere")],
                                  CATALOG_DDL)
    fact = star.songplays(stage_events(log), stage_songs(songs)).collect()
    assert len(fact) == 2 and fact[0].playid == fact[1].playid


def test_staging_rounds_half_away_from_zero_and_parses_user_ids(spark):
    log = spark.createDataFrame([log_row(length=246.5, userid=" 39 "), log_row(length=-90.5, userid=""),
                                 log_row(userid=None)], LOG_DDL)
    rows = stage_events(log).collect()
    assert [str(r.length) for r in rows] == ["247", "-91", "246"]
    assert [r.userid for r in rows] == [39, None, None]
    songs = stage_songs(spark.createDataFrame([catalog_row()], CATALOG_DDL)).collect()[0]
    assert (str(songs.artist_latitude), str(songs.artist_longitude)) == ("36", "-90")


def test_bad_user_id_fails_staging_and_keeps_table(spark):
    wh = Warehouse(spark)
    wh.create(STAGING_EVENTS)
    good = spark.createDataFrame([log_row()], LOG_DDL)
    wh.replace(STAGING_EVENTS, stage_events(good), validate=False)
    bad = spark.createDataFrame([log_row(userid="x39")], LOG_DDL)
    with pytest.raises(Exception):
        wh.replace(STAGING_EVENTS, stage_events(bad), validate=False)
    assert wh.table(STAGING_EVENTS).count() == 1


def test_calendar_parts(spark):
    log = spark.createDataFrame([
        log_row(ts=int(dt.datetime(2018, 11, 4, 12, tzinfo=dt.timezone.utc).timestamp() * 1000)),
        log_row(ts=int(dt.datetime(2018, 12, 31, 1, tzinfo=dt.timezone.utc).timestamp() * 1000)),
        log_row(ts=int(dt.datetime(2026, 12, 31, 1, tzinfo=dt.timezone.utc).timestamp() * 1000)),
    ], LOG_DDL)
    songs = spark.createDataFrame([catalog_row()], CATALOG_DDL)
    t = star.time_dim(star.songplays(stage_events(log), stage_songs(songs))).orderBy("start_time").collect()
    assert (t[0].weekday, t[0].month) == ("0", "11")
    assert (t[1].week, t[1].year) == (1, 2018)
    assert t[2].week == 53


def test_build_star_rejects_null_user_and_leaves_targets_unchanged(spark):
    songs = spark.createDataFrame([catalog_row()], CATALOG_DDL)
    wh = Warehouse(spark)
    star_load.build_star(spark, spark.createDataFrame([log_row()], LOG_DDL), songs, wh)
    before = wh.table(SONGPLAYS).count()
    bad = spark.createDataFrame([log_row(userid=None, ts=1_600_000_000_000)], LOG_DDL)
    with pytest.raises(LoadRejected):
        star_load.build_star(spark, bad, songs, wh)
    assert wh.table(SONGPLAYS).count() == before


def test_long_title_rejects_the_load(spark):
    long_title = "x" * 257
    log = spark.createDataFrame([log_row(song=long_title)], LOG_DDL)
    songs = spark.createDataFrame([catalog_row(title=long_title, duration=246.4)], CATALOG_DDL)
    with pytest.raises(LoadRejected):
        star_load.build_star(spark, log, songs, Warehouse(spark))


def test_require_rows_names_first_empty_table(spark):
    full = spark.range(3)
    empty = spark.range(0)
    with pytest.raises(EmptyTable, match="empty_a"):
        require_rows(spark, [("full", full), ("empty_a", empty), ("empty_b", empty)])
    assert require_rows(spark, []).count() == 0


def test_append_twice_doubles_and_reload_twice_does_not(spark):
    log = spark.createDataFrame([log_row(), log_row(level="paid", ts=1_541_105_900_000)], LOG_DDL)
    songs = spark.createDataFrame([catalog_row()], CATALOG_DDL)
    wh = Warehouse(spark)
    wh.create(USERS)
    users = star.users(stage_events(log))
    wh.append(USERS, users)
    wh.append(USERS, users)
    assert wh.table(USERS).count() == 4
    fact = star_load.reload_songplays(spark, stage_events(log), stage_songs(songs), Warehouse(spark))
    assert fact.count() == 2


def test_day_loads_are_exactly_once(spark):
    songs = stage_songs(spark.createDataFrame([catalog_row()], CATALOG_DDL))
    d1, d2 = dt.date(2018, 11, 1), dt.date(2018, 11, 2)
    day1 = spark.createDataFrame([log_row(), log_row(ts=1_541_105_831_000)], LOG_DDL)
    day2 = spark.createDataFrame([log_row(ts=1_541_200_000_000, log_date=d2)], LOG_DDL)
    wh = Warehouse(spark)
    assert star_load.load_day(wh, day1, songs, d1)
    assert not star_load.load_day(wh, day1, songs, d1)
    # An interrupted load: the rows were written but never published.
    wh.prepare(SONGPLAYS, star.songplays(stage_events(day2), songs))
    final = star_load.backfill(wh, [(d2, day2), (d1, day1)], songs)
    assert final.count() == 3
    assert star_load.day_rows(wh, d2).count() == 1


def test_merge_of_latest_user_rows_is_order_free(spark):
    from starmart.operators.users_current import merge_users_current, users_current

    early = spark.createDataFrame([log_row(level="free", ts=1_000)], LOG_DDL)
    late = spark.createDataFrame([log_row(level="paid", ts=2_000)], LOG_DDL)
    a, b = Warehouse(spark), Warehouse(spark)
    for wh, order in ((a, (early, late)), (b, (late, early, late))):
        for part in order:
            merge_users_current(wh, stage_events(part))
    ra, rb = users_current(a).collect(), users_current(b).collect()
    assert ra == rb and ra[0].level == "paid"


def test_quarantine_reasons_in_rule_order(spark):
    from starmart.operators.quality import split_quarantine

    log = spark.createDataFrame([
        log_row(userid="abc", page=None),
        log_row(page=None),
        log_row(page="NEXTSONG"),
        log_row(userid=""),
        log_row(sessionid=None),
        log_row(song="y" * 257),
        log_row(),
    ], LOG_DDL)
    clean, bad = split_quarantine(log)
    assert [r.reason for r in bad.collect()] == [
        "bad_userid", "null_page", "page_case", "play_without_user", "play_without_user", "too_long"]
    assert clean.count() == 1


def test_level_history_spells(spark):
    from starmart.operators.listening import level_history

    rows = [log_row(level=lvl, ts=ts) for lvl, ts in (
        ("free", 1_000), ("free", 61_000), ("paid", 61_000), ("paid", 200_000),
        ("free", 300_000), ("free", 300_000))]
    spells = level_history(stage_events(spark.createDataFrame(rows, LOG_DDL))).orderBy(
        "valid_from", F.col("level")).collect()
    assert [(s.level, s.is_current) for s in spells] == [("free", False), ("paid", False), ("free", True)]
    assert spells[0].valid_to == spells[1].valid_from


def test_salted_join_gives_the_same_fact(spark, sf_small):
    from starmart.sources.tables import read_table

    events = stage_events(read_table(spark, sf_small, "log_events"))
    songs = stage_songs(read_table(spark, sf_small, "song_catalog"))
    plain = star.songplays(events, songs)
    salted = star.songplays(events, songs, salt_buckets=8)
    assert plain.exceptAll(salted).count() == 0 and salted.exceptAll(plain).count() == 0


def test_build_star_from_json_files(spark, sf_small, tmp_out):
    import json
    import os

    from starmart.sources.tables import read_table

    log = read_table(spark, sf_small, "log_events")
    # Events written with camel-case keys, as the log files name them.
    camel = {"firstname": "firstName", "lastname": "lastName", "iteminsession": "itemInSession",
             "sessionid": "sessionId", "useragent": "userAgent", "userid": "userId"}
    log.drop("log_date").select([F.col(c).alias(camel.get(c, c)) for c in log.columns
                                 if c != "log_date"]).write.json(f"{tmp_out}/log_data/2026/01")
    read_table(spark, sf_small, "song_catalog").write.json(f"{tmp_out}/song_data/A/B")
    paths = [f"$['{camel.get(c, c)}']" for c in star_load.RAW_LOG_SCHEMA.names]
    with open(os.path.join(tmp_out, "log_paths.json"), "w") as f:
        json.dump({"jsonpaths": paths}, f)
    by_paths = star_load.build_star_from_json(spark, f"{tmp_out}/log_data/2026/01",
                                              f"{tmp_out}/song_data",
                                              os.path.join(tmp_out, "log_paths.json"))
    by_name = star_load.build_star_from_json(spark, f"{tmp_out}/log_data", f"{tmp_out}/song_data")
    expected = star_load.build_star_job(spark, sf_small)
    assert by_paths.collect() == expected.collect() == by_name.collect()


def test_repeated_build_appends_fact_and_time_but_replaces_dimensions(spark):
    log = spark.createDataFrame([log_row(), log_row(ts=1_541_105_831_000)], LOG_DDL)
    songs = spark.createDataFrame([catalog_row()], CATALOG_DDL)
    wh = Warehouse(spark)
    first = dict(star_load.build_star(spark, log, songs, wh).collect())
    second = dict(star_load.build_star(spark, log, songs, wh).collect())
    assert second["songplays"] == 2 * first["songplays"] and second["time"] == 2 * first["time"]
    assert all(second[t] == first[t] for t in ("users", "songs", "artists"))


def test_backfill_resumes_after_a_failed_day(spark):
    songs = stage_songs(spark.createDataFrame([catalog_row()], CATALOG_DDL))
    days = [dt.date(2018, 11, d) for d in (1, 2, 3)]
    good = {d: spark.createDataFrame([log_row(ts=1_541_030_400_000 + i * 86_400_000, log_date=d)],
                                     LOG_DDL) for i, d in enumerate(days)}
    bad_day2 = spark.createDataFrame([log_row(userid="not a number", log_date=days[1])], LOG_DDL)
    wh = Warehouse(spark)
    with pytest.raises(Exception, match="not a whole number"):
        star_load.backfill(wh, [(days[0], good[days[0]]), (days[1], bad_day2),
                                (days[2], good[days[2]])], songs)
    assert wh.days(SONGPLAYS) == {days[0]}
    assert wh.table(SONGPLAYS).count() == 1
    # Another warehouse object on the same location stands for a later application.
    later = Warehouse(spark, wh.location)
    assert star_load.backfill(later, [(d, good[d]) for d in days], songs).count() == 3
    assert Warehouse(spark, wh.location).days(SONGPLAYS) == set(days)


def test_day_loads_after_a_full_load_neither_lose_nor_repeat_rows(spark):
    today, covered, new = dt.datetime.now(dt.timezone.utc).date(), dt.date(2018, 11, 1), dt.date(2018, 11, 2)
    log = spark.createDataFrame([log_row(log_date=covered)], LOG_DDL)
    catalog = spark.createDataFrame([catalog_row()], CATALOG_DDL)
    wh = Warehouse(spark)
    star_load.build_star(spark, log, catalog, wh)
    songs = stage_songs(catalog)
    assert not star_load.load_day(wh, log, songs, covered)
    for day, rows in ((new, 2), (today, 3)):
        day_log = spark.createDataFrame([log_row(ts=1_541_200_000_000 + rows, log_date=day)], LOG_DDL)
        assert star_load.load_day(wh, day_log, songs, day)
        assert wh.table(SONGPLAYS).count() == rows


def test_failed_replace_keeps_the_old_rows(spark):
    songs = stage_songs(spark.createDataFrame([catalog_row()], CATALOG_DDL))
    wh = Warehouse(spark)
    good = stage_events(spark.createDataFrame([log_row()], LOG_DDL))
    bad = stage_events(spark.createDataFrame([log_row(), log_row(userid="x7")], LOG_DDL))
    star_load.reload_songplays(spark, good, songs, wh)
    with pytest.raises(Exception, match="not a whole number"):
        star_load.reload_songplays(spark, bad, songs, wh)
    assert wh.table(SONGPLAYS).count() == Warehouse(spark, wh.location).table(SONGPLAYS).count() == 1


def test_writers_of_one_location_do_not_undo_each_other(spark):
    users = star.users(stage_events(spark.createDataFrame([log_row()], LOG_DDL)))
    first = Warehouse(spark)
    second = Warehouse(spark, first.location)
    for wh in (first, second, first):
        wh.append(USERS, users)
    assert Warehouse(spark, first.location).table(USERS).count() == 3


def test_churn_keeps_users_without_usable_rows(spark):
    from starmart.plans.churn import churn_model

    rows = []
    for uid in range(1, 41):
        cancels = uid % 4 == 0
        for k in range(3 + uid % 5):
            rows.append(log_row(userid=str(uid), ts=1_000_000 + uid * 1000 + k,
                                page="Thumbs Down" if cancels and k % 2 else "NextSong"))
        if cancels:
            rows.append(log_row(userid=str(uid), ts=2_000_000 + uid, page="Cancellation Confirmation",
                                auth="Cancelled"))
    # A held-out user whose only row is a cancellation has no usable rows.
    rows.append(log_row(userid="45", ts=5, page="Cancellation Confirmation", auth="Cancelled"))
    out = {r.userid: r for r in churn_model(stage_events(spark.createDataFrame(rows, LOG_DDL))).collect()}
    assert set(out) == {u for u in list(range(1, 41)) + [45] if u % 5 == 0}
    assert out[45].label == 1 and 0.0 <= out[45].churn_score <= 1.0


def test_load_sql_binds_by_position_and_checks_arity(spark):
    wh = Warehouse(spark)
    wh.create(USERS)
    wh.load_sql(USERS, "SELECT '7' AS a, 'Ann' AS b, 'Lee' AS c, 'F' AS d, 'paid' AS e", replace=True)
    row = wh.table(USERS).first()
    assert (row.userid, row.first_name, row.level) == (7, "Ann", "paid")
    with pytest.raises(ValueError):
        wh.load_sql(USERS, "SELECT 1 AS only_one")


def test_superseded_versions_are_removed_and_tables_still_read(spark):
    wh = Warehouse(spark)
    wh.create(USERS, SONGPLAYS)
    log = spark.createDataFrame([log_row()], LOG_DDL)
    songs = stage_songs(spark.createDataFrame([catalog_row()], CATALOG_DDL))
    users = star.users(stage_events(log))
    wh.replace(USERS, users)
    wh.replace(USERS, users)
    for _ in range(2):
        wh.append(SONGPLAYS, star.songplays(stage_events(log), songs), slice_name="day")
    removed = wh.remove_superseded_versions()
    assert len(removed) == 2
    assert wh.table(USERS).count() == 1 and wh.table(SONGPLAYS).count() == 1
    assert wh.remove_superseded_versions() == []


def test_backfill_matches_the_catalog_once_for_several_days(spark, monkeypatch):
    songs = stage_songs(spark.createDataFrame([catalog_row()], CATALOG_DDL))
    days = [dt.date(2018, 11, d) for d in (1, 2, 3)]
    logs = [(d, spark.createDataFrame([log_row(log_date=d)], LOG_DDL)) for d in days]
    matches, match = [], star.songplays_traced
    monkeypatch.setattr(star, "songplays_traced", lambda *a, **k: matches.append(1) or match(*a, **k))
    wh = Warehouse(spark)
    assert star_load.backfill(wh, logs, songs).count() == 3 and len(matches) == 1
    assert all(star_load.day_rows(wh, d).count() == 1 for d in days) and wh.days(SONGPLAYS) == set(days)
