"""Upkeep of a loaded star: expected results in SQL, and what stops and repeats leave behind."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.operators.loaders import Warehouse
from starmart.operators.quality import LoadRejected
from starmart.plans import star_load, star_upkeep
from starmart.plans import upkeep_expected_sql as ref
from starmart.plans.star_expected_sql import SONGPLAYS_FACT_SQL, TIME_DIMENSION_SQL
from starmart.specs import SONGPLAYS, STAGING_EVENTS, TIME, USERS
from tests.oracle import assert_matches_sql, normalised
from tests.test_loads import CATALOG_DDL, LOG_DDL, catalog_row, log_row

INPUTS = ["log_events", "song_catalog"]
CASES = [
    (star_upkeep.refresh_between_day_loads_job, ref.REFRESH_BETWEEN_DAY_LOADS_SQL),
    (star_upkeep.resume_in_new_application_job, ref.RESUME_IN_NEW_APPLICATION_SQL),
    (star_upkeep.late_song_records_job, SONGPLAYS_FACT_SQL),
    (star_upkeep.erase_cancelled_users_job, ref.ERASE_CANCELLED_USERS_SQL),
    (star_upkeep.tastes_by_listener_group_job, ref.TASTES_BY_LISTENER_GROUP_SQL),
    (star_load.load_from_sql_job, TIME_DIMENSION_SQL),
]


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_expected_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_matches_sql(job(spark, root), sql, root, INPUTS)


def day(n: int) -> dt.date:
    return dt.date(2018, 11, n)


def made_up_log(spark, *days: int):
    """One play per day, each of a user of its own."""
    return spark.createDataFrame([log_row(log_date=day(n), userid=str(n), sessionid=n) for n in days], LOG_DDL)


@pytest.fixture()
def catalog(spark):
    return spark.createDataFrame([catalog_row()], CATALOG_DDL)


def test_day_load_refresh_day_load(spark, catalog):
    wh = Warehouse(spark)
    assert star_upkeep.load_new_days(wh, made_up_log(spark, 1, 2), catalog) == [day(1), day(2)]
    songs = star_load.materialise_songs(wh, catalog)
    staged = star_load.stage_events(made_up_log(spark, 1, 2, 3))
    star_load.reload_songplays(spark, staged, songs, wh, days=[day(1), day(2), day(3)])
    assert not star_load.load_day(wh, made_up_log(spark, 1), songs, day(1))
    assert star_load.load_day(wh, made_up_log(spark, 4), songs, day(4))
    assert sorted(r.userid for r in wh.table(SONGPLAYS).collect()) == [1, 2, 3, 4]


def test_a_day_loaded_meanwhile_is_not_loaded_twice(spark, catalog, monkeypatch):
    wh = Warehouse(spark)
    wh.create(SONGPLAYS, USERS)
    rival, prepare = Warehouse(spark, wh.location), wh.prepare

    def slow(spec, *rest, **more):
        if spec is SONGPLAYS:
            star_upkeep.load_new_days(rival, made_up_log(spark, 1), catalog)
        return prepare(spec, *rest, **more)

    monkeypatch.setattr(wh, "prepare", slow)
    with pytest.raises(LoadRejected, match="meanwhile"):
        star_upkeep.load_new_days(wh, made_up_log(spark, 1, 2), catalog)
    monkeypatch.undo()
    assert Warehouse(spark, wh.location).count(SONGPLAYS) == 1


def test_rows_written_but_not_published_survive_cleaning(spark, catalog):
    wh = Warehouse(spark)
    star_upkeep.load_new_days(wh, made_up_log(spark, 1), catalog)
    waiting = wh.prepare(SONGPLAYS, wh.table(SONGPLAYS))
    wh.replace(SONGPLAYS, wh.table(SONGPLAYS))
    assert len(wh.remove_superseded_versions()) == 1
    wh.publish(waiting)
    assert wh.count(SONGPLAYS) == 2


def test_late_songs_correct_single_days_and_only_once(spark):
    songs = [catalog_row(song_id="SO1"), catalog_row(song_id="SO2", title="Other"), catalog_row(song_id="SO3")]
    log = [log_row(sessionid=1), log_row(sessionid=1), log_row(sessionid=1, song="Other"), log_row(sessionid=2, song=None),
           log_row(sessionid=3, song="Unknown", log_date=day(2), ts=1541192230796)]
    wh = Warehouse(spark)
    log = spark.createDataFrame(log, LOG_DDL)
    star_load.load_staging(wh, log, spark.createDataFrame(songs[1:2], CATALOG_DDL))
    staged = star_load.materialise_songs(wh, spark.createDataFrame(songs[1:2], CATALOG_DDL))
    for n in (1, 2):
        star_load.load_day(wh, log.where(F.col("log_date") == F.lit(day(n))), staged, day(n))
    untouched = {v["path"] for v in wh._versions(SONGPLAYS)}
    late = spark.createDataFrame([songs[0], songs[2]], CATALOG_DDL)
    assert star_upkeep.add_song_records(wh, late, "second")
    assert not star_upkeep.add_song_records(wh, late, "second")
    found = normalised(wh.table(SONGPLAYS).select("sessionid", "songid").collect())
    assert found == normalised([(1, "SO1"), (1, "SO1"), (1, "SO3"), (1, "SO3"), (1, "SO2"), (2, None), (3, None)])
    assert len(untouched & {v["path"] for v in wh._versions(SONGPLAYS)}) == 1


def test_erased_users_leave_no_file_behind(spark, catalog):
    log = made_up_log(spark, 1, 2, 3).unionByName(spark.createDataFrame(
        [log_row(page="Cancellation Confirmation", userid="2", song=None), log_row(page="Home", userid=None)], LOG_DDL))
    wh = Warehouse(spark)
    star_load.load_staging(wh, log, catalog)
    star_upkeep.load_new_days(wh, log, catalog)
    report = {r.table_name: (r.rows_removed, r.rows_left) for r in star_upkeep.erase_users(
        wh, star_upkeep.cancelled_users(wh)).collect()}
    assert report == {"staging_events": (2, 3), "songplays": (1, 2), "users": (1, 2), "time": (1, 2)}
    for spec in (STAGING_EVENTS, SONGPLAYS, USERS):
        on_disk = spark.read.option("recursiveFileLookup", True).parquet(f"{wh.location}/{spec.name}")
        assert on_disk.where("userid = 2").isEmpty()
    again = star_upkeep.erase_users(wh, spark.createDataFrame([(2,)], "userid int")).collect()
    assert {r.rows_removed for r in again} == {0} and wh.count(TIME) == 2


def test_erasing_names_copies_of_other_applications(spark, catalog):
    first = Warehouse(spark)
    star_upkeep.load_new_days(first, made_up_log(spark, 1, 2), catalog)
    second = Warehouse(spark, first.location)
    with pytest.raises(star_upkeep.OlderCopiesRemain, match="songplays/v-"):
        star_upkeep.erase_users(second, spark.createDataFrame([(2,)], "userid int"))
    assert [r.userid for r in second.table(SONGPLAYS).collect()] == [1]


def test_day_loads_and_streams_do_not_mix(spark, catalog):
    wh = Warehouse(spark)
    star_upkeep.load_new_days(wh, made_up_log(spark, 1), catalog)
    wh.append(SONGPLAYS, wh.table(SONGPLAYS), slice_name="batch 0 of /checkpoints/plays")
    with pytest.raises(LoadRejected, match="stream"):
        star_upkeep.load_new_days(wh, made_up_log(spark, 2), catalog)


def test_sql_reads_all_tables_of_one_state(spark, catalog):
    wh = Warehouse(spark)
    star_upkeep.load_new_days(wh, made_up_log(spark, 1, 2), catalog)
    wh.load_sql(USERS, "SELECT userid, first_name, last_name, gender, 'paid' FROM users WHERE userid = 1")
    got = wh.sql("SELECT u.level FROM songplays p JOIN users u USING (userid) JOIN songs s ON s.songid = p.songid")
    assert sorted(r.level for r in got.collect()) == ["free", "free", "paid"]


def test_users_to_erase_are_looked_up_once(spark, catalog):
    wh, looked_up = Warehouse(spark), spark.sparkContext.accumulator(0)
    star_upkeep.load_new_days(wh, made_up_log(spark, 1, 2), catalog)

    def count(rows):
        for pdf in rows:
            looked_up.add(len(pdf))
            yield pdf

    star_upkeep.erase_users(wh, spark.createDataFrame([(2,)], "userid int").mapInPandas(count, "userid int"))
    assert looked_up.value == 1
